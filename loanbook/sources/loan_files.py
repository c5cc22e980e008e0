"""Delivered CSV loan files, stored line by line: splitting, validation, typing and type inference.

Lines are split by CSV rules with one JVM regular expression per line: fields
are separated by commas, a field may be quoted with ``"``, and a doubled quote
inside quotes stands for one quote.  Unquoted text is kept exactly (no
trimming); an empty field is null.  A field that opens a quote it never closes
makes the line malformed.

Acceptance of a line depends only on the line: it must have exactly the header's
field count and every non-empty numeric or timestamp field must parse.  The
same rule yields the typed rows and the quarantine, so together they cover
every non-header, non-blank line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.ids import first_k_per_group
from loanbook.schemas import FILE_FIELD_TYPES, FILE_FIELDS, SLIM_COLUMNS

C = F.col

# A whole quoted text; it never steps back, so its length does not matter.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One CSV field after a comma: a quoted field that ends at a comma or the line
# end, or else any run of non-comma characters.  The line gets a comma in front,
# so that no match is empty and an empty first field counts.
FIELD_PATTERN = rf",({QUOTED}(?=,|\z)|[^,]*+)"

BIGINT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
BLANK_PATTERN = r"^\s*$"

SAMPLE_LINES = 5000
_BLOCK_SHIFT = 10  # first-k selection counts lines in blocks of 1,024


def raw_fields(line: Column) -> Column:
    """The raw CSV fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Field value: quotes removed, doubled quotes undone; an empty field is null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value != "", value)


def csv_fields(line: Column) -> Column:
    """array<string> of field values of a CSV line (null for empty fields)."""
    return F.transform(raw_fields(line), unquote)


def well_quoted(line: Column) -> Column:
    """False when some field opens a quote that is not a complete quoted field."""
    bad = F.exists(
        raw_fields(line),
        lambda f: f.startswith('"') & ~f.rlike(rf"^{QUOTED}\z"),
    )
    return ~bad


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_PATTERN)


def parses_as(value: Column, type_name: str) -> Column:
    """Whether a non-null text value parses as the type; null values count as parsing."""
    if type_name == "bigint":
        ok = value.rlike(BIGINT_PATTERN) & value.try_cast("bigint").isNotNull()
    elif type_name == "double":
        ok = value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull()
    elif type_name == "timestamp":
        ok = value.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    else:
        return F.lit(True)
    return value.isNull() | ok


def typed_value(value: Column, type_name: str) -> Column:
    if type_name == "timestamp":
        return F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT))
    if type_name in ("bigint", "double"):
        return value.try_cast(type_name)
    return value


def judged_lines(files: DataFrame, fields=FILE_FIELDS, types=FILE_FIELD_TYPES) -> DataFrame:
    """Every non-header, non-blank line with its field values, verdict and reason.

    Columns: file_name, line_no, line, _values (array), accepted, reason, bad_column.
    """
    body = files.where((C("line_no") != 1) & ~is_blank(C("line")))
    split = body.withColumn("_values", csv_fields(C("line"))).withColumn("_quoted", well_quoted(C("line")))
    right_count = (F.size("_values") == len(fields)) & C("_quoted")
    typed = [(i, name, types[name]) for i, name in enumerate(fields) if name in types]
    first_bad = F.coalesce(
        *[F.when(~parses_as(C("_values")[i], t), F.lit(name)) for i, name, t in typed],
        F.lit(None).cast("string"),
    )
    return split.select(
        "file_name",
        "line_no",
        "line",
        "_values",
        F.when(~right_count, F.lit("field_count")).when(first_bad.isNotNull(), F.lit("bad_value")).alias("reason"),
        F.when(right_count, first_bad).alias("bad_column"),
    ).withColumn("accepted", C("reason").isNull())


def accepted_rows(judged: DataFrame, fields=FILE_FIELDS, types=FILE_FIELD_TYPES) -> DataFrame:
    """Typed rows of accepted lines: file_name, line_no and the fields under their names."""
    ok = judged.where(C("accepted"))
    return ok.select(
        "file_name",
        "line_no",
        *[typed_value(C("_values")[i], types.get(name, "string")).alias(name) for i, name in enumerate(fields)],
    )


def quarantined_lines(judged: DataFrame) -> DataFrame:
    """Lines that fail the schema: file_name, line_no, line, reason, bad_column."""
    return judged.where(~C("accepted")).select("file_name", "line_no", "line", "reason", "bad_column")


def parse_loan_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed accepted rows, quarantined lines) of delivered loan files."""
    judged = judged_lines(files)
    return accepted_rows(judged), quarantined_lines(judged)


def slim_extract(accepted: DataFrame) -> DataFrame:
    """The 24 analysis columns of accepted rows, values unchanged."""
    return accepted.select(*SLIM_COLUMNS)


# Options that write and read the slim extract so that text round-trips exactly.
CSV_TEXT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": False,
}


def _inferred_type(n: Column, all_bigint: Column, all_double: Column, all_ts: Column) -> Column:
    return (
        F.when(n == 0, "string")
        .when(all_bigint, "bigint")
        .when(all_double, "double")
        .when(all_ts, "timestamp")
        .otherwise("string")
    )


def describe_files(files: DataFrame, sample_lines: int = SAMPLE_LINES) -> DataFrame:
    """Inferred type of every header field of every file, from the file's first data lines.

    The sample is the first ``sample_lines`` lines after the header in line
    order whose field count equals the header's, blank lines skipped.
    Columns: file_name, position, column_name, column_type, n_columns.
    """
    headers = files.where(C("line_no") == 1).select("file_name", csv_fields(C("line")).alias("_names"))
    header_fields = headers.select(
        "file_name",
        F.size("_names").cast("int").alias("n_columns"),
        F.posexplode("_names").alias("_pos", "column_name"),
    ).select("file_name", (C("_pos") + 1).cast("int").alias("position"), "column_name", "n_columns")
    body = (
        files.where((C("line_no") > 1) & ~is_blank(C("line")))
        .withColumn("_values", csv_fields(C("line")))
        .join(headers.select("file_name", F.size("_names").alias("_n")), "file_name")
        .where((F.size("_values") == C("_n")) & well_quoted(C("line")))
    )
    sample = first_k_per_group(body, ["file_name"], ["line_no"], F.shiftright(C("line_no"), _BLOCK_SHIFT), sample_lines)
    values = sample.select("file_name", F.posexplode("_values").alias("_pos", "_v")).select(
        "file_name", (C("_pos") + 1).cast("int").alias("position"), F.trim(C("_v")).alias("v")
    ).where(C("v").isNotNull() & (C("v") != ""))
    stats = values.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(C("v").rlike(BIGINT_PATTERN) & C("v").try_cast("bigint").isNotNull()).alias("_bigint"),
        F.bool_and(C("v").rlike(DECIMAL_PATTERN) & C("v").try_cast("double").isNotNull()).alias("_double"),
        F.bool_and(
            C("v").rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(C("v"), F.lit(TIMESTAMP_FORMAT)).isNotNull()
        ).alias("_ts"),
    )
    joined = header_fields.join(stats, ["file_name", "position"], "left")
    n = F.coalesce(C("_n"), F.lit(0))
    return joined.select(
        "file_name",
        "position",
        "column_name",
        _inferred_type(n, C("_bigint"), C("_double"), C("_ts")).alias("column_type"),
        "n_columns",
    ).orderBy("file_name", "position")
