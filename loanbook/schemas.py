"""Column lists of the delivered tables and of the tables the jobs build."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "double": DoubleType(), "int": IntegerType(),
    "string": StringType(), "timestamp": TimestampType(),
}


def struct(spec: str) -> StructType:
    """StructType from 'name type, name type, ...' using the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# The delivered loan book: one row per recorded version of a loan.
LOAN_RECORD_COLUMNS = [
    "id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate", "installment",
    "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc",
    "verification_status", "issue_d", "loan_status", "pymnt_plan", "desc", "purpose", "title",
    "zip_code", "addr_state", "dti", "fico_range_low", "fico_range_high", "out_prncp",
    "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
    "last_pymnt_d", "application_type", "record_ts",
]

LOAN_RECORDS_SCHEMA = struct(
    "id bigint, loan_amnt double, funded_amnt double, funded_amnt_inv double, term string, "
    "int_rate double, installment double, grade string, sub_grade string, emp_title string, "
    "emp_length string, home_ownership string, annual_inc double, verification_status string, "
    "issue_d string, loan_status string, pymnt_plan string, desc string, purpose string, "
    "title string, zip_code string, addr_state string, dti double, fico_range_low double, "
    "fico_range_high double, out_prncp double, total_pymnt double, total_rec_prncp double, "
    "total_rec_int double, total_rec_late_fee double, recoveries double, last_pymnt_d string, "
    "application_type string, record_ts timestamp"
)

# Current loans: the loan-record columns plus the number of distinct versions.
CURRENT_COLUMNS = LOAN_RECORD_COLUMNS + ["versions"]

# Delivered CSV files: the header names these 30 fields, in this order.
FILE_FIELDS = [
    "id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade", "sub_grade",
    "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status", "issue_d",
    "loan_status", "purpose", "title", "zip_code", "addr_state", "dti", "fico_range_low",
    "fico_range_high", "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
    "recoveries", "out_prncp", "last_pymnt_d", "record_ts",
]

# Types of the file fields; fields not listed are text.
FILE_FIELD_TYPES = {
    "id": "bigint",
    "loan_amnt": "double", "funded_amnt": "double", "int_rate": "double", "installment": "double",
    "annual_inc": "double", "dti": "double", "fico_range_low": "double", "fico_range_high": "double",
    "total_pymnt": "double", "total_rec_prncp": "double", "total_rec_int": "double",
    "total_rec_late_fee": "double", "recoveries": "double", "out_prncp": "double",
    "record_ts": "timestamp",
}

# The 24 loan columns the analysis uses, in extract order.
SLIM_COLUMNS = [
    "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade", "sub_grade", "purpose",
    "issue_d", "loan_status", "annual_inc", "dti", "emp_length", "home_ownership",
    "verification_status", "addr_state", "fico_range_low", "fico_range_high", "total_pymnt",
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries", "out_prncp",
]

# The clean loan table, in column order.
CLEAN_COLUMNS = [
    "id", "loan_id", "loan_amnt", "funded_amnt", "term_months", "int_rate", "installment", "grade",
    "sub_grade", "purpose", "issue_date", "loan_status", "annual_inc", "dti", "emp_length",
    "home_ownership", "verification_status", "addr_state", "fico_mid", "total_pymnt",
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries", "out_prncp",
    "is_default", "is_closed", "issue_year", "income_band", "dti_band", "fico_band", "net_profit",
]

# The loan fact of the star schema.
FACT_COLUMNS = [
    "loan_id", "id", "issue_date", "grade_key", "purpose_key", "state_key", "borrower_key",
    "loan_status", "term_months", "loan_amnt", "funded_amnt", "int_rate", "installment",
    "annual_inc", "dti", "fico_mid", "total_pymnt", "total_rec_prncp", "total_rec_int",
    "total_rec_late_fee", "recoveries", "out_prncp", "is_default", "is_closed", "net_profit",
]

# The lean fact the dashboard model loads, before scoring.
LEAN_DROPPED = ["installment", "annual_inc", "dti", "fico_mid", "total_pymnt"]
SCORED_FACT_COLUMNS = [c for c in FACT_COLUMNS if c not in LEAN_DROPPED] + [
    "gross_loss", "risk_points", "risk_segment",
]

# The six attributes of a borrower profile.
BORROWER_COLUMNS = ["home_ownership", "verification_status", "emp_length", "income_band", "dti_band", "fico_band"]
