"""Applications of the same borrower under different ids, though details were typed differently.

Only applications that share enough details meet: the first letter of the job title, home
ownership, credit score, and two of income, debt load and zip code.  One missing or changed
detail thus never keeps a pair apart.  How much each detail tells is learned from the data:
agreement by chance from how common its values are, agreement of true pairs by expectation
maximisation over the counts of comparison patterns, of which there are a few hundred at most.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import normalise_text
from loanbook.session import ensure_checkpoint_dir

C = F.col

#: Results of a comparison.
DIFFERENT, SAME, MISSING, CLOSE = 0, 1, 2, 3
#: Always the same in pairs that meet; two of the others are too.
SHARED = ("home_ownership", "fico_range_low")
CHOSEN = ("annual_inc", "dti", "zip_code")
LEARNED = ("title", "emp_length")
CLOSE_EDITS = 2
ROUNDS = 50


def _compared(name: str) -> Column:
    a, b = C(f"a.{name}"), C(f"b.{name}")
    result = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, SAME)
    if name == "title":
        result = result.when(F.levenshtein(a, b, CLOSE_EDITS) >= 0, CLOSE)
    return result.otherwise(DIFFERENT)


def candidate_pairs(applications: DataFrame) -> DataFrame:
    """(id, other_id, one comparison a detail) of all pairs that share enough details, each pair once."""
    rows = applications.select("id", normalise_text(C("emp_title")).alias("title"), "emp_length", *SHARED, *CHOSEN)
    pairs = [(a, b) for i, a in enumerate(CHOSEN) for b in CHOSEN[i + 1 :]]
    base = [F.substring("title", 1, 1), *SHARED]
    keys = [F.when(C(a).isNotNull() & C(b).isNotNull(), F.xxhash64(F.lit(i), *base, a, b)) for i, (a, b) in enumerate(pairs)]
    keyed = rows.select("*", F.posexplode(F.array(*keys)).alias("_rule", "_key")).where(C("_key").isNotNull())
    met = keyed.alias("a").join(keyed.alias("b"), (C("a._key") == C("b._key")) & (C("a.id") > C("b.id")))
    # A pair that several rules bring together counts at the first of them.
    first = F.coalesce(*(F.when((C(f"a.{a}") == C(f"b.{a}")) & (C(f"a.{b}") == C(f"b.{b}")), i) for i, (a, b) in enumerate(pairs)))
    same = [C(f"a.{c}").eqNullSafe(C(f"b.{c}")) for c in SHARED]
    met = met.where((C("a._rule") == first) & same[0] & same[1])
    return met.select(C("a.id").alias("id"), C("b.id").alias("other_id"), *(_compared(c).alias(c) for c in (*LEARNED, *CHOSEN)))


def _by_chance(applications: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, float]]:
    """The number of applications, and for each detail how often two of them agree in it by chance."""
    counts = [
        applications.where(C(c).isNotNull()).groupBy(C(c).cast("string")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(c).alias("name"), (F.sum(C("n").cast("double") * C("n")) / F.pow(F.sum("n"), F.lit(2))).alias("chance")
        )
        for c in columns
    ]
    found = counts[0]
    for part in counts[1:]:
        found = found.union(part)
    return applications.count(), {r.name: r.chance or 1.0 for r in found.collect()}


def match_chances(patterns: np.ndarray, counts: np.ndarray, n: int, chance: dict[str, float]) -> np.ndarray:
    """Probability that pairs of each comparison pattern are one borrower's.

    ``patterns`` has a column for each of the learned and chosen details.
    """
    names = (*LEARNED, *CHOSEN)
    kinds = [SAME, CLOSE, DIFFERENT]
    true = np.array([[0.6, 0.3, 0.1] if c == "title" else [0.9, 0.0, 0.1] for c in names])
    false = np.array([[chance.get(c, 0.1), 0.0, 1 - chance.get(c, 0.1)] for c in names])
    false[0] = [0.05, 0.05, 0.9]
    others = np.prod([chance[c] for c in SHARED])
    pairs, share = max(n * (n - 1) / 2, 1), 1 / max(n, 1)
    known = np.stack([patterns == k for k in kinds], axis=2).astype(float)

    def likelihood(table: np.ndarray) -> np.ndarray:
        """Missing details say nothing."""
        return np.where(known.any(axis=2), (known * table).sum(axis=2), 1.0).prod(axis=1)

    for _ in range(ROUNDS):
        alike = share * likelihood(true)
        posterior = alike / (alike + (1 - share) * others * likelihood(false) + 1e-300)
        weight = counts * posterior
        share = min(max(weight.sum() / pairs, 1e-12), 0.5)
        seen = np.einsum("p,pck->ck", weight, known) + 0.01
        true = seen / seen.sum(axis=1, keepdims=True)
        # Details by which pairs were not chosen also tell how often others agree in them.
        rest = np.einsum("p,pck->ck", counts - weight, known)[: len(LEARNED)] + 0.01
        false[: len(LEARNED)] = rest / rest.sum(axis=1, keepdims=True)
    return posterior


def same_borrowers(applications: DataFrame, least: float = 0.5) -> DataFrame:
    """(id, other_id, match_probability) of all pairs of applications that are probably one borrower's.

    ``id`` is the greater one of the two; ids are never looked at otherwise.
    """
    ensure_checkpoint_dir(applications.sparkSession)
    details = (*LEARNED, *CHOSEN)
    pairs = candidate_pairs(applications).checkpoint()
    rows = pairs.groupBy(*details).agg(F.count(F.lit(1)).alias("n")).collect()
    if not rows:
        return pairs.select("id", "other_id", F.lit(None).cast("double").alias("match_probability")).limit(0)
    n, chance = _by_chance(applications, (*SHARED, *CHOSEN, "emp_length"))
    chances = match_chances(np.array([r[:-1] for r in rows]), np.array([r.n for r in rows], float), n, chance)
    likely = [(*map(int, r[:-1]), float(p)) for r, p in zip(rows, chances) if p >= least]
    schema = ", ".join([*(f"{d} int" for d in details), "match_probability double"])
    # A few hundred patterns at most.
    table = applications.sparkSession.createDataFrame(likely, schema)
    return pairs.join(F.broadcast(table), list(details)).select("id", "other_id", "match_probability")
