"""Quality scores, ranked search and conversation repair on rows made up for the tests, against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanbook.llm import lexical, quality, repair

POOL = [a + b for a in ("ka", "lo", "mi", "ren", "sul") for b in ("da", "fe", "go", "tir", "nu")]
DOCS = "doc_id long, text string, item_id string, score string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(POOL) for _ in range(n)).capitalize() + "."


def test_quality_tells_shouting_and_repeats_from_prose(spark):
    # Made-up syllables; the bad texts shout, or say a word over and over.
    rng = random.Random(4)
    bad = lambda i: sentence(rng, 40).upper().replace(" ", "!! ") if i % 2 else sentence(rng, 20) + f" {rng.choice(POOL)}" * 30
    rows = [(i, bad(i) if i % 5 == 0 else sentence(rng, 60), "", "") for i in range(300)]
    docs = spark.createDataFrame([*rows, rows[0], (900, None, "", ""), (901, "", "", ""), (902, "ka " * 500_000, "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(900, None), (1, 1)], "doc_id long, good int")
    model = quality.trained(docs, labels, "doc_id", "text", "good")
    found = quality.quality_scores(docs, model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 304 and all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert all((scores[i] >= 0.5) == (i % 5 > 0) for i in range(200, 300)) and scores[902] < 0.5
    assert quality.quality_scores(docs.limit(0), model).count() == 0
    one = quality.trained(docs, labels.where("good = 1"), "doc_id", "text", "good")
    assert one.scores(["a", None], quality.Grams()) == pytest.approx([one.prior] * 2)


def test_hinge_fit_reaches_the_least_loss(monkeypatch):
    monkeypatch.setattr(quality, "EPOCHS", 2000)
    rng = np.random.default_rng(2)
    rows = [rng.choice(8, 4, replace=False) for _ in range(40)]
    values = [rng.normal(size=4) for _ in rows]
    sign = np.sign([v.sum() + rng.normal() for v in values])

    def loss(w):
        margins = np.array([w[r] @ v for r, v in zip(rows, values)])
        return w @ w / 2 + quality.COST * np.maximum(0, 1 - sign * margins).sum()

    weights = quality.fit_hinge(rows, values, sign)
    least = loss(weights)
    for _ in range(300):
        moved = weights.copy()
        moved[:8] += rng.normal(size=8) * 10 ** rng.uniform(-3, 0)
        assert loss(moved) >= least - 1e-3


def test_long_texts_have_the_n_grams_of_their_parts(monkeypatch):
    rng, grams = random.Random(1), quality.Grams()
    text = " ".join(rng.choice(POOL) for _ in range(3000))
    whole = set(grams.of(text))
    monkeypatch.setattr(quality, "PART_BYTES", 500)
    assert set(grams.of(text)) == whole and len(grams.of("x" * 5000)) > 0


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    cut = lambda t: [w.encode().lower().decode() for w in pattern.findall(t or "")]
    texts = [(i, Counter(cut(t))) for i, t, *_ in docs]
    n_texts, n_terms = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holding = Counter(t for _, c in texts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1)))
    rows = []
    for item, text in set(items):
        scored = []
        for i, c in texts:
            m = 25 + 75 * c.total() * n_texts // max(n_terms, 1)
            scored.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in cut(text)), i))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("places", [2048, 4])
def test_search_equals_scoring_every_text(spark, monkeypatch, places):
    rng = random.Random(6)
    odd = [None, "", " \n", "KADA kada-kada", "日本語 über", "ka" * 3000, " ".join(rng.choices(POOL, k=9000))]
    rows = [(i, t, "x", "y") for i, t in enumerate([*odd, *(sentence(rng, rng.randrange(1, 80)) for _ in range(700))])]
    rows += rows[3:4] + rows[20:23]
    items = [(i, sentence(rng, 12)) for i in range(30)] + [(90, None), (91, "..."), (92, "ÜBER über kada kada"), (0, "other"), (1, "kada")]
    monkeypatch.setattr(lexical, "PLACES", places)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 20)
    docs, asked = spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = sorted(tuple(r) for r in lexical.search(docs, asked, k=4).collect())
    assert found == plain_search(rows, items, 4)
    assert lexical.search(docs.limit(0), asked).count() == 0 == lexical.search(docs, asked.limit(0)).count()


def plain_repair(rows: list[tuple]) -> tuple:
    """Cheapest edits by searching all of them in order of cost and letters."""
    rows = sorted(rows, key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.md5(m[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        inner = text.strip(repair.WHITE)
        faults.append("b" if not inner else "d" if (role, text) in seen else "t" if inner[-1] not in ".!?" else "-")
        seen.add((role, text))
    may = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in may[last]:
                heapq.heappush(heap, (cost + 3, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            for letter, role, price in (("K", own, 0), ("R", "user", 3), ("R", "assistant", 3)):
                if faults[i] in "-t" and role[:1] and role[0] in may[last]:
                    heapq.heappush(heap, (cost + price + 3 * (faults[i] == "t"), audit + letter, i + 1, role[0], (*out, (role, text))))
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit), list(out)


def test_repair_equals_a_search_of_all_edits(spark):
    # Made-up chat turns with every fault, some conversations of one turn and one of several hundred.
    rng = random.Random(8)
    rows = []
    for conv in range(150):
        for turn in range(400 if conv == 0 else rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None, "", "tool"])
            rows.append((conv, rng.choice([turn] * 9 + [None]), role, rng.choice(["Hm.", "Yes!", "No", " \n", "", None, "Why? ", f"So {turn}."]), "x"))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    found = repair.diagnose(df)
    wanted, texts = {}, {}
    for conv in range(150):
        wanted[conv], texts[conv] = plain_repair([(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv])
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == wanted
    mended = defaultdict(list)
    for r in repair.repaired_messages(df, found).orderBy("conv_id", "turn").collect():
        assert r.turn == len(mended[r.conv_id])
        mended[r.conv_id].append((r.role, r.text))
    assert mended == {c: t for c, t in texts.items() if t}
    digests = dict(repair.repaired_digests(df, found).collect())
    assert digests == {c: hashlib.sha256("\n".join(map(":".join, t)).encode()).hexdigest() for c, t in texts.items()}
    none = df.limit(0)
    assert repair.diagnose(none).count() == repair.repaired_digests(none, repair.diagnose(none)).count() == 0
