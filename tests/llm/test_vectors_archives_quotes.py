"""Vector search, vector deduplication, archives and quotes on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import e8, kdtree, quotes, warc


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(kdtree, "SHARD_ROWS", 300)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-20, 20, (900, 6))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (5000, None, "x"), (5001, [1, None], "x")], "vec_id long, vector array<long>, score string")
    found = kdtree.top_k(table.where("vec_id % 50 = 0"), table, k=5).collect()
    expected = set()
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    few = table.where("vec_id < 3")
    assert kdtree.top_k(few, few).count() == 6 and kdtree.top_k(few.limit(0), few.limit(0)).count() == 0


def test_top_k_gives_each_id_one_place(spark, monkeypatch):
    monkeypatch.setattr(kdtree, "SHARD_ROWS", 100)
    # Id 1 comes seven times with its best vector, and with 300 others that also beat all other ids.
    rows = [(0, [1, 0])] + [(1, [900, 0])] * 7 + [(1, [500 + i, i]) for i in range(300)] + [(i, [i, 1]) for i in range(2, 200)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = kdtree.top_k(table.where("vec_id = 0"), table, k=5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 900), (0, 2, 199, 199), (0, 3, 198, 198), (0, 4, 197, 197), (0, 5, 196, 196)]


def test_nearest_lattice_point_beats_its_neighbours():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    point = e8.nearest(x)
    assert (np.linalg.norm(x - point, axis=1)[:, None] <= np.linalg.norm(x[:, None] - point[:, None] - e8.ROOTS, axis=2) + 1e-9).all()


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(e8, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32))
    x = np.concatenate([centres[rng.integers(0, 30, 300)], np.repeat(centres[:1], 150, axis=0)])
    x = x + rng.normal(size=x.shape) * 0.08
    label = rng.integers(0, 2, len(x))
    odd = [(1000, None, 0), (1001, [0.0] * 32, 0), (1002, [float("nan")] * 32, 0), (1003, [None] + [1.0] * 31, 0), (1004, x[0].tolist(), None)]
    table = spark.createDataFrame([*((i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, label))), *odd], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in e8.near_duplicate_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    missed = near.sum() - sum(found[i].n_links for i in range(len(x)))
    assert 0 <= missed <= 0.01 * near.sum() and near.sum() > 1000
    assert all(found[i].n_links <= near[i].sum() for i in range(len(x)))
    assert all(found[i[0]].n_links == 0 and found[i[0]].kept for i in odd)
    assert e8.near_duplicate_vectors(table.limit(0)).count() == 0


def test_archives_round_trip_from_any_split(spark):
    pages = {1: "same", 2: None, 3: "same", 4: "", 5: "é" * 50_000, 6: "a\r\n\r\nWARC/1.0\r\n", 7: "same"}
    rows = [(i, f"http://host/{i}\nx" if i != 2 else None, html, "x") for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    files = warc.write_pages(table, "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive")
    for split in (50, 701, 1 << 20):
        found = {r.page_id: r for r in warc.read_pages(spark, files, split).collect()}
        assert found.keys() == pages.keys()
        for i, html in pages.items():
            payload, first = (html or "").encode(), {3: 1, 7: 1, 4: 2}.get(i)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            r = found[i]
            assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), digest, first)
            assert r.record_type == ("revisit" if first else "response") and (first or bytes(r.payload) == payload)
    empty = warc.write_pages(table.limit(0), "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive")
    assert warc.read_pages(spark, empty).count() == 0


@pytest.mark.parametrize(("large", "splits"), [(0, (150, 1 << 20)), (3 << 20, (1_000_003, 1 << 26))])
def test_damaged_records_are_told_and_lose_no_others(spark, large, splits):
    rng = np.random.default_rng(4)
    # Made-up pages; the third one may fill several chunks even when packed.
    html = [f"page {i} " * 20 for i in range(6)]
    html[2] = rng.integers(33, 126, large).astype(np.uint8).tobytes().decode()
    files, starts, size = [], [0], 0
    records = [warc.record(i, "u", text.encode(), None, "1970-01-01T00:00:00Z") for i, text in enumerate(html)]
    for member in records:
        size += len(member)
        starts.append(size)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for hurt in (0, 2, 3, 5):
        # In its first bytes, its header, its middle and its checksum.
        for n, at in enumerate((0, 2, 12, len(records[hurt]) // 2, len(records[hurt]) - 6)):
            data = bytearray(b"".join(records))
            data[starts[hurt] + at] ^= 0xFF
            files.append((f"file://{folder}/{hurt}-{n}.warc.gz", len(data), hurt))
            with open(f"{folder}/{hurt}-{n}.warc.gz", "wb") as file:
                file.write(data)
    table = spark.createDataFrame([f[:2] for f in files], "path string, bytes long")
    for split in splits:
        found = warc.read_pages(spark, table, split).drop("payload").collect()
        for path, _, hurt in files:
            own = [r for r in found if r.path == path]
            assert sorted(r.page_id for r in own if r.record_type == "response") == [i for i in range(6) if i != hurt]
            assert [r.offset for r in own if r.record_type == "damaged"] == [starts[hurt]], (path, split)


def test_equal_vectors_cost_no_pairs(spark):
    same = spark.range(100_000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, [1.0, 2.0, 3.0])).alias("embedding"), F.lit(1).alias("label"))
    other = spark.createDataFrame([(-5, [1.0, 2.0, 3.001], 1), (-7, [3.0, -2.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    found = e8.near_duplicate_vectors(same.union(other)).groupBy("n_links", "component_id", "kept").count().collect()
    assert {tuple(r) for r in found} == {(100_000, -5, False, 100_000), (100_000, -5, True, 1), (0, -7, True, 1)}


def test_quotes_link_replies(spark):
    # Messages made up for the test.
    rows = [
        ("a", 1, "Shall we meet?\nOn Monday.\n\nBring the plans.", "x"),
        ("b", 2, "Ann wrote:\n> shall we   MEET?\n> On Monday.\nYes.", "x"),
        ("c", 3, ">> Shall we meet?\n>> On Monday.\n> Yes.\n\nFine then.", "x"),
        ("d", 4, "> Bring the plans.\nWhich ones?", "x"),
        ("e", 5, "> never written by anyone\nHm.", "x"),
        ("f", 6, None, "x"),
        ("a", 1, "Shall we meet?\nOn Monday.\n\nBring the plans.", "x"),
        (None, 7, "> Yes.", "x"),
    ]
    table = spark.createDataFrame(rows, "id string, sent_at long, text string, parent string")
    found = {r.id: r for r in quotes.conversations(table).collect()}
    assert {i: (r.parent, r.conversation, r.depth) for i, r in found.items()} == {
        "a": (None, "a", 0), "b": ("a", "a", 1), "c": ("b", "a", 2), "d": ("a", "a", 1), "e": (None, "e", 0), "f": (None, "f", 0)
    }
    assert (found["b"].text, found["c"].text, found["f"].text) == ("Yes.", "Fine then.", "")
    assert (found["e"].n_quotes, found["e"].n_linked) == (1, 0)
    assert quotes.conversations(table.limit(0)).count() == 0


def test_shortened_quotes_link_by_their_longest_line(spark):
    # Messages made up for the test.
    rows = [
        ("a", 1, "Thank you all.\nThe bridge is closed until the end of May.\nPlease take the ferry instead, it runs hourly."),
        ("b", 2, "Thank you all.\nThe ferry runs from the north pier."),
        ("c", 3, "> Thank you all.\n> [...]\n> please take the ferry   instead, it runs hourly.\nHow much is it?"),
        ("d", 4, "> [...]\n> Thank you all.\nNo links by so short a line."),
        ("e", 0, "> The bridge is closed until the end of May.\nSaid before it was written."),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "id string, sent_at long, text string"))
    assert {r.id: (r.parent, r.n_quotes, r.n_linked) for r in found.collect()} == {
        "a": (None, 0, 0), "b": (None, 0, 0), "c": ("a", 1, 1), "d": (None, 1, 0), "e": (None, 1, 0)
    }
