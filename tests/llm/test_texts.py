"""Text operators on small rows made up for the tests, odd ones included, against plain versions of the same work."""

from __future__ import annotations

import itertools
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from loanbook.llm import lattice, mixing, packing, simhash, token_counts, topics, toxicity, vocabulary
from loanbook.llm.shared import components
from loanbook.llm.vocabulary import unigram_scores

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, id long, label string"


def texts() -> list[tuple]:
    rng = random.Random(5)
    pool = ["river", "stone", "über", "naïve", "table", "of", "the", "and", "moon", "Light", "don't", "2024", "x|y"]
    make = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    base = make(400)
    odd = [None, "", "  \n\t ", "one", "a  b\n c \n", "日本語 текст", "a" * 3000, "<|endoftext|> end", make(5000)]
    rows = [*odd, base, base, base + " changed", *(make(rng.randrange(1, 60)) for _ in range(30))]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), -1, "x") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = texts()
    return spark.createDataFrame(rows + rows[:1] + rows[9:10], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_match_all_pairs(docs, none):
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count() and simhash.near_duplicate_groups(none).count() == 0

    def plain(text):
        tokens = (text or "").encode().lower().split()
        parts = [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: plain(r[1]) for r in texts()}
    root = dict(zip(prints, prints))
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], root[i]) for i in prints}
    wide = docs.withColumnsRenamed({"label": "copies", "source": "a.b"})
    kept = simhash.keep_one_of_each(wide)
    assert kept.columns == wide.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_each_group_keeps_one_row_when_ids_repeat(spark):
    one, other = "the river runs past the old stone mill", "a table of moon light and nothing else to see"
    rows = [(5, one), (5, other), (9, one), (2, other), (None, one)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(5, one), (2, other), (None, one)} and len(kept) == 3


def test_trie_finds_all_near_codes():
    rng = np.random.default_rng(3)
    for _ in range(50):
        centres = rng.integers(0, 2**63, 5, dtype=np.uint64)
        codes = np.unique([int(rng.choice(centres)) ^ sum(1 << int(b) for b in set(rng.integers(0, 50, 3))) for _ in range(40)]).astype(np.uint64)
        label = list(range(len(codes)))
        for _ in codes:
            for i, j in itertools.combinations(range(len(codes)), 2):
                if int(codes[i] ^ codes[j]).bit_count() <= 3 and codes[i] >> np.uint64(56) == codes[j] >> np.uint64(56):
                    label[i] = label[j] = min(label[i], label[j])
        assert list(simhash.trie_groups(codes, 8, 3)) == label


@pytest.mark.parametrize("crowd", [3, 1 << 17])
def test_crowded_keys_lose_no_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(6)
    # Fingerprints that share most of their bits, so that many meet under one key.
    codes = {5, -1, -(1 << 63)}
    for _ in range(700):
        codes.add(int(sum(1 << int(b) for b in rng.choice(22, 6, replace=False)) << int(rng.integers(0, 40))) - (1 << 62))
    codes = sorted(codes)
    links = simhash.near_fingerprints(spark.createDataFrame([(c,) for c in codes], "bits long")).collect()
    place = {c: i for i, c in enumerate(codes)}
    near = [(i, j) for i in range(len(codes)) for j in range(i) if ((codes[i] ^ codes[j]) & (1 << 64) - 1).bit_count() <= 3]
    groups = []
    for pairs in ([(place[a], place[b]) for a, b in links], near):
        label = list(range(len(codes)))
        for a, b in pairs:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
        groups.append(label)
    assert groups[0] == groups[1] and 1 < len(set(groups[0])) < len(codes)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_encoder_gives_the_tokenizer_s_ids():
    tokenizer, encoder = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), packing.Encoder(FOLDER)
    for _, text, *_ in texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("targets", [None, {"a": 1, "b": 3}])
def test_packing_is_whole_gapless_and_in_proportion(docs, none, targets):
    size = 64
    pieces = packing.pack(docs.where("doc_id <> 0").dropDuplicates(["doc_id"]), FOLDER, targets, size).toPandas()
    assert packing.pack(none, FOLDER).count() == 0
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for row in texts()[1:]:
        own = pieces[pieces.doc_id == row[0]].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    place = (pieces.sequence_id * size + pieces.offset).sort_values()
    assert place.tolist() == [0, *pieces.length[place.index].cumsum()[:-1]]
    assert (pieces.offset + pieces.length <= size).all()
    source = {r[0]: r[3] for r in texts()}
    early = pieces[pieces.sequence_id < 10].assign(source=lambda p: p.doc_id.map(source))
    share = early[early.source == "b"].length.sum() / early[early.source.isin(["a", "b"])].length.sum()
    if targets:
        assert share == pytest.approx(0.75, abs=0.03)


@pytest.mark.parametrize("targets", [None, {"s7": 1, "big": 1}])
def test_packing_mixes_small_sources_too(spark, targets):
    rows = [(i, "word " * 199, "", f"s{i}", 0, "") for i in range(250)] + [(i, "word " * 999, "", "big", 0, "") for i in range(900, 920)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), FOLDER, targets).toPandas()
    place = (pieces.sequence_id * 2048 + pieces.offset).sort_values()
    assert place.tolist() == [0, *pieces.length[place.index].cumsum()[:-1]]
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert pieces.doc_id.nunique() == len(rows)
    early = pieces[pieces.sequence_id < 3]
    if targets:
        assert early[(early.doc_id == 7) & (early.sequence_id == 0)].length.sum() == 201
    else:
        assert (early[early.doc_id < 250].groupby(["sequence_id", "doc_id"]).length.sum() <= 8).all()
        assert (early[early.doc_id < 250].groupby("sequence_id").doc_id.nunique() >= 245).all()


def test_mixing_reaches_its_targets_and_keeps_rows_whole(spark, none):
    rows = [(i, "word " * 10, "en" if i % 3 else "de", "big" if i % 5 else "small", 0, "") for i in range(6000)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None)], SCHEMA)
    kept = mixing.mix(docs, {"source": {"big": 1, "small": 1}, "lang": {"en": 1, "de": 1}}, keep=0.3)
    assert kept.columns == [*docs.columns, "keep_rate"] and mixing.mix(none).count() == 0
    n = kept.count()
    assert n == pytest.approx(1800, rel=0.1)
    assert kept.where("source = 'small'").count() / n == pytest.approx(0.5, abs=0.05)
    assert kept.where("lang = 'de'").count() / n == pytest.approx(0.5, abs=0.05)
    wide = docs.withColumnsRenamed({"label": "_source", "id": "keep_rate"})
    assert mixing.mix(wide, rate_col=None).columns == mixing.mix(wide).columns == wide.columns
    assert mixing.mix(wide, rate_col=None).where("keep_rate = 0 and _source = ''").count() > 0


def test_mixing_rakes_small_sources_by_themselves(spark, monkeypatch):
    rows = [(i, "word " * 10, "en" if i % 3 else "de", f"s{i % 200}" if i % 200 < 150 else "big", 0, "") for i in range(4000)]
    docs, one = spark.createDataFrame(rows, SCHEMA), F.lit("")
    rates = {(r.source, r.lang): r.keep_rate for r in mixing.mix(docs, topic=one).collect()}
    small = [rate for (source, _), rate in rates.items() if source != "big"]
    assert max(r for (source, _), r in rates.items() if source == "big") < np.mean(small)
    kept = mixing.mix(docs, {"source": {"s7": 1, "big": 9}}, keep=0.1, topic=one)
    assert kept.where("source = 's7'").count() > 0 and {r.source for r in kept.collect()} == {"s7", "big"}
    # Tables too large for memory give the same rates.
    monkeypatch.setattr(mixing, "ROUNDS", 2)
    for targets in (None, {"source": {"s7": 1, "big": 9, "none": 3}}):
        found = []
        for most in (1 << 22, 0):
            monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", most)
            found.append({r.doc_id: r.keep_rate for r in mixing.mix(docs, targets, topic=one).collect()})
        assert found[0] == pytest.approx(found[1]) and found[0]


def test_equal_words_have_equal_places(monkeypatch):
    assert list(topics.places("Über  the\tRIVER\nthe")) == sorted({*topics.places("the river"), *topics.places("Über")})
    pool = [f"w{i}" for i in range(500)]
    assert len(topics.places(" ".join(pool * 2))) > 490 and len(topics.places(None)) == len(topics.places(" \n")) == 0
    monkeypatch.setattr(topics, "BLOCK", 8)
    topics.powers.cache_clear()
    assert set(topics.places("stone a moon")) == {*topics.places("stone"), *topics.places("a"), *topics.places("moon")}
    topics.powers.cache_clear()


def test_topics_part_the_themes_of_every_language(spark, docs, none):
    rng = random.Random(3)
    themes = {("en", 0): "ship sail port wave", ("en", 1): "bread oven flour salt", ("de", 0): "Schiff Segel Hafen Welle", ("de", 1): "Brot Ofen Mehl Salz"}
    rows = []
    for i in range(1200):
        lang, theme = ("de" if i % 4 == 0 else "en"), rng.randrange(2)
        own, common = themes[lang, theme].split(), [f"{lang}{n}" for n in range(30)]
        text = " ".join(rng.choice(own if rng.random() < 0.5 else common) for _ in range(40))
        rows.append((i, text, lang, "a", theme, ""))
    made = spark.createDataFrame(rows, SCHEMA)
    found = topics.with_topics(made).toPandas()
    groups = found.groupby(["lang", "topic"]).id.agg(["mean", "size"])
    assert (np.maximum(groups["mean"], 1 - groups["mean"]) * groups["size"]).sum() / len(found) > 0.95
    assert found.groupby("lang").topic.nunique().min() > 1
    again = topics.with_topics(made.repartition(7)).toPandas()
    assert dict(zip(found.doc_id, found.topic)) == dict(zip(again.doc_id, again.topic))
    odd = topics.with_topics(docs.fillna("", ["lang"])).toPandas()
    assert len(odd) == docs.count() and set(odd[odd.topic.isna()].doc_id) == {0, 1, 2}
    assert topics.with_topics(none).count() == 0


def test_raking_fits_all_marginals():
    cells = np.random.default_rng(1).uniform(1, 9, (3, 2, 4))
    goals = [np.array([1, 1, 1]), np.array([2, 1]), np.array([1, 1, 1, 1])]
    fitted = mixing.rake(cells, goals, keep=0.4)
    for axis, goal in enumerate(goals):
        assert np.allclose(fitted.sum(axis=tuple({0, 1, 2} - {axis})) / fitted.sum(), goal / goal.sum(), atol=1e-6)
    assert (fitted <= cells).all()


@pytest.mark.parametrize("space_runs", [False, True])
def test_token_counts_equal_the_tokenizer_s(spark, docs, none, space_runs):
    scores = unigram_scores(FOLDER, space_runs=space_runs)
    pieces = [("<unk>", 0.0), *scores.items()]
    model = models.Unigram([(p, s if i else min(scores.values())) for i, (p, s) in enumerate(pieces)], 0, True)
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, scores).collect()}
    assert found == {i: len(tokenizer.encode(t or "").ids) for i, t, *_ in texts()}
    spaced = ["a\nb", " a", "a ", "\n\n", "if x:\n        y();\r\n\t\tz  =  1\r\n\r\n", "a" + " " * 45 + "b\x0b\x0c\r \r"]
    rows = spark.createDataFrame(list(enumerate(spaced)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, scores).collect()}
    assert found == {i: len(tokenizer.encode(t).ids) for i, t in enumerate(spaced)} and found[0] == 3
    assert token_counts.count_tokens(none, scores).count() == 0


def test_long_unbroken_text_takes_little_memory():
    known = token_counts.PieceCounter({"▁": -3.0, "a": -2.0, "ab": -2.5, "abab": -4.5, "b": -2.0})
    tracemalloc.start()
    assert known[b" " + b"ab" * 500_000] == (250_001, pytest.approx(-3.0 - 250_000 * 4.5))
    assert tracemalloc.get_traced_memory()[1] < 20e6 and not known
    tracemalloc.stop()


def test_lattice_sums_all_splits():
    small = lattice.Lattice({"▁a": -1.0, "b": -2.0, "▁ab": -1.5, "ab": -2.5, "a": -2.0, "▁": -3.0, "▁является": -4.0})
    words = [b"ab", b"abab", b"b", b"\xc3\xbcber", "является".encode(), b"b" * 300]
    pieces = {p: s for p, s in zip([*(bytes([b]) for b in range(256)), b" a", b" ab", b"ab", " является".encode()], small.start)}

    def plain(text):
        sums = [1.0] + [0.0] * len(text)
        for end in range(1, len(text) + 1):
            sums[end] = sum(sums[i] * math.exp(pieces[text[i:end]]) for i in range(end) if text[i:end] in pieces)
        return sums[-1]

    found = small.forward(words, small.start[:, None])[0][:, 0]
    for word, score in zip(words[:5], found):
        assert score == pytest.approx(math.log(plain(b" " + word)), rel=1e-9)
    assert np.isfinite(found).all()


def test_scores_of_a_unigram_model_are_read(monkeypatch):
    class Model:  # stands for a model file with scores of its own
        pieces = [("<unk>", 0.0), ("▁a", -1.5), ("b", -0.5), ("▁a▁b", -2.25)]

        def __init__(self, model_file):
            self.get_piece_size, self.is_unknown, self.is_control = lambda: 4, lambda i: i == 0, lambda i: False
            self.id_to_piece, self.get_score = lambda i: self.pieces[i][0], lambda i: self.pieces[i][1]

    monkeypatch.setattr(vocabulary.sentencepiece, "SentencePieceProcessor", Model)
    found = unigram_scores("")
    assert found.keys() == {"▁a", "b"} and found["b"] - found["▁a"] == pytest.approx(1.0)


def test_small_languages_share_in_the_model(spark):
    rows = [(i, "the river runs past the mill", "en", "", 0, "") for i in range(400)] + [(900, "joki virtaa myllyn ohi", "fi", "", 0, "")]
    rows += [(901, "joki virtaa", None, "", 0, ""), (902, "joki river", None, "", 0, "")]
    found = lattice.text_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") <= 900, unigram_scores(FOLDER)).collect()
    score = {r.doc_id: r.score for r in found}
    assert score[901] > score[902]  # words of one language go together, however few its texts


def test_text_scores(docs, none):
    scores = unigram_scores(FOLDER)
    learn = F.col("doc_id") % 4 != 0
    found = lattice.text_scores(docs, learn, scores).collect()
    assert len(found) == docs.count() and lattice.text_scores(none, F.lit(True), scores).count() == 0
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in texts()}
    train = [t for r in [*texts(), texts()[0], texts()[9]] if r[0] % 4 for t in tokens[r[0]]]
    bottom = len(train) + 0.1 * (len(set(train)) + 1)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in set(train) for t in own), len(train))
        assert row.base_score == pytest.approx(sum(math.log10((train.count(t) + 0.1) / bottom) for t in own))
        assert -math.inf < row.score < 0


def test_long_unseen_words_score_by_their_length(spark):
    word = "日本語の文章"
    rows = [(0, "some words to learn", "en", "", 0, ""), *((n, word * n, "ja", "", 0, "") for n in (50, 100, 1000))]
    found = lattice.text_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") == 0, unigram_scores(FOLDER)).collect()
    score = {r.doc_id: r.score for r in found}
    assert score[50] < -300
    assert (score[1000] - score[100]) / (score[100] - score[50]) == pytest.approx(18, rel=1e-3)


def test_toxicity_learns_and_leaves_clean_texts(spark, none):
    # Made-up words stand for insults.
    rng = random.Random(2)
    pool = [a + b for a in ("ka", "lo", "mi", "ren", "sul") for b in ("da", "fe", "go", "tir", "nu")]
    make = lambda bad: " ".join([rng.choice(pool) for _ in range(80)] + ["zorgul" + rng.choice(["", "s", "ish"])] * bad + [rng.choice(pool) for _ in range(80)])
    rows = [(i, make(i % 4 == 0), "", "", 0, "") for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, "", "", 0, ""), (901, " ", "", "", 0, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.trained(docs, labels, "doc_id", "text", "toxic")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 240))
    assert scores[900] == scores[901] == 0 and toxicity.toxicity_scores(none, model).count() == 0
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {900, 901} <= {r.doc_id for r in kept.collect()}
    assert 0 <= toxicity.trained(docs, labels.where("toxic = 0"), "doc_id", "text", "toxic").scores(["a"])[0] < 0.5


def test_network_gradients_match_differences():
    network, rng = toxicity.Network(3), np.random.default_rng(3)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x, lengths, goal = rng.normal(size=(6, 4, toxicity.INPUTS)), np.array([6, 3, 1, 5]), np.array([1, 0, 1, 0])
    loss = lambda: np.sum(np.logaddexp(0, network.logits(x, lengths)) - goal * network.logits(x, lengths))
    memory = {}
    error = 1 / (1 + np.exp(-network.logits(x, lengths, memory))) - goal
    for name, gradient in network.gradients(memory, error).items():
        at = tuple(rng.integers(0, s) for s in network.p[name].shape)
        network.p[name][at] += 1e-4
        up = loss()
        network.p[name][at] -= 2e-4
        assert gradient[at] == pytest.approx((up - loss()) / 2e-4, abs=2e-3)
        network.p[name][at] += 1e-4


def test_few_texts_are_encoded_at_once():
    rows = pa.record_batch({"id": list(range(10_000))})
    parts = list(packing._few_texts(iter([rows, rows.slice(0, 0), rows.slice(0, 3)])))
    assert max(len(part) for part in parts) <= 500
    assert [x for part in parts for x in part.column(0).to_pylist()] == [*range(10_000), 0, 1, 2]


def test_topics_hold_one_text_at_a_time():
    texts = pa.array([f"{i} " * 1000 for i in range(1000, 5000)])
    topics.text_vector.func(texts[:1])
    tracemalloc.start()
    vectors = topics.text_vector.func(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(vectors) == len(texts) and most < texts.nbytes / 2
