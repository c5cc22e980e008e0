"""The text operators applied to the tables of a data folder, each over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import e8, kdtree, lattice, lexical, mixing, packing, quality, simhash, token_counts, toxicity, warc
from loanbook.llm.vocabulary import unigram_scores
from loanbook.sources.tables import read_table


def held_out(folds: int, fold: int = 0, id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in ``folds`` by the CRC-32 of its id as text."""
    remainder = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model of the labelled documents that are not held out, one in five being so."""
    return toxicity.trained(docs, labels.where(~held_out(5)), "doc_id", "text", "toxic")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a subword model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = lattice.text_scores(docs, ~held_out(10), unigram_scores(os.environ["TOKENIZER_DIR"]))
    order = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.withColumn("held_out", held_out(10)).select(order)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048 tokens that mix all sources."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents kept for a corpus in which large sources, languages and topics give way to small ones."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "keep_rate")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one embedding in 50, the five others with the highest inner products of components in 256ths."""
    vectors = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    whole = vectors.where(finite).select("vec_id", scaled.alias("vector"))
    found = kdtree.top_k(whole.where("vec_id % 50 = 0"), whole, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), unigram_scores(os.environ["TOKENIZER_DIR"], space_runs=True)
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, after learning from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.toxicity_scores(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of three-word shingles, three bits apart at most."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page after a round trip through WARC files, equal payloads stored once."""
    files = warc.write_pages(read_table(spark, data_dir, "pages"), warc.archive_folder(spark))
    return warc.read_pages(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding: links within a label at a cosine of 0.98 or more."""
    return e8.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, after learning from the labelled ones that are not held out, one in three being so."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.trained(docs, labels.where(~held_out(3, 1)), "doc_id", "text", "quality")
    scores = quality.quality_scores(docs, model)
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a corpus gives answers away."""
    return lexical.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
