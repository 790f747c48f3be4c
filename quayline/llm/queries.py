"""Corpus jobs over a folder of tables, each returning a compact, comparable result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm import (
    byte_bpe,
    exact_dedup,
    packing,
    quality,
    repeated_text,
    secret_scan,
    sentence_pieces,
    simhash_dedup,
    source_audit,
    toxicity,
    url_filter,
    vector_search,
)
from quayline.llm.common import table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id kept for its text, the number of equal texts, and whether it stays."""
    found = exact_dedup.copies(table(spark, folder, "documents"))
    return found.select(
        F.col("_id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host and path, the prefix rule that fits it best, and whether it is allowed."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages).select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with counts of the secrets of known formats, their digest, and all secrets found."""
    found = secret_scan.scan(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("_spans")
    known = F.filter(spans, lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        # The function takes the span only: with a second parameter it would get the span's place, too.
        own = F.filter(spans, lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in range(3)],
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(spans).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs).drop("text"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of SentencePiece ids, and digests of the ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs).drop("text"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and which terms set each source apart."""
    return source_audit.audit(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash_dedup.near_duplicates(table(spark, folder, "documents"))
    return found.select(
        F.col("_id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Labels that may be learned from; every third document, by a checksum of its id, is held out."""
    labels = table(spark, folder, "labels").filter(F.col(column).isin(0, 1))
    return labels.filter(~_held_out()).select(F.col("doc_id").alias("_id"), F.col(column).cast("int").alias("label"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probability that its text is of good quality."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    network = quality.fit(docs, training_labels(spark, folder, "quality"))
    return quality.score(docs, network).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probability that its text is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    fitted = toxicity.fit(docs, training_labels(spark, folder, "toxic"))
    return toxicity.score(docs, fitted).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    found = vector_search.nearest(vectors, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("vec_id").cast("long").alias("vec_id"), "score")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, how much of it repeats elsewhere, and a digest of what remains."""
    found = repeated_text.remove_repeats(table(spark, folder, "documents"))
    return found.select(
        F.col("_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
