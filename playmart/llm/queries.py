"""Queries that run the operators on a corpus directory with their standard settings.

The directory contains Parquet tables named `<table>.parquet`: `documents`, their `labels`, a `benchmark` to
decontaminate against, web `pages` and `embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    when,
)

from playmart.llm.backoff import backoff_scores
from playmart.llm.bpe.codec import round_trip
from playmart.llm.bpe.counts import count_tokens
from playmart.llm.corpus import default_tokenizer, read_table, training_labels
from playmart.llm.decontamination import find_contamination
from playmart.llm.line_dedup import dedup_lines
from playmart.llm.neighbours.index import build_index
from playmart.llm.neighbours.search import nearest_neighbours
from playmart.llm.quality import fit_quality
from playmart.llm.simhash import near_duplicate_groups
from playmart.llm.tasks import text_or_empty
from playmart.llm.toxicity import fit_toxicity
from playmart.llm.training import is_held_out
from playmart.llm.warc.salvage import read_archives
from playmart.llm.warc.writer import extract_page_id, write_archives
from playmart.sources.workspace import new_work_path


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed a model's context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last, and hash the remaining text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"), keep="last")
    text_hash = sha2(text_or_empty("document.text"), 256).alias("kept_sha256")
    return deduplicated.select("document.doc_id", "n_lines", "n_dropped", text_hash)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = new_work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    # Revisit records have no payload, so use the HTTP Content-Length. Unreadable ranges appear as rows with `damage` set.
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).try_cast(
        "long"
    )
    payload_size = when(col("record_type") == "revisit", content_length).otherwise(
        octet_length("payload")
    )
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        payload_size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "damage",
    )


def backoff_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff trigram model."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, allowing up to one edit per ten characters."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with 20% of the labels held out, and score each document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    return _predict(documents, model.score(), threshold=0.5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the five nearest neighbours of every fiftieth by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % 50 == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the labels held out, and score each document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, training_labels(spark, data_dir, "quality"))
    return _predict(documents, model.score(), threshold=0.3)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
