"""Preprocessing pipeline that converts raw documents to token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input schema. See each stage's underlying operator for how it handles null,
empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from playmart.llm.bpe.codec import round_trip
from playmart.llm.cli import main
from playmart.llm.corpus import default_tokenizer, read_table, training_labels
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.line_dedup import dedup_lines
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.stages import Stage, run_resumably
from playmart.llm.toxicity import drop_toxic, fit_toxicity
from playmart.sources.workspace import IterationState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus's labelled documents and drop the documents it flags."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last, and update `n_chars`."""
    document = col("document")
    if "n_chars" in docs.columns:
        text_length = length("document.text").cast(docs.schema["n_chars"].dataType)
        document = when(
            col("n_dropped") > 0, document.withField("n_chars", text_length)
        ).otherwise(document)
    return (
        dedup_lines(docs, keep="last")
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and the SHA-256 hash of the decoded text."""
    return round_trip(docs, default_tokenizer()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[Stage] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, keep_in: str = "") -> DataFrame:
    """Run all stages on the `documents` table. Each stage's Parquet checkpoint replaces the previous one.

    If `keep_in` is set, all checkpoints are retained in that directory and a rerun skips completed stages.
    """
    if keep_in:
        return run_resumably(spark, STAGES, sf_dir, keep_in)
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        with state.step():
            docs = state.carry(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(job=run)
