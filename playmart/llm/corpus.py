"""Helpers for reading corpus tables and locating the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.llm.training import is_held_out
from playmart.sources.files import join_glob


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(join_glob(data_dir, f"{table}.parquet"))


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return `doc_id` and the given column of `labels` as `label`, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", col(column).alias("label"))
    )


def default_tokenizer() -> str:
    """Return the path of the 50,257-token byte-level vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
