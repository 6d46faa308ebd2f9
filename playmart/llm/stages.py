"""Run pipeline stages with checkpointing, so that a failed or interrupted run can be resumed."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.corpus import read_table
from playmart.sources.files import Location, join_path
from playmart.sources.workspace import temporary_steps

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_log = logging.getLogger(__name__)


def run_resumably(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Apply the stages to the corpus's `documents`, save each output in `checkpoint_dir`, and return the last.

    The JSON manifest `_stages` in that directory records each completed stage's table and row count. Completed
    stages are skipped on resume, so the corpus must not change between runs. Every attempt writes a new table,
    so nothing is overwritten and partial output from a failed attempt is never read.
    """
    manifest_file = Location(spark, checkpoint_dir, "_stages")
    manifest = manifest_file.read_note() or {"corpus": corpus_dir, "finished": []}
    finished = manifest["finished"]
    if manifest["corpus"] != corpus_dir or any(
        entry["name"] != name for entry, (name, _) in zip(finished, stages)
    ):
        raise ValueError(
            f"{checkpoint_dir} holds the results of another corpus, or of other stages"
        )

    documents = read_table(spark, corpus_dir, "documents")
    for stage_idx, (name, stage) in enumerate(stages):
        if stage_idx == len(finished):
            table = f"{stage_idx + 1}-{name}-{uuid.uuid4().hex}"
            with temporary_steps():
                stage(spark, documents, corpus_dir).write.parquet(
                    join_path(checkpoint_dir, f"{table}.parquet")
                )
            finished.append(
                {
                    "name": name,
                    "table": table,
                    "rows": read_table(spark, checkpoint_dir, table).count(),
                }
            )
            manifest_file.write_note(corpus=corpus_dir, finished=finished)
        _log.info("%s: %d documents", name, finished[stage_idx]["rows"])
        documents = read_table(spark, checkpoint_dir, finished[stage_idx]["table"])
    return documents
