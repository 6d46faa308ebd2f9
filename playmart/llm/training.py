"""Shared text classifier utilities: bounded sampling of labelled documents, sparse features and model persistence."""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    crc32,
    octet_length,
    xxhash64,
)

from playmart.llm.arrays import (
    to_list_array,
    from_list_array,
    parent_indices,
    batch_slices,
    run_offsets,
)
from playmart.llm.tasks import MEGABYTE, text_or_empty
from playmart.llm.verdicts import row_key
from playmart.sources.files import escape_glob
from playmart.sources.workspace import materialize, materialize_and_measure

MAX_ROWS = 20_000
MAX_BYTES = 32 * MEGABYTE

_VALUES_PER_BATCH = 1 << 20


def is_held_out(folds: int = 5) -> Column:
    """Flag one in `folds` documents for the holdout set by hashing `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(0)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Indicators:
    """Sparse binary matrix in CSR layout, where `columns` holds the nonzero column indices of each row."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, hashes: np.ndarray, n_rows: int, bits: int
    ) -> "Indicators":
        """Build a matrix from distinct (row, feature) pairs. The column is the top `bits` of the hash (at most 31)."""
        cells = np.sort(rows << bits | (hashes >> 64 - bits).view(np.int64))
        cells = cells[run_offsets(cells)[:-1]]
        return cls(
            (cells & (1 << bits) - 1).astype(np.int32),
            np.searchsorted(cells, np.arange(n_rows + 1) << bits),
        )

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> "Indicators":
        return cls(*from_list_array(lists.combine_chunks()))

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.columns, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def where(self, mask: np.ndarray) -> "Indicators":
        """Filter the nonzero entries by `mask`, preserving the row count."""
        indices = np.flatnonzero(mask)
        return Indicators(self.columns[indices], np.searchsorted(indices, self.offsets))

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute `matrix @ weights`, given one weight per column."""
        sums = np.zeros(len(self))
        for rows in batch_slices(np.diff(self.offsets), _VALUES_PER_BATCH):
            offsets = self.offsets[rows.start : rows.stop + 1]
            sums[rows] = np.bincount(
                parent_indices(offsets),
                weights[self.columns[offsets[0] : offsets[-1]]],
                len(offsets) - 1,
            )
        return sums

    def column_sums(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Compute `weights @ matrix`, given one weight per row."""
        sums = np.zeros(n_columns)
        lengths = np.diff(self.offsets)
        for rows in batch_slices(lengths, _VALUES_PER_BATCH):
            columns = self.columns[self.offsets[rows.start] : self.offsets[rows.stop]]
            np.add.at(
                sums, columns, np.repeat(weights[rows].astype(float), lengths[rows])
            )
        return sums


@dataclass(frozen=True)
class LabelledSample:
    """Materialized `rows` (`row_key`, `text`, `label`) and the additive log odds correction for class rebalancing."""

    rows: DataFrame
    log_odds_shift: float

    def collect(self, features: Column) -> tuple[Indicators, np.ndarray]:
        """Compute features on the executors and collect them with the labels, in deterministic pseudorandom order."""
        table = self.rows.select(
            xxhash64("row_key").alias("lot"), "label", features.alias("features")
        ).toArrow()
        table = table.sort_by("lot")
        return Indicators.from_arrow(table["features"]), table[
            "label"
        ].to_numpy().astype(bool)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample whole documents joined to `labels` (`doc_id`, `label`), up to `max_rows` and `max_bytes` of text.

    Sampling is hash-based and stratified: each class gets up to half of each limit, so a rare class is well
    represented. Labels other than 0 and 1, or with a null id, are ignored. An id with both labels resolves
    to 1. Documents are deduplicated.
    """
    valid_labels_df = labels.where(col("label").cast("double").isin(0, 1))
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sizes_df = documents.select(
        "doc_id", row_key(), octet_length(text_or_empty()).alias("size")
    )
    labelled_df = (
        sizes_df.join(valid_labels_df, "doc_id")
        .select(xxhash64("row_key").alias("lot"), "label", "size")
        .distinct()
    )
    labelled_df, totals = materialize_and_measure(
        labelled_df, **{str(n): count_if(col("label") == n) for n in (0, 1)}
    )

    samples, log_sample_rates = [], []
    for label in (0, 1):
        eligible_df = labelled_df.where(
            (col("label") == label) & (col("size") <= max_bytes // 2)
        )
        # Prefilter by hash to avoid sending every row to one task. The threshold leaves far more rows than needed.
        hash_threshold = (
            2 * (max_rows + 100) / max(totals[str(label)], 1) - 1
        ) * 2.0**63
        candidates = (
            eligible_df.where(col("lot") <= hash_threshold)
            .orderBy("lot")
            .limit(max_rows // 2)
            .toArrow()
        )
        samples.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy()) <= max_bytes // 2
            ).drop_columns("size")
        )
        log_sample_rates.append(log((len(samples[-1]) + 1) / (totals[str(label)] + 1)))

    sampled_keys_df = documents.sparkSession.createDataFrame(
        pa.concat_tables(samples), "lot long, label int"
    )
    sample_df = documents.select(row_key(), "text").join(
        broadcast(sampled_keys_df), xxhash64("row_key") == col("lot")
    )
    return LabelledSample(
        materialize(sample_df.drop("lot").distinct()),
        log_sample_rates[0] - log_sample_rates[1],
    )


def save_weights(
    path: str, kind: str, features: np.ndarray, weights: np.ndarray, intercept: float
) -> None:
    """Save a linear model as a new single-row Parquet table. `kind` identifies its feature extraction scheme."""
    row = pa.table(
        {
            "kind": [kind],
            "features": [features],
            "weights": [weights],
            "intercept": [intercept],
        }
    )
    SparkSession.active().createDataFrame(row).write.parquet(path)


def load_weights(path: str, kind: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Load the features, weights and intercept written by `save_weights`, validating the model's `kind`."""
    row = SparkSession.active().read.parquet(escape_glob(path)).limit(1).toArrow()
    if "kind" not in row.column_names or row["kind"].to_pylist() != [kind]:
        raise ValueError(f"{path} holds no {kind} model")
    return (
        row["features"][0].values.to_numpy(),
        row["weights"][0].values.to_numpy(),
        row["intercept"][0].as_py(),
    )
