"""Tests for layered tables: latest rows per key, layer compaction and atomic commits."""

import random
from pathlib import Path

import pytest

from playmart.sources.layers import LayeredTable
from playmart.sources.tables import TableLayout
from tests.comparing import assert_same_rows
from tests.interrupting import run_with_injected_failure
from tests.made_up import to_arrow_table

LAYOUT = TableLayout(
    "things.parquet", {"name": "string", "value": "int"}, key=("name",)
)


def create_df(spark, rows):
    return spark.createDataFrame(
        to_arrow_table((dict(zip(LAYOUT.columns, row)) for row in rows), LAYOUT.columns)
    )


def test_repeated_upserts_keep_latest_rows_and_compact_layers(spark, tmp_path):
    table, rng, expected = LayeredTable(spark, tmp_path, LAYOUT), random.Random(0), {}
    for batch_id in range(25):
        updates = {
            rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"]): [batch_id]
            * rng.randint(1, 2)
            for _ in range(2)
        }
        table.replace(
            create_df(
                spark, [(name, value) for name in updates for value in updates[name]]
            )
        )
        expected |= updates
    assert_same_rows(
        table.read(), [(name, value) for name in expected for value in expected[name]]
    )
    assert len(list(Path(table.path).glob("layer-*"))) <= 5


def test_replace_is_atomic_for_readers(spark, large_tables, tmp_path):
    table = LayeredTable(spark, tmp_path, LAYOUT)
    assert table.read().isEmpty()
    table.write(create_df(spark, [("a", 1), ("b", 1)]))
    snapshot_df = table.read()
    assert run_with_injected_failure(
        lambda: table.replace(create_df(spark, [("a", 2)]), "second"), after_writes=1
    )
    assert table.last_revision() is None
    assert_same_rows(table.read(), snapshot_df)

    table.replace(create_df(spark, [("a", 3)]), "third")
    assert table.last_revision() == "third"
    assert_same_rows(table.read(), [("a", 3), ("b", 1)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 1)])
    with pytest.raises(FileExistsError):
        table.write(snapshot_df)
