"""Test the command-line interface for corpus jobs."""

from pathlib import Path

import pytest

from playmart.llm import queries
from playmart.llm.cli import main
from playmart.sources.workspace import get_shared_root
from tests.comparing import assert_same_rows


def test_writes_full_query_result_and_cleans_up_intermediate_tables(
    spark, odd_corpus, tmp_path
):
    def list_intermediate_tables():
        return set(Path(get_shared_root(spark)).glob("step-*"))

    output_path = str(tmp_path / "result")
    tables_before = list_intermediate_tables()
    main(["line_dedup", odd_corpus, output_path])
    assert list_intermediate_tables() == tables_before
    assert_same_rows(
        spark.read.parquet(output_path), queries.line_dedup(spark, odd_corpus)
    )


def test_optional_parameters_become_cli_options(spark, odd_corpus, tmp_path):
    main(
        [odd_corpus, str(tmp_path / "result"), "--n-rows", "3"],
        job=lambda spark, _, n_rows=1: spark.range(n_rows),
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_job_does_not_start_if_output_path_exists(spark, odd_corpus, tmp_path):
    with pytest.raises(SystemExit, match="Already there"):
        main(
            [odd_corpus, str(tmp_path)],
            job=lambda *_: pytest.fail("The job has started"),
        )


@pytest.mark.parametrize(
    "arguments", [[], ["unknown", "in", "out"], ["token_counts", "in"]]
)
def test_invalid_arguments_exit_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: playmart.llm" in capsys.readouterr().err
