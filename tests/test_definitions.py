"""Every query that is fully expressible in SQL returns the same result as its reference SQL definition."""

import pytest
from pyspark.errors import AnalysisException

from playmart.definitions import has_sql_definition
from playmart.registry import discover_queries
from tests.comparing import assert_matches_reference_sql, assert_plan_scales

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
FILE_BASED_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name.startswith(("load_", "scan_")) or name.endswith("_json")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_input(spark, typical_landing, name):
    assert_matches_reference_sql(
        QUERIES[name](spark, typical_landing), typical_landing, name
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_landing, large_tables, name
):
    result_df = QUERIES[name](spark, odd_landing)
    assert_plan_scales(result_df)
    assert_matches_reference_sql(result_df, odd_landing, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in FILE_BASED_QUERIES]
)
def test_matches_sql_on_empty_input(spark, empty_landing, name):
    assert_matches_reference_sql(
        QUERIES[name](spark, empty_landing), empty_landing, name
    )


@pytest.mark.parametrize("name", FILE_BASED_QUERIES)
def test_feed_without_files_raises_path_not_found(spark, empty_landing, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        QUERIES[name](spark, empty_landing)
