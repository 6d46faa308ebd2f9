"""Suppression list of erased accounts, which prevents later jobs from storing their data again."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, sha2, when

from playmart.operators.joins import skew_join
from playmart.operators.skew import is_small
from playmart.sources.tables import TableLayout, StoredTable

PERSONAL_FACT_COLUMNS = ("user_id", "session_id", "location", "user_agent")


class SuppressionList:
    """A table containing only hashed account ids, stored alongside the other tables of an output root."""

    def __init__(
        self,
        spark: SparkSession,
        output_root: str,
        directory: str = "erased_accounts.parquet",
    ):
        self._table = StoredTable(
            spark, output_root, TableLayout(directory, {"account_digest": "string"})
        )

    def exists(self) -> bool:
        return self._table.exists()

    def is_small(self) -> bool:
        """Return whether the list is small enough to broadcast, which preserves the order of rows joined to it."""
        return is_small(self._table.read_or_empty())

    def add(self, accounts: DataFrame) -> None:
        """Append the hash of each `user_id` that is not already on the list."""
        self._table.write(
            self.unlisted(accounts).select(_account_digest("user_id")).distinct(),
            "append",
        )

    def listed(self, df: DataFrame, id_column: str = "user_id") -> DataFrame:
        return self._join(df, id_column, "left_semi")

    def unlisted(self, df: DataFrame, id_column: str = "user_id") -> DataFrame:
        return self._join(df, id_column, "left_anti") if self.exists() else df

    def blank(self, facts: DataFrame) -> DataFrame:
        """Return all facts, with the personal columns set to null for suppressed accounts."""
        if not self.exists():
            return facts
        redacted_columns = {
            name: when(isnull("_listed"), col(name)) for name in PERSONAL_FACT_COLUMNS
        }
        return (
            self._join(facts, "user_id", "left")
            .withColumns(redacted_columns)
            .drop("_listed")
        )

    def _join(self, df: DataFrame, id_column: str, how: str) -> DataFrame:
        digests = self._table.read_or_empty().withColumn("_listed", lit(True))
        return skew_join(
            df.select("*", _account_digest(id_column)), digests, ["account_digest"], how
        ).drop("account_digest")


def _account_digest(id_column: str) -> Column:
    return sha2(id_column, 256).alias("account_digest")
