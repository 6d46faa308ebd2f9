"""Permanently erase the personal data of closed accounts from the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.maintenance.level_history import PERIODS, LEVEL_OBSERVATIONS
from playmart.maintenance.suppression import SuppressionList
from playmart.maintenance.upserts import CURRENT_USERS
from playmart.operators.concurrency import run_concurrently
from playmart.plans import star
from playmart.plans.events import is_closing
from playmart.sources.layers import LayeredTable, open_table
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import temporary_steps

# Account-level tables written by the load and merge jobs.
_ACCOUNT_TABLES = (star.USERS, CURRENT_USERS.layout, PERIODS, LEVEL_OBSERVATIONS)


def closed_accounts(log: DataFrame) -> DataFrame:
    """Return the `user_id` of every account that was ever closed."""
    return log.where(is_closing()).select(col("userid").alias("user_id"))


def erase_accounts(output_root: str, accounts: DataFrame) -> None:
    """Add each `user_id` to the suppression list that later jobs apply, and erase its stored data."""
    SuppressionList(accounts.sparkSession, output_root).add(accounts)
    erase_listed(accounts.sparkSession, output_root)


@temporary_steps()
def erase_listed(spark: SparkSession, output_root: str) -> None:
    """Anonymize the facts of suppressed accounts, and delete their rows from the user and level history tables.

    Fact rows are retained, so play counts do not change. Every file that contained an erased value is
    rewritten; month partitions with no activity from these accounts are not touched.
    """
    erased = SuppressionList(spark, output_root)
    if erased.exists():
        tables = (
            open_table(spark, output_root, layout)
            for layout in (star.SONGPLAYS, *_ACCOUNT_TABLES)
        )
        run_concurrently(
            spark,
            *(
                partial(_erase_from_table, table, erased)
                for table in tables
                if table.exists()
            )
        )


def _erase_from_table(
    table: StoredTable | LayeredTable, erased: SuppressionList
) -> None:
    if isinstance(table, LayeredTable):
        table.write(erased.unlisted(table.read()), "overwrite")
        return
    table.recover()
    partitions = (
        table.layout.folders_of(erased.listed(table.read()))
        if table.layout.partition_by
        else None
    )
    suppress = erased.blank if table.layout is star.SONGPLAYS else erased.unlisted
    table.revise(
        suppress(table.read(partitions)), partitions, clustered=erased.is_small()
    )
