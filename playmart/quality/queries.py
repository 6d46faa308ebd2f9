"""Data quality queries over a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.plans import star
from playmart.plans.landed import (
    read_landed_catalog,
    read_landed_log,
    read_landed_plays,
)
from playmart.quality import (
    arrivals,
    catalog_rules,
    deliveries,
    drift,
    key_audit,
    quarantine,
    screening,
)
from playmart.sources.landing import read_landed
from playmart.sources.workspace import new_shared_path, materialize


def screen_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean plays, quarantine incomplete ones, and return every event with its classification."""
    classified_events = screening.classify_events(read_landed_log(spark, data_dir))
    screening.write_classified_plays(
        classified_events, new_shared_path(spark, "screened")
    )
    event_columns = ("userid", "sessionid", "iteminsession", "page", "ts")
    return classified_events.select(
        *event_columns, "missing", "verdict", "epoch_seconds", "utc_text", "start_time"
    )


def quarantine_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records from valid JSON lines, and quarantine lines that would parse as nulls."""
    return quarantine.quarantine_lines(
        _read_archives(spark, data_dir), new_shared_path(spark, "quarantine")
    ).read()


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types in the raw files to detect undeclared fields and type mismatches."""
    return drift.profile_json_keys(_read_archives(spark, data_dir))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog records that are incomplete, invalid or would cause join fan-out."""
    return catalog_rules.find_catalog_violations(read_landed_catalog(spark, data_dir))


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every log field by delivery month to detect missing values, skew and changes in the feed."""
    return deliveries.profile_fields(read_landed_log(spark, data_dir))


def reconcile_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily delivery: duplicates, late rows, rejected plays, unmatched plays and join fan-out."""
    return deliveries.reconcile_days(
        read_landed_log(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late events arrive, to decide when a day can be finalized."""
    return arrivals.compute_lateness_curve(read_landed_log(spark, data_dir))


def lost_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing events per day from gaps in each session's sequence numbers."""
    return arrivals.lost_events(read_landed_log(spark, data_dir))


def audit_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the star schema's keys and measure the join fan-out of each dimension."""
    catalog = read_landed_catalog(spark, data_dir)
    plays = read_landed_plays(spark, data_dir)
    dimensions = {
        "songs": star.songs(catalog),
        "artists": star.artists(catalog),
        "users": star.users(plays),
        "time": star.time(plays),
    }
    fact_keys = materialize(
        star.facts(plays, catalog).select(*key_audit.DIMENSION_KEYS.values())
    )
    return key_audit.audit_keys(fact_keys, dimensions)


def _read_archives(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed: read_landed(spark, data_dir, f"{feed}_lines")
        for feed in schemas.JSON_SCHEMAS
    }
