"""Validation and normalization expressions that must be consistent across jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    struct,
    trim,
    when,
    xxhash64,
)


def all_not_null(*col_names: str) -> Column:
    """Check that none of the columns is null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in col_names))


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty. Never returns null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def is_finite(col_name: str) -> Column:
    """Check that a double column is not null, NaN or infinite. Never returns null."""
    return F.col(col_name).isNotNull() & (F.abs(col_name) < float("inf"))


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    in_range = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    return all_not_null(latitude, longitude) & in_range


def normalized_text(text: Column) -> Column:
    """Normalize text to lowercase Unicode NFC, trimming outer spaces and collapsing repeated ones."""
    # Spark has no NFC function, but it bundles ICU for collations. ASCII text is already in NFC.
    icu_normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    nfc_text = when(octet_length(text) > length(text), icu_normalized).otherwise(text)
    return trim(regexp_replace(lower(nfc_text), " {2,}", " "))


def device_platform(user_agent: Column) -> Column:
    """Extract the first entry in a user agent's first parenthesized section, defaulting to `unknown`."""
    platform = trim(regexp_extract(user_agent, r"\(([^;)]*)", 1))
    return coalesce(nullif(platform, lit("")), lit("unknown"))


def unit_hash(*cols: Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def fingerprint(*cols: str | Column) -> Column:
    """Compute a 128-bit hash of the columns, so rows can be compared without shuffling their full contents.

    Values of the same types that group together, including nulls, get the same fingerprint. The probability
    of any collision among a billion distinct rows is about one in 10^21.
    """
    # `xxhash64` skips nulls, so include null flags to preserve their positions.
    hash_inputs = [part for col in cols for part in (isnull(col), col)]
    return struct(
        *(xxhash64(lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low"))
    )
