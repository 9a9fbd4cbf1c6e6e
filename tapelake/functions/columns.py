"""Scalar column helpers.

Calendar keys are computed from epoch microseconds with integer arithmetic so
that they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_from_file(file_name: str | Column) -> Column:
    """Text of a file name before its first '-' (the whole name if there is none)."""
    return F.substring_index(col(file_name), "-", 1)


def month_from_file(file_name: str | Column) -> Column:
    """'yyyy-MM' taken from a name like 'SYM-trades-2026-05.csv' (the two fields after 'trades-')."""
    return F.regexp_extract(col(file_name), r"trades-(\d{4}-\d{2})", 1)


def utc_ntz(micros: str | Column) -> Column:
    """Epoch microseconds as a UTC wall-clock ``timestamp_ntz`` (independent of the session zone)."""
    m = col(micros)
    days = F.floor(m / F.lit(MICROS_PER_DAY))
    rest = m - days * F.lit(MICROS_PER_DAY)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    seconds = (rest / F.lit(1_000_000)).cast("decimal(18,6)")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(micros: str | Column) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(micros: str | Column) -> Column:
    """UTC 'yyyy-MM' of epoch microseconds; NULL for NULL input."""
    return F.date_format(utc_date(micros), "yyyy-MM")


def utc_hour(micros: str | Column) -> Column:
    """The instant truncated to its UTC clock hour."""
    return F.timestamp_micros(F.floor(col(micros) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_minute(micros: str | Column) -> Column:
    """The instant truncated to its UTC clock minute."""
    return F.timestamp_micros(F.floor(col(micros) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE))


def whole_seconds(micros: str | Column) -> Column:
    """The instant truncated to whole seconds (toward negative infinity)."""
    return F.timestamp_seconds(F.floor(col(micros) / F.lit(1_000_000)))


def iso_utc_text(ts: str | Column) -> Column:
    """A timestamp as 'yyyy-MM-ddTHH:mm:ss.ffffff+00:00' in UTC."""
    return F.date_format(utc_ntz(F.unix_micros(col(ts))), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Decimal rounding with halves away from zero (Spark ``round``)."""
    return F.round(col(c), digits)


def clamp(c: str | Column, low: float, high: float) -> Column:
    """Clamp a value into [low, high]; NULL stays NULL (unlike least/greatest)."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.lit(high), F.greatest(F.lit(low), x)))


def is_finite(c: str | Column) -> Column:
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
DIGITS_TEXT = r"^[0-9]+\z"


def keep_rows(df, cond: Column):
    """Keep the rows where ``cond`` is true, as a generator instead of a filter.

    A filter on a column computed through several projections is pushed down
    by substituting every alias, which can inline a whole parsing pipeline
    into one predicate.  Exploding a zero-or-one element array keeps the
    condition where it is computed.
    """
    return df.select("*", F.explode(F.when(cond, F.array(F.lit(0)))).alias("_kept")).drop("_kept")


def stage(df):
    """Write a derived table to a fresh folder under the shared checkpoint directory and read it back.

    For a table that later steps read more than once: it is computed once,
    the lineage is cut, and lost executors cost nothing.
    """
    from tapelake.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, "tapelake", "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_small(df, max_broadcast_rows: int | None = None):
    """Write a small derived table to a fresh folder under the shared checkpoint directory and read it back.

    Used for tables bounded by a dimension (one row per group, at most N rows
    per symbol) that later steps read more than once or join: the table is
    computed once, the lineage is cut, lost executors cost nothing, and a
    later run never sees a stale cached copy.  With ``max_broadcast_rows`` the
    result carries a broadcast hint only if its row count (read from the
    written files) is within the bound; above it, joins shuffle as usual.
    """
    staged = stage(df)
    if max_broadcast_rows is not None and staged.count() <= max_broadcast_rows:
        return F.broadcast(staged)
    return staged
