"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearwatch import DEFAULT_SEED

# Characters stripped around class labels: space, tab, carriage return, line feed.
LABEL_PADDING = " \t\r\n"

# A plain decimal number as text: optional sign, digits with an optional
# fraction, optional exponent.  Words such as NaN or Infinity do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number as text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def clean_label(col: Column | str) -> Column:
    """Trim white space around a class label and upper-case it; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(LABEL_PADDING)))


def uniform_draw(id_col: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A repeatable uniform number in (0, 1) for an id and a purpose.

    The value is ``(int(first 8 hex digits of md5('<seed>:<purpose>:<id>')) + 0.5) / 2**32``.
    It depends only on seed, purpose and id, never on partitioning or row
    order, so splits, folds and shuffles are reproducible on any cluster.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)


def parse_number(text: Column) -> Column:
    """A finite double from decimal text, NULL for anything else (words, blanks, units)."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """A bigint from whole-number text, NULL when not an integer or out of range."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned interval of ``micros`` that holds ``ts`` (UTC, any session zone)."""
    m = F.lit(micros)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / m).cast("long") * m)


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall time 'YYYY-MM-DD hh:mm:ss', whatever the session time zone."""
    import datetime

    moment = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // datetime.timedelta(microseconds=1)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def with_evaluated_once(df, name: str, expr: Column):
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The optimizer substitutes a projected expression into every filter and
    projection that references it; for an expensive expression such as
    ``from_json`` with many field references that means many evaluations
    per row.  A one-element ``explode`` is a generator, which filters are
    not pushed through, so the value is computed once and reused.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
