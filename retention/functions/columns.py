"""Column expressions used across the pipeline.

Every function returns a ``Column`` built from Spark built-ins so that it
stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reference date of the churn data set: day counts are taken to it.
AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0)

# Raw feed dates are month-first text.  The strict form needs a two-digit hour;
# the lenient form (used by the scoring-side cleaning) accepts one or two.
RAW_DATE_STRICT = "MM-dd-yyyy HH:mm:ss"
RAW_DATE_LENIENT = "MM-dd-yyyy H:mm:ss"
# The date parser alone would also take longer hours and signed five-digit years.
RAW_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_sha1(c: str | Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 text; NULL stays NULL."""
    return F.sha1(_col(c).cast("binary"))


def title_case(c: str | Column) -> Column:
    """Upper-case the first character after each space, lower-case the rest."""
    return F.initcap(_col(c))


def parse_raw_date(c: str | Column, pattern: str = RAW_DATE_STRICT) -> Column:
    """Parse raw feed date text; anything malformed or impossible gives NULL.

    The parse is strict: fixed-width fields, nothing before or after, and real
    calendar times only (no 30 February, no month 13).
    """
    text = _col(c)
    return F.when(text.rlike(RAW_DATE_SHAPE), F.try_to_timestamp(text, F.lit(pattern)))


def cast_int(c: str | Column) -> Column:
    """Truncate a double toward zero (2.9 -> 2), map booleans to 0/1; bad values give NULL."""
    return _col(c).try_cast("int")


def as_of_literal(as_of: dt.datetime | str | None = None) -> Column:
    """The query's notion of "now": a fixed literal, else the query start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:  # times without a zone mean UTC, whatever zone this machine is in
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def days_between(end: Column, start: str | Column) -> Column:
    """Calendar days from the UTC date of ``start`` to that of ``end``; NULL-safe."""
    return F.datediff(F.to_date(end), F.to_date(_col(start)))


def key_uniform(key: str | Column, seed: int, purpose: str) -> Column:
    """A repeatable uniform draw in [0, 1) derived from a key, a seed and a purpose.

    The draw depends only on its inputs, never on partitioning or task order,
    so it survives retries and repartitioning.  It uses the first 52 bits of
    ``md5(seed:purpose:key)``, which other engines can recompute exactly.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), _col(key).cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return bits.cast("double") / F.lit(float(1 << 52))
