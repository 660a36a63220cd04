"""Column functions for typing text columns and resolving competing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_cast(text: Column, data_type: str) -> Column:
    """Cast; text that does not convert becomes ``NULL``."""
    return text.try_cast(data_type)


def strict_cast(text: Column, data_type: str, name: str, guard: Column | None = None) -> Column:
    """Cast, failing the job on ``NULL`` or unconvertible text.

    The check does not depend on the session's ANSI setting. ``guard`` limits the
    check (and the value) to rows where it holds, so that a filter the optimizer
    might evaluate later cannot let a discarded row fail the job.
    """
    value = text.try_cast(data_type)
    checked = F.when(
        value.isNull(), F.raise_error(F.concat(F.lit(f"bad {data_type} in {name}: "), F.coalesce(text, F.lit("NULL"))))
    ).otherwise(value)
    return checked if guard is None else F.when(guard, checked)


def strict_date(text: Column, fmt: str, name: str, guard: Column | None = None) -> Column:
    """Parse a date with ``fmt``; ``NULL`` stays ``NULL``, other unparsable text fails the job."""
    value = F.try_to_date(text, fmt)
    checked = F.when(text.isNull(), F.lit(None).cast("date")).when(
        value.isNull(), F.raise_error(F.concat(F.lit(f"bad date in {name}: "), text))
    ).otherwise(value)
    return checked if guard is None else F.when(guard, checked)


def require_all(checks: list[tuple[Column, str, Column]]) -> Column:
    """A row condition that is true, or fails the job naming the first failed check.

    Each check is ``(failed, name, value)``. Used as (part of) a filter, the
    checks run on every row that reaches the filter, even when a later
    projection no longer needs the checked columns.
    """
    cond = F.lit(True)
    for failed, name, value in reversed(checks):
        message = F.concat(F.lit(f"bad {name}: "), F.coalesce(value.cast("string"), F.lit("NULL")))
        cond = F.when(failed, F.raise_error(message).cast("boolean")).otherwise(cond)
    return cond


def flag_is_true(text: Column, true_text: str = "True") -> Column:
    """True only where ``text`` is exactly ``true_text``; ``NULL`` gives false."""
    return text.eqNullSafe(F.lit(true_text))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Unix seconds to a zone-less timestamp in UTC (0 is 1970-01-01 00:00:00), whatever the session time zone.

    Adding seconds to a zone-less epoch avoids the session-zone conversion
    that casting an instant to ``timestamp_ntz`` would apply.
    """
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def fill_zero_from(primary: Column, fallback: Column) -> Column:
    """``fallback`` where ``primary`` is 0, else ``primary``; a ``NULL`` primary stays ``NULL``."""
    return F.when(primary == 0, fallback).otherwise(primary)
