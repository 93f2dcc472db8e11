"""SQL expressions for UTC calendar fields, independent of the session time zone."""

from datetime import datetime

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _periods_since_epoch(timestamp_expr: str, period_micros: int) -> str:
    micros = f"unix_micros({timestamp_expr})"
    return f"(({micros} - pmod({micros}, {period_micros})) DIV {period_micros})"


def utc_day(timestamp_expr: str) -> str:
    return (
        f"date_from_unix_date(int({_periods_since_epoch(timestamp_expr, DAY_MICROS)}))"
    )


def utc_hour_start(timestamp_expr: str) -> str:
    return f"timestamp_micros({_periods_since_epoch(timestamp_expr, HOUR_MICROS)} * {HOUR_MICROS})"


def utc_hour_of_day(timestamp_expr: str) -> str:
    return f"int(pmod({_periods_since_epoch(timestamp_expr, HOUR_MICROS)}, 24))"


def is_utc_weekend(timestamp_expr: str) -> str:
    return f"(weekday({utc_day(timestamp_expr)}) >= 5)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp``, which must be timezone-aware, as a SQL timestamp literal."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP '{timestamp.isoformat()}'"
