"""Temporary Spark session config overrides, scoped to a ``with`` block."""

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
# Per session and config key: the user's original value, then each active override in entry order.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = (
    defaultdict(dict)
)


@contextmanager
def override_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings``, then restore the originals, even if contexts overlap across threads."""
    token = object()
    with _lock:
        for key, value in settings.items():
            overrides = _active_overrides[spark, key]
            overrides.setdefault("user", spark.conf.get(key, None))
            overrides[token] = str(value)
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _active_overrides[spark, key]
    del overrides[token]
    *earlier_values, value = overrides.values()
    if not earlier_values:
        del _active_overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
