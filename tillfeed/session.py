"""Spark session creation and configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Broadcast hints are used only for join inputs of known or bounded size. Spark checks the size of
# other inputs and shuffles large ones; these settings split skewed keys in every shuffle join.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small to retain one batch's compiled classes for the next.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Per session and config key: the number of active ``switched_on`` blocks and the value to restore.
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}
_conf_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillfeed")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(conf or {})}).getOrCreate()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` to unset keys only, since the session may be owned by the caller."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def switched_on(spark: SparkSession, key: str) -> Iterator[None]:
    """Enable a boolean config within a block. If blocks overlap, the last to exit restores it."""
    override_key = spark, key
    with _conf_lock:
        _original_conf_values.setdefault(override_key, spark.conf.get(key))
        _active_override_counts[override_key] += 1
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        with _conf_lock:
            _active_override_counts[override_key] -= 1
            if not _active_override_counts[override_key]:
                del _active_override_counts[override_key]
                spark.conf.set(key, _original_conf_values.pop(override_key))
