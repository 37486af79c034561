"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution splits skewed partitions in joins and in writes partitioned by hour.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late trades spread even a small micro-batch over many hourly partitions, which are best written in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to the active overrides, newest first, followed by the original value.
_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "tapewick",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. If contexts overlap, the most recent active one takes precedence."""
    with _overrides_lock:
        for key, value in settings.items():
            values = _overrides.get((spark, key)) or [spark.conf.get(key)]
            spark.conf.set(key, value)
            _overrides[spark, key] = [value, *values]
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                values = _overrides.pop((spark, key))
                values.remove(value)
                if len(values) > 1:
                    _overrides[spark, key] = values
                spark.conf.set(key, values[0])
