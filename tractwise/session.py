"""A session configured the way the library's jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "tractwise", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with adaptive execution on and the web UI off.

    Adaptive execution re-plans joins and shuffle partition counts from runtime
    sizes and splits skewed join partitions; every other setting is left to the
    cluster unless passed in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
