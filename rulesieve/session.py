"""SparkSession builders and temporary configuration overrides."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, catalog and resources come from ``spark-submit`` unless given here."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()


def build_local_session(
    app_name: str, cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for trial runs and tests."""
    local_defaults = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
        # Planning and compilation dominate short runs; these three settings reduce that overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # On local disk, listing hundreds of partition directories on the driver is faster than scheduling a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a subprocess for every local file; vfork starts them faster.
        local_defaults["spark.driver.extraJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=vfork"
        )
    return build_session(
        app_name, f"local[{cores}]", {**local_defaults, **(settings or {})}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
