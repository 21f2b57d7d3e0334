"""A SparkSession with the settings the jobs are designed around.

Adaptive execution re-plans at run time from measured sizes: it broadcasts a
join side only when its real size is under the threshold, coalesces small
shuffle partitions, and splits skewed ones. Money is DECIMAL, so ANSI mode
stays on and overflows fail loudly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app: str = "ledgerlens", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``shuffle_partitions`` should make one partition of the largest shuffle
    (the current-version pick of the sales fact) about 128-256 MB; adaptive
    execution then coalesces the small shuffles that follow it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
