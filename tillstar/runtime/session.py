"""Helpers for reading and overriding the caller's Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with `prefix`, with the prefix stripped."""
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM (local mode)."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all tasks share the driver's local file system."""
    return spark.conf.get("spark.master").startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bytes_per_task(spark: SparkSession) -> int:
    """The most input that one task should read: `spark.sql.files.maxPartitionBytes`."""
    return _sql_conf(spark).filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, as shown by `explain("cost")`, without reading any data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(df) <= _sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def _sql_conf(spark: SparkSession):
    """Return the JVM `SQLConf`, which exposes sizes such as '128MB' as byte counts."""
    return spark._jsparkSession.sessionState().conf()
