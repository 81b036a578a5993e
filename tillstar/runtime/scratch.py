"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstar.runtime import storage
from tillstar.runtime.session import runs_on_one_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# The `scratch_scope` directory is stored as a local property so that `run_concurrently` threads inherit it.
_SCOPE_PROPERTY = "tillstar.scratch.scope"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if runs_on_one_machine(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under `spark.checkpoint.dir`, deleted when the application or `scratch_scope` ends."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_checkpoint_dir(spark)
    return storage.make_temporary_folder(spark, parent_dir, f"tillstar-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Anything that reads them must not be used afterwards."""
    outer_scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = create_scratch_folder(spark, "scope")
    spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        storage.remove_folder(spark, scope_dir)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate size
    statistics so that it can choose a broadcast join when the data is small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
