"""Hadoop file system helpers that work with any location Spark can read."""

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class ParquetLayout(NamedTuple):
    """Row and row group counts from a Parquet file's footer."""

    rows: int
    row_groups: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. File system errors propagate to the caller."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if needed and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories created by the current job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent_dir` that is deleted when the application exits."""
    path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def parquet_layout(spark: SparkSession, file_uri: str) -> ParquetLayout:
    """Read the row and row group counts of a Parquet file, given a URI from `DataFrame.inputFiles`."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, spark._jvm.java.net.URI(file_uri)
    )
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(file_system.getConf(), hadoop_path)) as reader:
        return ParquetLayout(reader.getRecordCount(), len(reader.getRowGroups()))


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
