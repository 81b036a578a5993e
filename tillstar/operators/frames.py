"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.schema import Columns, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns to `df` to identify its rows in a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def create_metrics_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of job metrics, such as row counts, that can be read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows]), to_ddl(columns)
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each named table using a single Spark action."""
    names = union_all(df.select(lit(name).alias("name")) for name, df in tables.items())
    return dict.fromkeys(tables, 0) | dict(names.groupBy("name").count().collect())
