"""Reading the typed tables by name.

A table is read either from a folder of Parquet tables (``<dir>/<name>.parquet``)
or, without a folder, from the session catalog. Column pruning and filter
pushdown happen at the scan because callers select and filter lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, data_dir: str | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` if given, else from the catalog."""
    if data_dir is None:
        return spark.read.table(name)
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str | None, *names: str) -> list[DataFrame]:
    """Read several tables by name, in order."""
    return [read_table(spark, name, data_dir) for name in names]
