"""Read the raw relations from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from poolwise.schemas import RAW_TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in `folder`: a `name.parquet` file or directory."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw relation, selecting its columns in the published order.

    Only the listed columns are read, so the scan's ReadSchema stays minimal, and
    filters written later reach the Parquet reader as pushed filters.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = RAW_TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The raw relations of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
