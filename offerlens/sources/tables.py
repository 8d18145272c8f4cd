"""Table access by name.

A tables folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). Reading
through this module keeps scans lazy, so Catalyst prunes columns and pushes filters into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).offer_snapshot`` is the table as a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
