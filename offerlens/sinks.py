"""Sinks: publish (replace), append, views and result files.

Tables are Parquet datasets addressed by path, so any executor can read what a job wrote.
``publish_table`` replaces data and schema on each run; ``append_table`` refuses schema
drift by checking the existing schema first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` (data and schema) and return it read back."""
    df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(path)
    # With the schema given, folder names keep their column's type.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write; any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``; a schema different from the table's is refused."""
    existing = existing_table(df.sparkSession, path)
    if existing is not None and [(f.name, f.dataType) for f in existing.schema] != [
        (f.name, f.dataType) for f in df.schema
    ]:
        raise ValueError(f"schema drift refused for {path}: {df.schema.simpleString()}")
    df.write.mode("append").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view (a view, not a materialized table)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (an empty input still leaves an empty result folder)."""
    df.write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header line; quotes are escaped by doubling."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)

