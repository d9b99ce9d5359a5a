"""Access to the input tables of a folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercalake import schemas
from mercalake.session import apply_job_conf


def input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table `name` stored as `<tables_dir>/<name>.parquet`."""
    apply_job_conf(spark)
    reader = spark.read
    schema = schemas.INPUTS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
