"""Landed sales and search results ingested as file streams into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercalake import schemas
from mercalake.plans.posts import merge_bronze_posts
from mercalake.plans.sales import merge_bronze_sales
from mercalake.sources.tables import Lakehouse
from mercalake.streaming.micro_batch import piece_label, run_available


def landed_stream(spark: SparkSession, source_dir: str, schema, fmt: str = "parquet",
                  max_files: int | None = None) -> DataFrame:
    """Files arriving in `source_dir`, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source_dir)


def ingest_sales(spark: SparkSession, source_dir: str, lake: Lakehouse, checkpoint: str,
                 fmt: str = "parquet") -> None:
    """Merge every landed-sales file not yet processed into bronze `vendas`, then stop.

    Each micro-batch runs the insert-only merge once, also when it is replayed after a failure. A load
    may come in several files, over several micro-batches; loads must arrive in ascending load time.
    """
    stream = landed_stream(spark, source_dir, schemas.LANDED_SALES, fmt)
    run_available(stream, lambda batch, number: merge_bronze_sales(lake, batch, piece_label(spark, checkpoint, number)),
                  checkpoint)


def ingest_search_results(spark: SparkSession, source_dir: str, lake: Lakehouse, checkpoint: str,
                          fmt: str = "parquet") -> None:
    """Merge every search-result file not yet processed into bronze `tweets`, then stop."""
    stream = landed_stream(spark, source_dir, schemas.SEARCH_HITS, fmt)
    run_available(stream, lambda batch, _id: merge_bronze_posts(lake, batch), checkpoint)


def ingest_sales_incremental(spark: SparkSession, source_dir: str, lake: Lakehouse, checkpoint: str,
                             fmt: str = "parquet") -> None:
    """Merge each landed-sales micro-batch into bronze, then upsert its loads into silver.

    The silver upsert reads back the stored bronze rows of the micro-batch's load batches
    rather than only the rows just inserted, so a micro-batch replayed after a failure
    between the two writes still reaches silver; applying the same upsert twice changes
    nothing.
    """
    from mercalake.plans.refresh import bronze_rows_of, upsert_silver_sales

    def handle(batch: DataFrame, number: int) -> None:
        merge_bronze_sales(lake, batch, piece_label(spark, checkpoint, number))
        upsert_silver_sales(lake, bronze_rows_of(lake, batch))

    run_available(landed_stream(spark, source_dir, schemas.LANDED_SALES, fmt), handle, checkpoint)
