"""The serving SQL database: lookups and table copies over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Run a query in the database; with a partition column the read is split in ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, partitions: int = 8,
                 column_types: str | None = None) -> None:
    """Replace a serving table with every row of `df`.

    Rows are inserted by at most `partitions` concurrent connections in batches of
    `batch_size`; the table is truncated rather than dropped when it exists.
    """
    writer = (df.coalesce(partitions).write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


# The best-selling line of a month, as the serving database is asked before the top-line search.
# Without WITH, since Spark puts the query inside another one, where some databases reject that.
BEST_LINE_QUERY = """
SELECT str_linha, qtd FROM (
  SELECT str_linha, qtd,
         ROW_NUMBER() OVER (ORDER BY qtd DESC, str_linha ASC) AS position
  FROM tabela4_linha_ano_mes
  WHERE ano = {year} AND mes = {month} AND str_linha IS NOT NULL
) ranked WHERE position = 1
"""


def best_line_lookup(spark: SparkSession, url: str, year: int, month: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """The month's best-selling line read from the serving table `tabela4_linha_ano_mes`."""
    return read_jdbc(spark, url, BEST_LINE_QUERY.format(year=int(year), month=int(month)), properties)
