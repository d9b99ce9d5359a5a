"""Exactly-once results from at-least-once `foreachBatch` sinks.

Spark may run a micro-batch again after a failure. A `BatchTable` keeps each
micro-batch's output in its own `_batch=<id>` partition, and each attempt to write it in a
folder of its own. Only complete attempts are read. A replay of a micro-batch that is
already complete writes nothing, since it would compute the same rows from the same input
files and the same earlier partitions; one that was cut short is written anew. Work that
depends on earlier batches reads only partitions with a smaller id. Nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import StreamingQuery

from mercalake.sources.tables import list_names, path_exists

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "_attempt"


@dataclass
class BatchTable:
    """A Parquet table partitioned by micro-batch id."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def partition(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={int(batch_id)}"

    def complete(self, partition: str) -> str | None:
        """Folder of the attempt that was written to its end."""
        attempts = [f"{partition}/{name}" for name in list_names(self.spark, partition)]
        return next((path for path in attempts if path_exists(self.spark, f"{path}/_SUCCESS")), None)

    def committed(self, batch_id: int) -> bool:
        return self.complete(self.partition(batch_id)) is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows of micro-batch `batch_id` once; a replay of a committed batch is a no-op."""
        if self.committed(batch_id):
            return
        partition = self.partition(batch_id)
        attempt = len(list_names(self.spark, partition))
        (df.select(*self.schema.fieldNames()).write.mode("errorifexists")
         .parquet(f"{partition}/{ATTEMPT_COLUMN}={attempt}"))

    def read(self, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """All rows, or rows of micro-batches before `before`; empty when nothing was written."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        partitions = [name for name in list_names(self.spark, self.path) if name.startswith(f"{BATCH_COLUMN}=")
                      and (before is None or int(name.split("=")[1]) < before)]
        paths = [path for name in partitions if (path := self.complete(f"{self.path}/{name}"))]
        df = (self.spark.read.schema(full).option("basePath", self.path).parquet(*paths).select(*full.fieldNames())
              if paths else self.spark.createDataFrame([], full))
        return df if with_batch else df.drop(BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one micro-batch that is complete."""
        return self.spark.read.schema(self.schema).parquet(self.complete(self.partition(batch_id)))


def piece_label(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other stream shares; a replay of it has the same name."""
    started = spark.read.text(f"{checkpoint}/metadata").first()["value"]  # holds the stream's own id
    return f"{json.loads(started)['id']}_{batch_id}"


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None, mode: str = "append") -> StreamingQuery:
    """Process everything the source holds now, in micro-batches, then stop.

    Progress is checkpointed; the next call resumes after the last committed micro-batch.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
