"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC dates, ANSI casts, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keyed stream state lives on the executors' disks, not in their memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "mercalake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings that change results (time zone, ANSI casts) or where stream state is kept."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, DEFAULT_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and scratch tables go there, never to a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the cluster")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/mercalake/{label}-{uuid.uuid4().hex[:12]}"


class StoredTables:
    """Intermediate results of one job, written to the shared folder and read back.

    This cuts the lineage with files that outlive any executor, and gives Spark the real size
    of what follows. A table stays until it is dropped.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = fresh_workspace(spark, label)
        self.written: list[tuple[DataFrame, str]] = []
        self.count = 0

    def store(self, df: DataFrame, **options) -> DataFrame:
        """The rows, written and read back; `options` are those of the Parquet writer."""
        path = f"{self.root}/{self.count:04d}"
        self.count += 1
        df.write.options(**options).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.written.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that this object wrote and nothing reads any more."""
        self._remove([path for table, path in self.written if table is stored])
        self.written = [entry for entry in self.written if entry[0] is not stored]

    def finish(self, result: DataFrame) -> DataFrame:
        """Store the job's result and remove all tables it was made from."""
        made_from = [path for _, path in self.written]
        stored = self.store(result)
        self._remove(made_from)
        self.written = self.written[-1:]
        return stored

    def _remove(self, paths: list[str]) -> None:
        for path in paths:
            hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
