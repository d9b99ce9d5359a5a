"""Versioned tables in a folder: overwrite, append and read the current snapshot.

Each table lives under `<root>/<layer>/<name>/` as numbered version folders. An
overwrite writes the next version beside the current one and becomes current only once
Spark marks it complete (`_SUCCESS`), so a failed write leaves the old version readable
and a job may overwrite a table it is reading. Readers see only the current version,
never files of earlier ones. Rows are appended as a further folder beside the version,
which counts once it is complete. A version may also take over partitions of earlier ones,
named in a list beside it. One writer per table is assumed; this is not ACID.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, functions as F, types as T

from mercalake import schemas

_VERSION_PREFIX = "v"
_VERSION_DIGITS = 8
_TAKEN_OVER = "-taken-over.txt"
_ROW_GROUP_BYTES = 16 << 20


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the items directly inside a folder; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read a table folder or file in the given format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_parquet_glob(spark: SparkSession, folder: str, glob: str = "*",
                      recursive: bool = False) -> DataFrame:
    """Parquet files of a folder chosen by a file-name wildcard, without partition discovery."""
    return (spark.read.option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .parquet(folder))


def non_empty_input(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at `path`, or None when it is missing or has no rows.

    Only a missing path counts as missing; any other read error is raised.
    """
    from pyspark.errors import AnalysisException

    try:
        df = read_table(spark, path, fmt)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error):
            return None
        raise
    return None if df.isEmpty() else df


@dataclass
class Lakehouse:
    """Bronze, silver and gold tables under one root folder."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Small row groups, so that several tasks can share the reading of one file.
        return df.write.format(self.fmt).option("parquet.block.size", _ROW_GROUP_BYTES)

    def _versions(self, layer: str, name: str) -> list[int]:
        found = []
        for item in list_names(self.spark, self.location(layer, name)):
            if item.startswith(_VERSION_PREFIX) and item[1:].isdigit():
                found.append(int(item[1:]))
        return sorted(found)

    def _version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.location(layer, name)}/{_VERSION_PREFIX}{version:0{_VERSION_DIGITS}d}"

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest complete version, or None when the table does not exist."""
        for version in reversed(self._versions(layer, name)):
            path = self._version_path(layer, name, version)
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current snapshot, or None when the table does not exist yet."""
        path = self.current_path(layer, name)
        if path is None:
            return None
        reader = self.spark.read.format(self.fmt)
        schema = schema or schemas.STORED.get((layer, name))
        if schema is not None:
            reader = reader.schema(schema)
        added = [folder for folder in self._additions(layer, name, path) if path_exists(self.spark, f"{folder}/_SUCCESS")]
        found = reader.load([path, *added])
        for root, parts in self._taken_over(path).items():
            found = found.unionByName(reader.option("basePath", root).load([f"{root}/{part}" for part in parts]))
        return found

    def _taken_over(self, version_path: str) -> dict[str, list[str]]:
        """Partition folders that a version takes over, by the older version's folder that holds them."""
        hpath, fs = _hadoop_path(self.spark, f"{version_path}{_TAKEN_OVER}")
        if not fs.exists(hpath):
            return {}
        found: dict[str, list[str]] = {}
        for line in (row["value"] for row in self.spark.read.text(f"{version_path}{_TAKEN_OVER}").collect()):
            version, part = line.split("/", 1)
            found.setdefault(f"{version_path.rsplit('/', 1)[0]}/{version}", []).append(part)
        return found

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str) -> str:
        """Replace the partitions whose values of `column` occur in `df`; all others stay where they are.

        The table must be partitioned by that column alone. Only the new partitions are written. Rows
        appended since the last version are not supported.
        """
        current = self.current_path(layer, name)
        if current is None:
            return self.overwrite(df, layer, name, partition_by=[column])
        if self._additions(layer, name, current):
            raise ValueError(f"{layer}/{name} has appended rows; overwrite it first")
        version = self._versions(layer, name)[-1] + 1
        path = self._version_path(layer, name, version)
        # One value per partition, so this list is short.
        values = {row[0] for row in df.select(F.col(column).cast("string")).distinct().collect()}
        replaced = {f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for value in values}
        held = {current: [part for part in list_names(self.spark, current) if part.startswith(f"{column}=")]} | self._taken_over(current)
        kept = [f"{root.rsplit('/', 1)[1]}/{part}" for root, parts in held.items() for part in parts if part not in replaced]
        hpath, fs = _hadoop_path(self.spark, f"{path}{_TAKEN_OVER}")
        out = fs.create(hpath, True)  # counts once the version itself is complete
        out.write(bytearray("\n".join(kept).encode()))
        out.close()
        self._writer(df).mode("errorifexists").partitionBy(column).save(path)
        return path

    def read_or_empty(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """The current snapshot, or no rows when the table does not exist yet."""
        stored = self.read(layer, name, schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def _additions(self, layer: str, name: str, version_path: str) -> list[str]:
        """Folders of rows appended to a version, complete or not."""
        base = version_path.rsplit("/", 1)[1]
        return [f"{self.location(layer, name)}/{item}" for item in sorted(list_names(self.spark, self.location(layer, name)))
                if item.startswith(f"{base}.")]

    def read_non_empty(self, layer: str, name: str) -> DataFrame | None:
        """The current snapshot, or None when it is missing or empty (the stage is skipped)."""
        df = self.read(layer, name)
        return None if df is None or df.isEmpty() else df

    def overwrite(self, df: DataFrame, layer: str, name: str, replace_schema: bool = False,
                  partition_by: list[str] | None = None) -> str:
        """Replace all rows; unless `replace_schema`, the new rows must keep the schema.

        With `partition_by` the version is written in one folder per value, so readers
        filtering on those columns skip the other folders (partition columns read last).
        """
        current = self.read(layer, name)
        if current is not None and not replace_schema:
            old = sorted((f.name, f.dataType.simpleString()) for f in current.schema.fields)
            new = sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields)
            if old != new:
                raise ValueError(f"{layer}/{name}: schema {new} differs from stored {old}")
        versions = self._versions(layer, name)
        path = self._version_path(layer, name, (versions[-1] + 1) if versions else 1)
        writer = self._writer(df).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        if partition_by and not any(n[:1] not in "_." for n in list_names(self.spark, path)):
            # A partitioned write of no rows leaves no data file to read the schema from;
            # an empty unpartitioned version after it carries the schema.
            path = self._version_path(layer, name, int(path.rsplit("/", 1)[1][1:]) + 1)
            self.spark.createDataFrame([], df.schema).write.format(self.fmt).mode("errorifexists").save(path)
        return path

    def append(self, df: DataFrame, layer: str, name: str, once: str | None = None) -> str:
        """Add rows to the current version in one step; the first append creates the table.

        Rows of a write that was cut short are never read, so the same append can run again. With a label
        `once`, rows are added only if none were added to this version under that label.
        """
        path = self.current_path(layer, name)
        if path is None:
            if once is None:
                return self.overwrite(df, layer, name)
            path = self.overwrite(self.spark.createDataFrame([], df.schema), layer, name)
        if once is not None and self.appended(layer, name, once):
            return path
        current = self.read(layer, name)
        earlier = self._additions(layer, name, path)
        number = int(earlier[-1].rsplit(".", 1)[1].split("-")[0]) + 1 if earlier else 1
        added = f"{path}.{number:0{_VERSION_DIGITS}d}" + (f"-{once}" if once else "")
        self._writer(df.select(*current.columns)).mode("errorifexists").save(added)
        return added

    def appended(self, layer: str, name: str, once: str) -> bool:
        """Whether rows were added to the current version under this label."""
        path = self.current_path(layer, name)
        return path is not None and any(folder.endswith(f"-{once}") and path_exists(self.spark, f"{folder}/_SUCCESS")
                                        for folder in self._additions(layer, name, path))
