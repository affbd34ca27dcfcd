"""Parquet tables that are replaced or appended atomically.

Plain Parquet folders cannot be changed in place, and overwriting a folder
that the same plan reads destroys it.  A :class:`TableStore` therefore never
rewrites data files: each write goes to a new data folder under the table,
and the table only changes when a numbered commit file naming its data
folders is created.  Readers always see the last complete commit, so a job
that stops half way leaves the previous contents visible, and a rerun simply
writes a new folder and commits again.  Nothing is deleted.

Layout of a table ``name`` under ``root``::

    root/name/batch=<id>/...        data of one write (Parquet, maybe partitioned)
    root/name/_commits/<n>.json     {"dirs": [...], "schema": ..., "meta": {...}}

A commit names data folders down to the partition (``batch=<id>/year=2024``), so
a later one can replace a single year.  One scan reads all of them.

Two writers at once are told apart by a rename that fails if its target exists.
HDFS and local folders do that; many object stores don't, and there a table must
have one writer at a time.

All file-system access goes through the Hadoop FileSystem API, so roots on
HDFS or object stores work the same as local folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcube.schema import TableSpec

_BATCH = "batch"


class TableStore:
    """A folder of atomically committed Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- commits -----------------------------------------------------------
    def _commit_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _last_commit(self, name: str) -> tuple[int, dict] | None:
        path = self._Path(self._commit_dir(name))
        if not self._fs.exists(path):
            return None
        numbers = [
            int(st.getPath().getName()[:-5])
            for st in self._fs.listStatus(path)
            if st.getPath().getName().endswith(".json")
        ]
        if not numbers:
            return None
        n = max(numbers)
        stream = self._fs.open(self._Path(f"{self._commit_dir(name)}/{n:020d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return n, json.loads("\n".join(lines))

    def _commit(self, name: str, dirs: list[str], schema: T.StructType, partition_by, meta: dict) -> None:
        last = self._last_commit(name)
        n = 1 if last is None else last[0] + 1
        # How far each stream has come stays known, whoever commits next.
        streams = {**({} if last is None else last[1]["meta"].get("streams", {})), **meta.get("streams", {})}
        body = json.dumps(
            {
                "dirs": dirs,
                "schema": schema.json(),
                "partition_by": list(partition_by),
                "meta": {**meta, "streams": streams},
            }
        )
        # A finished file is renamed into place, so a reader never finds half a commit.
        unfinished = self._Path(f"{self._commit_dir(name)}/{n:020d}-{uuid.uuid4().hex}.tmp")
        out = self._fs.create(unfinished, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        # Without options, the rename fails if another writer committed the same number first.
        context = self.spark.sparkContext
        fs = context._jvm.org.apache.hadoop.fs
        files = fs.FileContext.getFileContext(self._fs.getUri(), context._jsc.hadoopConfiguration())
        no_options = context._gateway.new_array(getattr(fs, "Options$Rename"), 0)
        files.rename(unfinished, self._Path(f"{self._commit_dir(name)}/{n:020d}.json"), no_options)

    # -- public API --------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._last_commit(name) is not None

    def meta(self, name: str) -> dict:
        last = self._last_commit(name)
        return {} if last is None else last[1].get("meta", {})

    def read(self, name: str, folders: list[str] | None = None, with_folder: bool = False) -> DataFrame:
        """The table as last committed (or only the given data ``folders``).

        ``with_folder`` adds a ``_folder`` column naming each row's data
        folder, so a later commit can replace just the folders it touches.
        """
        last = self._last_commit(name)
        if last is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        info = last[1]
        schema = T.StructType.fromJson(json.loads(info["schema"]))
        dirs = info["dirs"] if folders is None else [d for d in info["dirs"] if d in set(folders)]
        if not dirs:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("_folder", F.lit(None).cast("string")) if with_folder else empty
        levels = [_BATCH, *info["partition_by"]]
        folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in levels])
        rows = (
            self.spark.read.schema(T.StructType([*schema.fields, T.StructField(_BATCH, T.StringType())]))
            .option("basePath", f"{self.root}/{name}")
            .parquet(*[f"{self.root}/{name}/{d}" for d in dirs])
        )
        return rows.select(*schema.fieldNames(), *([folder.alias("_folder")] if with_folder else []))

    def folders(self, name: str) -> list[str]:
        last = self._last_commit(name)
        return [] if last is None else list(last[1]["dirs"])

    def _write_dir(self, name: str, df: DataFrame, partition_by) -> str:
        folder = f"{_BATCH}={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{folder}")
        return folder

    def _parts(self, name: str, folder: str, partition_by) -> list[str]:
        """The partition folders that one write made; the folder itself without partitions."""
        if not partition_by:
            return [folder]
        found = self._fs.globStatus(self._Path(f"{self.root}/{name}/{folder}" + "/*=*" * len(partition_by)))
        depth = len(partition_by) + 1
        return sorted("/".join(st.getPath().toString().split("/")[-depth:]) for st in found or [])

    def overwrite(self, name: str, df: DataFrame, partition_by=(), meta: dict | None = None) -> None:
        """Replace the table's contents; readers switch only after the write completes."""
        self.commit_folder(name, self._write_dir(name, df, partition_by), df.schema, partition_by, meta)

    def append(
        self, name: str, df: DataFrame, partition_by=(), meta: dict | None = None, instead_of: Collection[str] = ()
    ) -> None:
        """Add rows to the table (creating it if absent) in one commit.

        The rows take the place of the data folders in ``instead_of``, if any,
        so ``df`` should carry what is to stay of them.
        """
        folder = self._write_dir(name, df, partition_by)
        kept = [d for d in self.folders(name) if d not in set(instead_of)]
        added = self._parts(name, folder, partition_by)
        self._commit(name, kept + added, df.schema, partition_by, {**(meta or {}), "added": added})

    def create_empty(self, spec: TableSpec) -> bool:
        """Create ``spec`` as an empty table unless it exists; True when created."""
        if self.exists(spec.name):
            return False
        self._commit(spec.name, [], spec.schema, spec.partition_by, {"created_empty": True})
        return True

    def write_spec(
        self,
        spec: TableSpec,
        df: DataFrame,
        mode: str = "overwrite",
        meta: dict | None = None,
        instead_of: Collection[str] = (),
    ):
        """Write ``df`` conformed to ``spec`` (column order and types)."""
        conformed = df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in spec.columns])
        if mode == "overwrite":
            self.overwrite(spec.name, conformed, spec.partition_by, meta)
        elif mode == "append":
            self.append(spec.name, conformed, spec.partition_by, meta, instead_of)
        else:
            raise ValueError(f"unknown write mode {mode!r}")

    def stage_folder(self, name: str, df: DataFrame, partition_by=()) -> str:
        """Write a data folder without committing it (for multi-table commits)."""
        return self._write_dir(name, df, partition_by)

    def commit_folder(self, name: str, folder: str, schema: T.StructType, partition_by=(), meta=None):
        self._commit(name, self._parts(name, folder, partition_by), schema, partition_by, meta or {})

    def remove_own_folder(self, path: str) -> None:
        """Delete an uncommitted staging folder that this run wrote itself."""
        if not path.startswith(self.root + "/") or "/_staging_" not in path:
            raise ValueError(f"refusing to remove {path}: not a staging folder of this store")
        self._fs.delete(self._Path(path), True)
