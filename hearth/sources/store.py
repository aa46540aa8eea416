"""Versioned Parquet tables with an atomic commit marker.

Parquet cannot be updated in place and a table cannot be overwritten while it is
being read, so every job writes the tables it changes into a new version folder
and then creates one commit marker naming the folder of every table.  Readers
take the newest marker, so a job's tables (for example listings, manifest and
run log) become visible together or not at all.  One writer at a time.

A table is a list of folders: publishing replaces the list, appending adds to it,
so a log or a table of deliveries grows without being written again.  A table can also
be dealt into numbered folders, of which a job replaces only those it changes.  A marker also
carries the progress of every stream that works on the store.  Commits of other jobs
pass it on, so a stream finds its place again whatever happened in between.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

FOLDER = "folder"
CODEC = "zstd"  # every version of a table is written, so small files matter


@dataclass
class Dealt:
    """Rows of a table in ``folders`` numbered folders; ``number`` gives a row's folder, from 0.

    ``only`` names the folders that the rows replace, all of them if not given.
    ``stored`` are more rows, read from these folders: they are copied by the tasks that read them.
    """

    rows: DataFrame
    number: Column
    folders: int
    only: Collection[int] | None = None
    stored: DataFrame | None = None

    def write(self, path: str) -> dict[int, str]:
        """Write the rows; returns the path of each folder that has any."""
        rows = self.rows.withColumn(FOLDER, self.number)
        numbers = range(self.folders) if self.only is None else self.only
        # Rebalancing gives a folder with very many rows to several tasks.
        rows = rows.hint("rebalance", FOLDER)
        if self.stored is not None:
            rows = self.stored.withColumn(FOLDER, self.number).unionByName(rows)
        rows.write.mode("errorifexists").partitionBy(FOLDER).parquet(path, compression=CODEC)
        return {i: f"{path}/{FOLDER}={i}" for i in numbers}


@dataclass
class Staged:
    """A table's next rows, written ahead of the commit that names their folder."""

    path: str
    rows: DataFrame


def _number(path: str) -> int | None:
    """Number of a dealt table's folder; None for any other folder."""
    name, _, number = path.rpartition("/")[2].partition("=")
    return int(number) if name == FOLDER and number.isdigit() else None


class TableStore:
    """Tables under ``root``: data in ``v{n}-{attempt}/{table}``, commits in ``_commits/{n:09d}.json``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- commits -----------------------------------------------------------
    def _commit_dir(self):
        return self._Path(f"{self.root}/_commits")

    def version(self) -> int:
        """Newest committed version, 0 for an empty store."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        versions = [int(n.split(".")[0]) for n in names if n.endswith(".json")]
        return max(versions, default=0)

    def commit_info(self, version: int | None = None) -> dict:
        """The commit marker of a version (the newest by default)."""
        v = self.version() if version is None else version
        if v == 0:
            return {"version": 0, "tables": {}, "info": {}, "progress": {}}
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{v:09d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(lambda: reader.readLine() or "", ""))
        finally:
            stream.close()
        return json.loads(text)

    def progress(self, stream: str) -> dict:
        """What a stream recorded with its last commit; empty before the first."""
        return self.commit_info()["progress"].get(stream, {})

    # -- reads -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        """Whether the folder holds a file or folder of this name."""
        return self._fs.exists(self._Path(f"{self.root}/{name}"))

    def has(self, name: str) -> bool:
        return name in self.commit_info()["tables"]

    def folders(self, name: str) -> int:
        """Number of folders that a table's rows are dealt into; 0 if they are not."""
        return self.commit_info().get("folders", {}).get(name, 0)

    def read_folders(self, name: str, numbers: Collection[int], schema: T.StructType) -> DataFrame:
        """The rows in some of a table's numbered folders."""
        paths = [p for p in self.commit_info()["tables"][name] if _number(p) in numbers]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Newest committed state of a table; a missing table reads as empty when a schema is given."""
        tables = self.commit_info()["tables"]
        if name not in tables:
            if schema is None:
                raise KeyError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*tables[name])

    # -- writes ------------------------------------------------------------
    def stage(self, name: str, rows: DataFrame) -> Staged:
        """Write a table's next rows, so that a job can check them before it publishes them."""
        path = f"{self.root}/staged-{uuid.uuid4().hex[:12]}/{name}"
        rows.write.mode("errorifexists").parquet(path, compression=CODEC)
        return Staged(path, self.spark.read.parquet(path))

    def publish(self, tables: dict[str, DataFrame | Dealt | Staged], info: dict | None = None, append: dict[str, DataFrame] | None = None,
                progress: dict[str, dict] | None = None) -> int:
        """Write the given tables as the next version and commit them together.

        Tables in ``append`` gain the given rows, and tables not given keep their
        previous version, as do the folders of a dealt table that are not replaced.  ``progress`` names streams and where they are now; other
        streams keep their place.  The data is written
        before the marker, so a failed job leaves no visible change.  Each attempt
        writes to its own folder, and the marker gets its name once it is complete,
        so a job can be run again after a failure at any point.
        """
        current = self.commit_info()
        version = current["version"] + 1
        attempt = uuid.uuid4().hex[:12]
        locations, folders = dict(current["tables"]), dict(current.get("folders", {}))
        for name, df in [*tables.items(), *(append or {}).items()]:
            path = f"{self.root}/v{version}-{attempt}/{name}"
            folders.pop(name, None)
            if isinstance(df, Staged):
                locations[name] = [df.path]
                continue
            if isinstance(df, Dealt):
                written = df.write(path)
                kept = [] if df.only is None else [p for p in locations[name] if _number(p) not in written]
                locations[name] = kept + [p for p in written.values() if self._fs.exists(self._Path(p))]
                if locations[name]:
                    folders[name] = df.folders
                    continue
                path, df = f"{path}/none", df.rows.limit(0)  # a table without rows still has columns
            df.write.mode("errorifexists").parquet(path, compression=CODEC)
            locations[name] = [*(current["tables"].get(name, []) if name in (append or {}) else []), path]
        marker = {"version": version, "tables": locations, "folders": folders, "info": info or {},
                  "progress": current["progress"] | (progress or {})}
        final = self._Path(f"{self.root}/_commits/{version:09d}.json")
        draft = self._Path(f"{self.root}/_commits/_{version:09d}-{attempt}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(marker, default=str).encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer")
        return version
