"""Tables that jobs leave behind for others to read, and copies needed only while a job runs.

A table is a folder of parts with a log beside them. Each log entry names one part, the
batch it came from, and whether it replaces everything before it. Entries are numbered and
never overwritten, so readers always find one current version, writers notice each other,
and a batch that is in the table already is not added again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from hearth.session import work_path

STAGED: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it wants it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free what its plan shuffled, which nobody reads again.

    Else shuffled data stay on the executors' disks until the driver's memory is next cleaned up.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(key, before)


class Table:
    """The table ``name`` in the session's shared folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, work_path(spark, f"tables/{name}")

    def entries(self) -> list[dict]:
        """Log entries of the current version, oldest first: number, part, batch and whether it replaces."""
        fs, log = file_system(self.spark, f"{self.root}/_log")
        if not fs.exists(log):
            return []
        found = []
        for path in sorted((s.getPath() for s in fs.listStatus(log)), key=lambda p: p.getName(), reverse=True):
            with_text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
            source = fs.open(path)
            found.append(json.loads(with_text.toString(source, "UTF-8")) | {"number": int(path.getName()[:8])})
            source.close()
            if found[-1]["replaces"]:
                break
        return found[::-1]

    def batches(self) -> list[str]:
        return [e["batch"] for e in self.entries() if e["batch"] is not None]

    def read(self, batch: str | None = None) -> DataFrame | None:
        """The current version, or what one batch added to it; None if there is nothing."""
        parts = [e["part"] for e in self.entries() if batch is None or e["batch"] == batch]
        return self.spark.read.parquet(*[f"{self.root}/{part}" for part in parts]) if parts else None

    def _commit(self, df: DataFrame, batch: str | None, replaces: bool) -> None:
        part = f"part-{uuid.uuid4().hex}"
        write_once(df, f"{self.root}/{part}")
        while True:
            entries = self.entries()
            if batch is not None and not replaces and batch in [e["batch"] for e in entries]:
                return  # another run of the same batch was faster
            number = entries[-1]["number"] + 1 if entries else 0
            fs, path = file_system(self.spark, f"{self.root}/_log/{number:08d}.json")
            try:
                out = fs.create(path, False)
            except Exception:
                if not fs.exists(path):
                    raise
                continue  # another writer took this number
            out.write(bytearray(json.dumps({"part": part, "batch": batch, "replaces": replaces}).encode()))
            out.close()
            return

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Make ``df`` the current version; readers of an earlier one are not disturbed."""
        self._commit(df, batch, True)
        return self.read()

    def append(self, df: DataFrame, batch: str) -> DataFrame:
        """Add ``df`` unless the table holds that batch; returns what the batch added, now or before."""
        if batch not in self.batches():
            self._commit(df, batch, False)
        return self.read(batch)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the current version of the table ``name`` and read it back."""
    return Table(df.sparkSession, name).replace(df)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` for the rest of a job, which reads it more than once, and read it back.

    Results may read it until they are written themselves; :func:`remove_staged` frees the space then.
    """
    path = work_path(df.sparkSession, f"staged/{name}", unique=True)
    write_once(df, path)
    STAGED.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> None:
    """Delete all staged copies that this process made; DataFrames that read them can't be used any more."""
    while STAGED:
        fs, path = file_system(spark, STAGED.pop())
        fs.delete(path, True)
