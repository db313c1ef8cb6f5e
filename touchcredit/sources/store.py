"""Stored tables that readers never see half-written.

Each write goes to a fresh version folder ``<root>/<name>/v<millis>-<id>``.
Only after Spark has committed the files is an empty marker
``<root>/<name>/_commits/<version>`` created; readers open the newest marked
version. A job stopped mid-write leaves an unmarked folder that no reader
opens, and running it again simply commits a newer identical version.

A range of a table can be replaced without rewriting the rest: the new rows
are a version of their own, and its marker lists the older versions that still
count and the ranges that no longer do. Readers put these layers together, so
they see a replaced range either wholly old or wholly new.

Old versions are kept: the store only ever adds files, so it never removes a
path it did not create in the same run.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def default_root(spark: SparkSession) -> str:
    """Tables go under the session's warehouse folder unless a root is given.

    Spark's own default for it is a folder of the machine that started the
    session. On a cluster, tables then go under the folder for checkpoints, which
    all machines share.
    """
    folder, context = spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext
    if not context.master.startswith("local") and _is_spark_default(spark, folder):
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.getCheckpointDir():
            # Spark gives each session a folder of its own below the one that was set.
            folder = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
        if not folder:
            raise ValueError(
                "stored tables need a folder that all machines share: "
                "set spark.sql.warehouse.dir or spark.checkpoint.dir, or pass TableStore a root"
            )
    return _join(folder, "touchcredit")


def _is_spark_default(spark: SparkSession, warehouse: str) -> bool:
    """Whether the warehouse is the folder Spark takes when none was set."""
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(warehouse).toUri()
    return path.getScheme() in (None, "file") and path.getPath() == _join(started_in, "spark-warehouse")


class TableStore:
    """A folder of versioned Parquet tables with atomic replace."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or default_root(spark)

    # -- file system helpers (Hadoop FS through the session's JVM) --------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _list_names(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def _touch(self, path: str, text: str = "") -> None:
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _text(self, path: str) -> str:
        fs, p = self._fs_path(path)
        source = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    # -- tables -----------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return _join(self.root, name)

    def current_version(self, name: str) -> str | None:
        names = [n for n in self._list_names(_join(self.table_dir(name), COMMITS)) if n.startswith("v")]
        return names[-1] if names else None

    def _layers(self, name: str) -> list[dict]:
        """Versions that make up the table, each with the range it covers and the ranges it has lost."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        text = self._text(_join(self.table_dir(name), COMMITS, version))
        return json.loads(text) if text else [{"version": version, "covers": None, "lost": []}]

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and commit it; returns the version."""
        version = self._write_files(df, name, partition_by)
        self._touch(_join(self.table_dir(name), COMMITS, version))
        return version

    def _write_files(self, df: DataFrame, name: str, partition_by: list[str] | None) -> str:
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(_join(self.table_dir(name), version))
        return version

    def open_run(self, inputs: str) -> str:
        """Name of the unfinished run over inputs with this fingerprint, or of a new one."""
        runs = _join(self.root, "_runs")
        attempt = 0
        while self._exists(_join(runs, f"{inputs}-{attempt}", "_finished")):
            attempt += 1
        return f"{inputs}-{attempt}"

    def finish_run(self, run_id: str) -> None:
        self._touch(_join(self.root, "_runs", run_id, "_finished"))

    def write_once(self, df: DataFrame, name: str, run_id: str, partition_by: list[str] | None = None) -> bool:
        """Write ``name`` unless run ``run_id`` already committed it; True if written.

        A job restarted with the same run id skips the tables it finished
        before the stop and redoes only the rest.
        """
        marker = _join(self.root, "_runs", run_id, name)
        if self._exists(marker) and self.exists(name):
            return False
        self.write(df, name, partition_by)
        self._touch(marker)
        return True

    def read(self, name: str) -> DataFrame:
        """The current table; replaced ranges are filtered out of older layers before they are read."""

        def layer(part: dict) -> DataFrame:
            rows = self.spark.read.parquet(_join(self.table_dir(name), part["version"]))
            for column, first, last in part["lost"]:
                rows = rows.where(~F.coalesce(F.col(column).between(first, last), F.lit(False)))
            return rows

        return reduce(DataFrame.unionByName, map(layer, self._layers(name)))

    def replace_range(self, df: DataFrame, name: str, column: str, first: object, last: object) -> str:
        """Replace all rows of ``name`` with ``column`` in ``first..last`` by ``df``, which may be empty.

        Only ``df`` is written. Running it again with the same rows leaves the
        same table.
        """
        lost = [column, str(first), str(last)]
        kept = [
            {**part, "lost": [*(x for x in part["lost"] if x != lost), lost]}
            for part in self._layers(name)
            if part["covers"] != lost
        ]
        version = self._write_files(df, name, None)
        layers = [*kept, {"version": version, "covers": lost, "lost": []}]
        self._touch(_join(self.table_dir(name), COMMITS, version), json.dumps(layers))
        return version


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``).

    When the session names none, a folder beside the stored tables is used.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return d or _join(default_root(spark), "_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the session's checkpoint folder.

    Iterative jobs call this each round so recovery after a lost executor
    rereads the last round instead of replaying every round.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
