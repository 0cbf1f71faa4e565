"""Stored tables on any Hadoop-compatible path.

A table is a folder ``<root>/<name>`` holding immutable *versions* ``v<stamp>-<id>``. A version
becomes visible only once it carries a ``_COMMITTED`` marker, so a reader always sees the newest
complete version. Inside a version, rows live in *data folders* written by single Spark jobs; a
data folder counts only once Spark has marked it complete (``_SUCCESS``):

* **replace** writes a new version beside the current one and commits it at the end; a failed
  replace leaves the previous version current and untouched;
* **append** adds a data folder to the current version (creating the table when it is absent);
* **micro-batch append** names its data folder after the stream and batch id; a replayed batch
  whose folder is already complete is skipped, and a retry after a failed write goes to a fresh
  folder, so a batch lands exactly once.

Nothing here deletes or overwrites data: an incomplete folder is simply never read, and old
versions stay until an operator removes them.

Data folders are named ``load=<tag>`` so that Spark's partition discovery reads a version as one
table; a table may be further partitioned (for example ``plays`` by month), and then filters on
the partition column prune whole folders at planning time. Writes may sort rows within each task
so that Parquet row-group statistics let range filters skip data inside the files too.

A folder can also record the maximum of a column in a small ``_MAX_<column>`` file once it is
complete; the table's maximum is then read from these files, scanning only folders without one.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITTED = "_COMMITTED"
# Partition-style name of the data folders inside a version.
_LOAD = "load"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _jvm_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _stamp() -> str:
    return f"{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"


def new_tag() -> str:
    """A name for a data folder that no other has."""
    return f"a{_stamp()}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a temporary folder. On a cluster that would scatter the
    tables over the machines' own disks, so there the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base and not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        if not base:
            base = tempfile.mkdtemp(prefix="playstats-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def workspace_root(spark: SparkSession) -> str:
    """A fresh folder for this job's tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/playstats-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> str | None:
        """Path of the newest committed version, or None when the table does not exist."""
        base = self.path(name)
        versions = sorted(
            (v for v in _children(self.spark, base) if v.startswith("v")), reverse=True
        )
        for v in versions:
            if path_exists(self.spark, f"{base}/{v}/{_COMMITTED}"):
                return f"{base}/{v}"
        return None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        return self.read_version(version, schema)

    def read_version(
        self, version: str, schema: T.StructType | None = None, exclude: str | None = None
    ) -> DataFrame:
        """All data folders of a version (but ``exclude``), partition columns included."""
        reader = self.spark.read.option("basePath", version)
        if schema is not None:
            reader = reader.schema(schema)
        parts = [f"{version}/{c}" for c in self.data_folders(version) if c != exclude]
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"{version} holds no data; read it with its schema")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*parts).drop(_LOAD)

    def data_folders(self, version: str) -> list[str]:
        """Names of the complete data folders of a version (one listing call)."""
        return sorted(
            p.rsplit("/", 2)[-2] for p in _glob(self.spark, f"{version}/{_LOAD}=*/_SUCCESS")
        )

    def _write(
        self,
        df: DataFrame,
        folder: str,
        mode: str,
        partition_by: list[str] | None,
        sort_within: list[str] | None,
    ) -> None:
        if partition_by:
            # Cluster rows by partition value before writing, so each task writes few folders;
            # adaptive execution merges small partitions and splits a crowded value's partition.
            df = df.hint("rebalance", *partition_by)
        if sort_within:
            df = df.sortWithinPartitions(*(partition_by or []), *sort_within)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        tag: str | None = None,
        note: str | None = None,
    ) -> str:
        """Write ``df`` as a new version and make it current once it is complete.

        ``tag`` names the data folder; ``note`` is kept with the version, see :meth:`note`.
        """
        version = f"{self.path(name)}/v{_stamp()}"
        folder = f"{version}/{_LOAD}={tag or new_tag()}"
        self._write(df, folder, "errorifexists", partition_by, sort_within)
        if note is not None:
            _write_text(self.spark, f"{version}/_NOTE", note)
        _touch(self.spark, f"{version}/{_COMMITTED}")
        return version

    def note(self, name: str) -> str | None:
        """What the writer of the current version noted about its inputs."""
        version = self.current(name)
        return version and _read_text(self.spark, f"{version}/_NOTE")

    def folders(self, name: str) -> list[str]:
        """The complete data folders of a table's current version, relative to the store."""
        version = self.current(name)
        if version is None:
            return []
        return [f"{name}/{version.rsplit('/', 1)[1]}/{c}" for c in self.data_folders(version)]

    def note_inputs(self, version: str, tag: str, inputs: list[str]) -> None:
        """Before a data folder is written: what it will be made of."""
        _write_text(self.spark, f"{version}/_inputs/{tag}", "\n".join(inputs))

    def noted_inputs(self, version: str) -> dict[str, list[str]]:
        """The inputs noted for each complete data folder."""
        noted = {p.rsplit("/", 1)[1] for p in _glob(self.spark, f"{version}/_inputs/*")}
        tags = [c.removeprefix(f"{_LOAD}=") for c in self.data_folders(version)]
        return {
            t: (_read_text(self.spark, f"{version}/_inputs/{t}") or "").split("\n")
            for t in tags
            if t in noted
        }

    def state(self, name: str) -> str:
        """Names the exact content of a table: its version and complete data folders."""
        version = self.current(name)
        return f"{version} {self.data_folders(version)}" if version else ""

    def ensure(
        self, name: str, schema: T.StructType, partition_by: list[str] | None = None
    ) -> str:
        """Create an empty typed table when it does not exist; return its current version.

        An unpartitioned table gets one empty Parquet file carrying its schema. A partitioned one
        gets an empty committed version, since every data folder of a partitioned table must be
        partitioned; it is read with its declared schema.
        """
        version = self.current(name)
        if version is None:
            if partition_by:
                version = f"{self.path(name)}/v{_stamp()}"
                _touch(self.spark, f"{version}/{_COMMITTED}")
            else:
                version = self.replace(name, self.spark.createDataFrame([], schema))
        return version

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        tag: str | None = None,
    ) -> str:
        """Append ``df`` to the current version (creating the table when absent).

        Returns the new data folder, whose name ends with ``tag`` if one is given.
        """
        version = self.current(name)
        if version is None:
            version = self.replace(name, df, partition_by, sort_within, tag)
            return f"{version}/{self.data_folders(version)[0]}"
        folder = f"{version}/{_LOAD}={tag or new_tag()}"
        self._write(df, folder, "errorifexists", partition_by, sort_within)
        return folder

    def batch_prefix(self, stream: str, batch_id: int) -> str:
        """Name prefix of the data folders of one micro-batch of a stream."""
        return f"{_LOAD}=s{stream}-{batch_id:012d}-"

    def batch_done(self, version: str, stream: str, batch_id: int) -> bool:
        """Whether a complete data folder of this micro-batch already exists."""
        prefix = self.batch_prefix(stream, batch_id)
        return any(c.startswith(prefix) for c in self.data_folders(version))

    def append_batch(
        self,
        version: str,
        stream: str,
        batch_id: int,
        df: DataFrame,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        inputs: list[str] | None = None,
    ) -> str | None:
        """Exactly-once micro-batch append; returns the new folder, or None for a replay."""
        if self.batch_done(version, stream, batch_id):
            return None
        folder = f"{version}/{self.batch_prefix(stream, batch_id)}{_stamp()}"
        if inputs is not None:
            self.note_inputs(version, folder.rsplit(f"{_LOAD}=", 1)[1], inputs)
        self._write(df, folder, "errorifexists", partition_by, sort_within)
        return folder

    def record_max(self, folder: str, column: str) -> None:
        """Record the maximum of ``column`` over one complete data folder (reads that folder)."""
        value = (
            self.spark.read.parquet(folder).agg(F.max(column).cast("string")).first()[0]
        )
        _write_text(self.spark, f"{folder}/_MAX_{column}", "" if value is None else value)

    def column_max(
        self, name: str, column: str, schema: T.StructType, exclude_prefix: str | None = None
    ) -> int | None:
        """Largest non-NULL value of an integer column over the current version.

        Folders that recorded their maximum are not read; the others are scanned together.
        Folders whose name starts with ``exclude_prefix`` are left out.
        """
        version = self.current(name)
        if version is None:
            return None
        best, unrecorded = None, []
        has_record = {
            p.rsplit("/", 2)[-2] for p in _glob(self.spark, f"{version}/{_LOAD}=*/_MAX_{column}")
        }
        for c in self.data_folders(version):
            if exclude_prefix and c.startswith(exclude_prefix):
                continue
            recorded = (
                _read_text(self.spark, f"{version}/{c}/_MAX_{column}") if c in has_record else None
            )
            if recorded is None:
                unrecorded.append(f"{version}/{c}")
            elif recorded != "":
                best = int(recorded) if best is None else max(best, int(recorded))
        if unrecorded:
            scanned = (
                self.spark.read.schema(schema)
                .option("basePath", version)
                .parquet(*unrecorded)
                .agg(F.max(column))
                .first()[0]
            )
            if scanned is not None:
                best = scanned if best is None else max(best, scanned)
        return best


def materialize(df: DataFrame, name: str, store: TableStore, kind: str = "table") -> DataFrame:
    """Store a model by name and return it for later scans.

    ``kind="table"`` writes a new version to ``store`` and returns the stored rows (lineage cut,
    later scans read the files); ``kind="view"`` registers a temporary view and keeps the plan.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table":
        raise ValueError(f"kind must be 'table' or 'view', not {kind!r}")
    store.replace(name, df)
    return store.read(name)
