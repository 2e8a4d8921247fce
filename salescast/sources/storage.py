"""Where jobs write their tables, and how a finished write is recognised.

Tables go under a workspace folder that every executor can reach: the
session setting ``salescast.workspace`` if given, else a ``salescast`` folder
inside the cluster's ``spark.checkpoint.dir``. Only a local session with
neither setting falls back to a fresh temporary folder of its own.

Writes never overwrite: each attempt of a stage writes a new folder, and a
folder counts as done once Spark has written its ``_SUCCESS`` marker. A job
that stops part-way leaves an unfinished attempt, which readers ignore and a
rerun does not touch; the rerun writes a new attempt beside it.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_SETTING = "salescast.workspace"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on a local session if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="salescast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    root = spark.conf.get(WORKSPACE_SETTING, None)
    if root:
        checkpoint_root(spark)
        return root.rstrip("/")
    return checkpoint_root(spark) + "/salescast"


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{workspace(spark)}/{job}/run-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when Spark finished writing the folder (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def input_mark(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when the files at ``paths`` do: their sizes, number and time of change."""
    state = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        held = fs.getContentSummary(p)
        state.append(f"{path} {held.getLength()} {held.getFileCount()} {fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha256("\n".join(state).encode()).hexdigest()[:16]


def newest_months(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """The next free version number of a table kept in monthly versions, and each month's newest folder.

    Such a table holds ``version=<n>/ym=<year and month>`` folders. A version
    counts once its write has finished, and replaces the months it holds.
    """
    following, months = 1, {}
    for version in list_children(spark, root):
        following = int(version.rsplit("=", 1)[-1]) + 1
        if is_complete(spark, version):
            months |= {m.rsplit("/", 1)[-1]: m for m in list_children(spark, version) if "/ym=" in m}
    return following, sorted(months.values())


def read_months(spark: SparkSession, root: str, schema: str, only: Collection[int] | None = None) -> DataFrame:
    """The current rows of a table kept in monthly versions; with ``only``, of these months (year * 100 + month)."""
    _, months = newest_months(spark, root)
    chosen = [m for m in months if only is None or int(m.rsplit("=", 1)[-1]) in only]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*chosen).drop("version", "ym")


def replace_months(rows: DataFrame, root: str, cluster_by: list[str] | None = None) -> None:
    """Write new versions of the months (column ``ym``) that ``rows`` hold; all others stay as they are.

    Readers see the new months once the write has finished. Old versions stay for readers that began earlier.
    """
    version, _ = newest_months(rows.sparkSession, root)
    write_once(rows, f"{root}/version={version:08d}", partition_by=["ym"], cluster_by=cluster_by)


def completed_attempt(spark: SparkSession, stage_dir: str, mark: str = "") -> str | None:
    """The first finished attempt folder of a stage (for the input of that ``mark``), or None."""
    for child in list_children(spark, stage_dir):
        if child.rsplit("/", 1)[-1].startswith(f"attempt-{mark}") and is_complete(spark, child):
            return child
    return None


def clustered(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Range-partition rows by the folder columns (then ``cluster_by``) before a partitioned write.

    Each task then holds a contiguous slice of folders, so a write makes
    about one file per task instead of one per task and folder; the sampled
    range bounds split a large folder across several tasks rather than
    sending it to one.
    """
    return df.repartitionByRange(*partition_by, *(cluster_by or []))


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
               cluster_by: list[str] | None = None, dealt: bool = False, **options: str) -> str:
    """Write to a folder that must not exist yet; returns the path. Rows that are ``dealt`` out by folder already stay where they are."""
    if partition_by and not dealt:
        df = clustered(df, partition_by, cluster_by)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stage(spark: SparkSession, stage_dir: str, build: Callable[[], DataFrame], fmt: str = "parquet",
          partition_by: list[str] | None = None, read: Callable[[str], DataFrame] | None = None,
          cluster_by: list[str] | None = None, mark: str = "", dealt: bool = False, **options: str) -> DataFrame:
    """Run a stage once: reuse its finished output, else build and write a new attempt.

    With a ``mark`` (see ``input_mark``), only output made from that input is reused.

    Returns the stage's table as read back from storage, so later stages
    start from the written data instead of recomputing the lineage.
    """
    done = completed_attempt(spark, stage_dir, mark)
    if done is None:
        done = f"{stage_dir.rstrip('/')}/attempt-{mark}{uuid.uuid4().hex}"
        write_once(build(), done, fmt=fmt, partition_by=partition_by, cluster_by=cluster_by, dealt=dealt, **options)
    if read is not None:
        return read(done)
    return spark.read.format(fmt).options(**options).load(done)
