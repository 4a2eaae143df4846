"""Where jobs put the files they write, and small file-system helpers.

Jobs that write tables (snapshots, streams, layout rewrites) take explicit
paths.  The query entry points need a place of their own; they take it under
the shared folder the cluster names in ``spark.checkpoint.dir``, so that data
survives the loss of any executor.  Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, because machine-local folders do not survive executor
    loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    A lost executor then costs no earlier step, and later joins know the size in bytes.
    """
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    fs, jpath = fs_and_path(spark, path)
    fs.mkdirs(jpath)


def has_visible_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds any file or folder whose name does not start with ``_`` or ``.``."""
    fs, jpath = fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def last_commit(spark: SparkSession, table: str) -> int:
    """The number of the last micro-batch that a stream committed to ``table``, or -1."""
    fs, jpath = fs_and_path(spark, f"{table}/_spark_metadata")
    if not fs.exists(jpath):
        return -1
    names = [s.getPath().getName().removesuffix(".compact") for s in fs.listStatus(jpath)]
    return max((int(n) for n in names if n.isdigit()), default=-1)


def create_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a new small text file; returns False (writing nothing) if it already exists."""
    fs, jpath = fs_and_path(spark, path)
    try:
        out = fs.create(jpath, False)
    except Exception as err:
        if fs.exists(jpath):
            return False
        raise err
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`create_text_file`, or None when absent."""
    fs, jpath = fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source lists folders; a single file is matched through a glob
    that names exactly that file.
    """
    fs, jpath = fs_and_path(spark, path)
    if not (fs.exists(jpath) and fs.getFileStatus(jpath).isFile()):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]"
