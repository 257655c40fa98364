"""Session helpers: where jobs keep their own output, and how tables are read."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running roadcast jobs")
        root = tempfile.mkdtemp(prefix="roadcast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context checkpoints into the shared folder; returns it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written
    copy. Iterative jobs (boosting rounds) then replan a short scan instead of the
    whole derivation, and the copy survives the loss of executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, *keys: object) -> str:
    """A folder under the checkpoint root for one job and one set of inputs.

    The same job over the same inputs and parameters maps to the same folder, so
    a restarted stream resumes from its checkpoint and a saved model is reused.
    """
    from roadcast import __version__

    digest = hashlib.sha1(repr((__version__,) + keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/roadcast/{job}/{digest}"


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of the files of a table; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "modificationTime", "length")


def input_state(spark: SparkSession, path: str) -> str:
    """A key that changes whenever a file of the table is added, replaced or removed."""
    marks = F.xxhash64("path", "modificationTime", "length")
    return str(tuple(input_files(spark, path).agg(F.count("*"), F.bit_xor(marks)).first()))


def stream_dir(spark: SparkSession, job: str, path: str, *keys: object) -> str:
    """The folder of a stream over the files of ``path``.

    A stream keeps its folder, and so its progress, while files are only added. If a file it was
    given has changed or gone, its results no longer describe the input, and a new folder starts.
    The files given to each run are noted before it begins.
    """
    root = job_dir(spark, job, path, *keys)
    current = cut_lineage(input_files(spark, path))
    given = None
    try:
        given = spark.read.parquet(f"{root}/given")
    except AnalysisException:  # the first run
        pass
    run = None
    if given is not None:
        same = current.withColumn("same", F.lit(1))
        checked = given.join(same, ["path", "modificationTime", "length"], "left")
        valid = checked.groupBy("run").agg(F.count_if(F.col("same").isNull()).alias("gone"), F.count("*").alias("files"))
        best = valid.where("gone = 0").orderBy(F.desc("files"), "run").first()
        run = best and best["run"]
        if run:
            current = current.join(given.where(F.col("run") == run), ["path", "modificationTime", "length"], "left_anti")
    run = run or uuid.uuid4().hex
    current.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/given")
    return f"{root}/{run}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/roadcast/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table: ``<data_dir>/<name>.parquet``, a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
