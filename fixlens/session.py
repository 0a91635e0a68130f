"""Session settings and the shared work folder.

Jobs that write datasets, cut lineage or keep streaming state do so under the
folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session; only a local session without one gets a fresh private folder.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Spark's setting (4.1 and later) to delete shuffle files at the end of a query.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fixlens") -> SparkSession:
    """A session with the settings the jobs are written for (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def telling_case_apart(spark: SparkSession) -> SparkSession:
    """A session like ``spark``, with its settings, in which ``field`` and ``Field`` are two columns.

    Elsewhere Spark takes such names for one, so that neither column can be referred to and the rows can't be written.
    The given session stays as it is.
    """
    other = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            other.conf.set(name, value)
    other.conf.set("spark.sql.caseSensitive", "true")
    return other


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Taken from ``spark.checkpoint.dir``. A local session without one gets a
    new private folder, which is then also set as its checkpoint folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fixlens-"))
    return os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the work folder, and read from there.

    Like a checkpoint, this cuts the lineage. But a checkpoint keeps the size that was estimated for its plan, and a chain of joins
    multiplies such estimates until planning alone takes minutes; stored rows have a known size.
    """
    folder = work_path(df.sparkSession, "steps", uuid.uuid4().hex)
    write_step(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_step(df: DataFrame, folder: str) -> None:
    """Write ``df`` as Parquet to a new folder and let Spark delete the shuffle files of this write as soon as it is done.

    By default they stay until the driver collects the plan as garbage, and a chain of stored steps fills the disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder of any file system that Spark reads; none if there is no such folder."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []


def exists(spark: SparkSession, path: str) -> bool:
    folder, _, name = path.rpartition("/")
    return name in folder_names(spark, folder)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all that it holds. Callers give only folders that they wrote themselves in the same run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
