"""Where jobs put the tables they write, and how they cut lineage.

Jobs never invent a machine-local folder. A written table goes to the folder
the caller passes, else under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session on a single machine may do without
that setting: its tables then go under ``spark.sql.warehouse.dir``.
Each write gets a fresh sub-folder, so no job ever overwrites or deletes a
path it did not create in the same run.
"""

from __future__ import annotations

import math
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that a task holds of a table it passes over again and again.
PART_ROWS = 400_000


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        sc_dir = None
    return sc_dir.rstrip("/") if sc_dir else None


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder; on a single machine, where every folder is shared, the table warehouse will do too."""
    root = checkpoint_root(spark)
    if root:
        return root
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_shelfwise"


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder under which written tables go: ``output_dir`` or the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{shared_root(spark)}/tables"


def new_table_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A fresh, never-used folder for one write of table ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark, output_dir)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later stages restart from
    the files instead of recomputing the plan when an executor is lost. With
    ``file_rows``, no file holds more rows than that.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_in_parts(spark: SparkSession, path: str, rows: int) -> DataFrame:
    """The table at ``path``, dealt over tasks by its rows: about ``rows`` each, fewer if that would leave cores idle.

    Spark packs files into tasks by their size. Well compressed rows are many times larger in
    memory, so a model that keeps its training rows there would hold millions in one task. Here
    every file is first a part of its own, and neighbouring parts are then put together, which
    moves no rows. A table of up to ``rows`` rows is read as usual.
    """
    count = spark.read.parquet(path).count()
    if count <= rows:
        return spark.read.parquet(path)
    # How files are packed is a setting of a session, so another one with the same settings reads them.
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if reader.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.openCostInBytes", reader.conf.get("spark.sql.files.maxPartitionBytes"))
    return reader.read.parquet(path).coalesce(max(math.ceil(count / rows), 2 * spark.sparkContext.defaultParallelism))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it lives."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(root if checkpoint_root(spark) else f"{root}/checkpoints")
    return root
