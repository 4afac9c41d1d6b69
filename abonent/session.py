"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Instants are compared and rendered in UTC; local calendars are always
    derived with an explicit zone. Adaptive execution re-plans joins and
    coalesces shuffle partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs keep stream checkpoints, sinks and lineage cuts under it. It must
    be a location every executor can reach; the job never picks one itself.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = current.get() if current.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared working folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Folders that ``materialize`` has written in this process, by the frame that reads them.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared working folder."""
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd-checkpoints")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and read it back.

    Cuts the lineage: later steps survive a lost executor without running the
    earlier ones again, and a frame used twice is computed once.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[copy] = path
    return copy


def discard(copy: DataFrame) -> None:
    """Remove the files behind a frame that ``materialize`` returned, once nothing reads it any more.

    Any other frame is left alone, so only folders made by this process go.
    """
    path = _written.pop(copy, None)
    if path:
        context = copy.sparkSession.sparkContext
        where = context._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(context._jsc.hadoopConfiguration()).delete(where, True)
