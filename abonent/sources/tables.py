"""Reading billing tables under their declared schemas.

``load_table`` reads a landed Parquet copy and conforms it: every declared
column under its declared type, unknown columns dropped, a missing declared
column an error. Projection happens in the same ``select``, so Spark prunes
unread columns from the scan of each job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abonent.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the source."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns under their declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"missing declared columns: {', '.join(missing)}")
    cols: list[Column] = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` and conform it to its schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name])


class Tables:
    """Lazy access to the billing tables of one folder: ``Tables(spark, d).users``.

    Each table is listed and its footer schema read once per instance; a job
    that uses a table in several branches reuses the same relation, so the
    file listing (a Spark job of its own on a folder of many files) is not
    repeated.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = load_table(self.spark, self.base_dir, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def children(spark: SparkSession, folder: str, finished: bool = False) -> list[str]:
    """Names of the folders in ``folder``; with ``finished``, only those that a writer has completed."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS" if finished else f"{folder}/*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if finished:
        return [st.getPath().getParent().getName() for st in found]
    return [st.getPath().getName() for st in found if st.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder and its parents."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jvm_path)


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete snapshot ``v=<n>`` under ``folder``, or None before the first."""
    done = [int(n[2:]) for n in children(spark, folder, finished=True) if n.startswith("v=")]
    return f"{folder}/v={max(done)}" if done else None


def next_version(spark: SparkSession, folder: str) -> str:
    """A new snapshot folder after every existing one, complete or not."""
    seen = [int(n[2:]) for n in children(spark, folder) if n.startswith("v=")]
    return f"{folder}/v={max(seen, default=0) + 1}"


def load_subscribers(
    source: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Conform a landed or database copy of ``users``; returns (rows, quarantine).

    Each column is read under its declared type with ``try_cast``. A value
    that cannot take its type becomes NULL and its row is also quarantined.
    Rows with a NULL or repeated ``uid`` go only to quarantine, with a reason.
    """
    schema = SCHEMAS["users"]
    present = {c.lower(): c for c in source.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"missing declared columns: {', '.join(missing)}")
    typed, bad = [], []
    for f in schema.fields:
        raw = source[present[f.name.lower()]]
        if isinstance(f.dataType, T.StringType):
            value = raw.cast("string")
            typed.append(value.alias(f.name))
            continue
        value = raw.try_cast(f.dataType)
        typed.append(value.alias(f.name))
        bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f.name)))
    conformed = source.select(
        *typed, F.concat_ws(",", F.array_compact(F.array(*bad))).alias("_bad")
    )
    names = [f.name for f in schema.fields]
    # NULL ids never take part in the uniqueness join, so a mass of them
    # cannot pile up in one shuffle partition.
    keyed = conformed.filter(F.col("uid").isNotNull())
    copies = keyed.groupBy("uid").agg(F.count(F.lit(1)).alias("_copies"))
    tagged = keyed.join(copies, "uid").withColumn(
        "reason",
        F.when(F.col("_copies") > 1, F.lit("uid repeated"))
        .when(F.col("_bad") != "", F.concat(F.lit("bad value: "), F.col("_bad"))),
    )
    rows = tagged.filter(F.col("_copies") == 1).select(*names)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(*names, "reason").unionByName(
        conformed.filter(F.col("uid").isNull()).select(*names, F.lit("uid is null").alias("reason"))
    )
    return rows, quarantine


def id_ranges(known: DataFrame, column: str = "uid", partitions: int = 64) -> list[str]:
    """SQL conditions that split a table into parts of about equal size by an id column.

    ``known`` is an earlier copy of the table, or any table with its ids. The
    parts cover every id, also new ones and NULL, and none twice.
    """
    cuts = known.select(F.col(column).cast("double").alias("id")).approxQuantile(
        "id", [n / partitions for n in range(1, partitions)], 0.1 / partitions
    )
    cuts = sorted({int(c) for c in cuts})
    if not cuts:
        return ["1 = 1"]
    between_ = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between_, f"{column} >= {cuts[-1]}"]


def read_users_jdbc(
    spark: SparkSession, url: str, known: DataFrame, table: str = "users", partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read the subscriber table from a database, in parts of about equal size by the ids of an earlier copy."""
    return spark.read.jdbc(url, table, predicates=id_ranges(known, "uid", partitions), properties=properties or {})
