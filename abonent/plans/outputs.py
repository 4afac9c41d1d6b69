"""Tables that jobs write under their own output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.operators import maintenance
from abonent.session import discard, materialize
from abonent.sources.tables import latest_version, next_version, path_exists


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The table ``name`` under an output folder, or None before its first finished write."""
    path = f"{out_dir}/{name}"
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else None


def append_output(spark: SparkSession, out_dir: str, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Append the rows whose key the table does not hold yet; returns what was appended."""
    path = f"{out_dir}/{name}"
    written = read_output(spark, out_dir, name)
    before = set() if written is None else set(written.inputFiles())
    fresh = rows.dropDuplicates(key) if written is None else maintenance.new_rows(written, rows, key)
    fresh.write.mode("append").parquet(path)
    added = [f for f in spark.read.schema(fresh.schema).parquet(path).inputFiles() if f not in before]
    return spark.read.schema(fresh.schema).parquet(*added) if added else spark.createDataFrame([], fresh.schema)


def write_version(spark: SparkSession, out_dir: str, name: str, rows: DataFrame) -> str:
    """Write ``rows`` as the next version of a table; returns its path."""
    target = next_version(spark, f"{out_dir}/{name}")
    rows.write.parquet(target)
    return target


def _digests(rows: DataFrame, name: str) -> DataFrame:
    """Per part, one value that differs when any row does; the order of rows doesn't matter."""
    # A hash passes over nulls, also those within arrays, so each is made visible.
    values = [F.col(c).cast("string") if "<" in t else F.col(c) for c, t in rows.dtypes]
    total = F.sum(F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(20,0)"))
    return rows.groupBy("part").agg(F.struct(F.count(F.lit(1)), total).alias(name))


def _write_all_parts(spark: SparkSession, out_dir: str, name: str, parted: DataFrame) -> str:
    """Write the next version of a table in parts; returns its path."""
    if parted.isEmpty():  # without a part there would be no file to name the columns
        return write_version(spark, out_dir, name, parted.drop("part"))
    target = next_version(spark, f"{out_dir}/{name}")
    parted.repartition("part").write.partitionBy("part").parquet(target)
    return target


def write_snapshot(
    spark: SparkSession, out_dir: str, name: str, rows: DataFrame, key: str, part_ids: int | None = None
) -> str:
    """Write ``rows`` as the current state of a table; returns its path.

    Without ``part_ids`` each snapshot is a new version folder. With it, the
    newest version is kept in parts (column ``part``) of that many consecutive
    ids of ``key``, and only parts in which a row was added, changed or removed
    are written again. A run that dies while parts are replaced is simply run
    again, for missing parts count as changed; so ``rows`` must not come from
    this table. Where a part has lost all its rows, or the newest version isn't
    in parts, a whole new version is written. Readers that must not meet a
    half-finished change need whole versions.
    """
    if part_ids is None:
        return write_version(spark, out_dir, name, rows)
    parted = rows.withColumn("part", F.expr(f"({key} - pmod({key}, {part_ids})) div {part_ids}"))
    newest = latest_version(spark, f"{out_dir}/{name}")
    kept = None if newest is None else spark.read.parquet(newest)
    if kept is None or set(kept.columns) != set(parted.columns):
        return _write_all_parts(spark, out_dir, name, parted)
    kept = kept.select(*[F.col(c).cast(t).alias(c) for c, t in parted.dtypes])
    now, before = _digests(parted, "_now"), _digests(kept, "_before").withColumnRenamed("part", "_part")
    same_part = F.col("part").eqNullSafe(F.col("_part"))
    both = now.join(before, same_part, "full").filter(~F.col("_now").eqNullSafe(F.col("_before")))
    changed = materialize(both.select("part", F.col("_now").isNull().alias("gone")), "changed-parts")
    if not changed.filter("gone").isEmpty():
        newest = _write_all_parts(spark, out_dir, name, parted)
    else:
        touched = parted.join(changed.select(F.col("part").alias("_part")), same_part, "left_semi").repartition("part")
        touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(newest)
    discard(changed)
    return newest


def write_router_list(
    spark: SparkSession, out_dir: str, name: str, rows: DataFrame, order: tuple[str, ...]
) -> str:
    """Write the next version of a list for routers, one subfolder each; returns its path.

    The files of a router, read by name, hold its rows in ``order``. Ranges
    rather than hashes place the rows, so a large router spans several files.
    """
    target = next_version(spark, f"{out_dir}/{name}")
    keys = [F.col(c) for c in ("nasname", *order)]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy("nasname").parquet(target)
    return target
