"""Vectors as whole numbers, with products and distances that are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(
    vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, int]:
    """(id, label, v) with every component x as floor(scale * x), and the vectors' length.

    Left out are rows without an id, null vectors, those with a null or
    non-finite component, those of another length than most, and those so large
    that a sum of squares would not fit a long. Of rows that share an id the
    least by vector and label stays.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * F.lit(float(scale)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("v")
    ).filter(F.col("id").isNotNull() & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 0
    most = float(int((2**61 / max(length, 1)) ** 0.5))
    sound = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > most))
    whole = rows.filter((F.size("v") == length) & sound).withColumn("v", F.transform("v", lambda x: F.floor(x)))
    least = whole.groupBy("id").agg(F.min(F.struct("v", "label")).alias("_r"))
    return least.select("id", "_r.label", "_r.v"), length


def products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; doubles hold them exactly below 2**53."""
    if not rows.size or not others.size:
        return np.zeros((len(rows), len(others)), np.int64)
    if int(np.abs(rows).max()) * int(np.abs(others).max()) * rows.shape[1] < 2**53:
        return (rows.astype(np.float64) @ others.astype(np.float64).T).astype(np.int64)
    return rows @ others.T


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of integer vectors."""
    return (rows * rows).sum(1)[:, None] - 2 * products(rows, others) + (others * others).sum(1)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(rows).reshape(-1)))
