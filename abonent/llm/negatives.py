"""Hard negatives from candidate lists that similar anchors share.

Anchors are clustered by direction. For each cluster all candidates form one
list, sorted once by an angular upper bound: the largest inner product that any
member of unit length can have with them, given how far the members lie from
the cluster's centre. Every member walks this list from its head and ends as
soon as its result is certain, that is when nothing further down can reach it.

The list is read in stretches: the first holds few candidates, the last all that
are left, and only anchors without a certain result go on to the next. Anchors
and candidates meet in blocks of bounded size, so neither a large cluster nor a
vector that occurs millions of times lands in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abonent.llm.integer_vectors import integer_vectors, matrix, products
from abonent.session import materialize

SAMPLE = 20_000  # anchors that the clusters are fitted on, and candidates that the stretches are measured on, at most
MEMBERS = 256  # anchors a cluster is meant to hold, in up to MOST_CLUSTERS
MOST_CLUSTERS = 256
STRETCHES = (0.05, 0.3)  # shares of a list where its stretches end; the last ends with the list
BLOCK = 2_048  # anchors, and candidates, of a cluster that one task compares at a time

RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


@dataclass(frozen=True)
class Lists:
    """What orders the shared lists: centres, the widest angle of each cluster, and the bounds where stretches end."""

    centres: np.ndarray
    widest: np.ndarray
    ends: np.ndarray  # clusters x (stretches + 1), falling from +inf to -inf

    def bounds(self, v: np.ndarray) -> np.ndarray:
        """For each candidate and cluster, the upper bound of its product with a member of unit length."""
        return upper_bounds(v, self.centres, self.widest)


def upper_bounds(v: np.ndarray, centres: np.ndarray, widest: np.ndarray) -> np.ndarray:
    v = v.astype(np.float64)
    norms = np.linalg.norm(v, axis=1, keepdims=True)
    angles = np.arccos(np.clip(v @ centres.T / np.maximum(norms, 1e-300), -1, 1))
    return norms * np.cos(np.maximum(angles - widest - 1e-7, 0))


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors amid the directions of a sample; zero vectors have none and are passed over."""
    rows = sample.astype(np.float64)
    norms = np.linalg.norm(rows, axis=1)
    rows = np.unique(rows[norms > 0] / norms[norms > 0, None], axis=0)
    if not len(rows):
        return np.eye(1, sample.shape[1])
    centres = rows[np.random.default_rng(7).choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (rows @ centres.T).argmax(1), rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _clustered(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each anchor's cluster, its angle to the centre and its norm."""
    shared = anchors.sparkSession.sparkContext.broadcast(centres)  # MOST_CLUSTERS at most

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch["v"]).astype(np.float64).reshape(len(batch), -1)
            norms = np.linalg.norm(v, axis=1)
            near = v @ shared.value.T / np.maximum(norms, 1e-300)[:, None] if len(v) else np.zeros((0, 1))
            angle = np.where(norms > 0, np.arccos(np.clip(near.max(1), -1, 1)), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["v"], pa.array(near.argmax(1).astype(np.int32)), pa.array(angle), pa.array(norms)],
                ["anchor", "label", "v", "cluster", "angle", "norm"],
            )

    return anchors.mapInArrow(place, "anchor long, label long, v array<long>, cluster int, angle double, norm double")


def _stretch(rows: DataFrame, lists: Lists, number: int, slots: dict[int, int]) -> DataFrame:
    """Candidates of one stretch of the lists named in ``slots``, packed and dealt to that many slots."""
    shared = rows.sparkSession.sparkContext.broadcast((lists, slots))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, slots = shared.value
        for batch in batches:
            if not len(batch):
                continue
            ids, labels, v = batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["v"]).astype(np.int32)
            bounds = lists.bounds(v)
            for c, n in slots.items():
                inside = np.flatnonzero((bounds[:, c] <= lists.ends[c, number]) & (bounds[:, c] > lists.ends[c, number + 1]))
                for i in range(0, len(inside), BLOCK):
                    part = inside[i : i + BLOCK]
                    slot = zlib.crc32(ids[part[0]].tobytes()) % n
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c], pa.int32()), pa.array([slot], pa.int32()),
                         *[pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (ids[part], labels[part], v[part])]],
                        ["cluster", "slot", "ids", "labels", "v"],
                    )

    return rows.mapInArrow(pack, "cluster int, slot int, ids binary, labels binary, v binary")


def _compare(same: bool, most: int, low: int, high: int):
    """Function for a block of anchors and a block of candidates: the best candidates of each anchor and goal.

    Candidates have the anchor's label (``same``) or another one whose score lies
    between ``low`` and ``high`` percent of the goal.
    """

    def compare(want: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int, int]] = []
        if len(want) and len(have):
            ids = np.frombuffer(b"".join(have["ids"]), np.int64)
            labels = np.frombuffer(b"".join(have["labels"]), np.int64)
            v = np.frombuffer(b"".join(have["v"]), np.int32).reshape(len(ids), -1).astype(np.int64)
            for i in range(0, len(want), 256):
                part = want.iloc[i : i + 256]
                scores = products(np.array(part["v"].tolist(), np.int64), v)
                for anchor, label, goals, row in zip(part["anchor"], part["label"], part["goals"], scores, strict=True):
                    able = np.flatnonzero(((labels == label) == same) & (ids != anchor))
                    for goal in map(int, goals):
                        near = able
                        if not same:
                            near = near[(row[near] <= high * goal // 100) & (row[near] >= -(-low * goal // 100))]
                        if len(near) > most:  # all ties of the last place stay in
                            near = near[row[near] >= np.partition(row[near], -most)[-most]]
                        near = near[np.lexsort((ids[near], -row[near]))][:most]
                        out += [(anchor, goal, ids[n], row[n]) for n in near]
        return pd.DataFrame(out, columns=["anchor", "goal", "id", "score"], dtype="int64")

    return compare


def _walk(
    rows: DataFrame, total: int, sample: np.ndarray, lists: Lists, anchors: DataFrame, goals: DataFrame,
    same: bool, most: int, low: int = 0, high: int = 0,
) -> DataFrame:
    """The best ``most`` candidates for each (anchor, goal): anchor, goal, id, score, rank."""
    spark = rows.sparkSession
    bounds = lists.bounds(sample)
    best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    found, pending = None, goals
    for number in range(lists.ends.shape[1] - 1):
        open_ = materialize(
            anchors.join(pending.groupBy("anchor").agg(F.collect_list("goal").alias("goals")), "anchor"), "open-anchors"
        )
        members = {r["cluster"]: r["count"] for r in open_.groupBy("cluster").count().collect()}
        if not members:
            break
        inside = ((bounds <= lists.ends[:, number]) & (bounds > lists.ends[:, number + 1])).mean(0) * total
        slots = {c: int(inside[c] // BLOCK) + 1 for c in members}
        plan = F.broadcast(spark.createDataFrame(  # a row for each cluster
            [(c, -(-n // BLOCK), slots[c]) for c, n in members.items()], "cluster int, blocks int, slots int"
        ))
        upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        have = _stretch(rows, lists, number, slots).join(plan.drop("slots"), "cluster").select(
            "cluster", upto("blocks").alias("block"), "slot", "ids", "labels", "v"
        )
        want = open_.join(plan, "cluster").select(
            "cluster", F.pmod(F.xxhash64("anchor"), "blocks").cast("int").alias("block"), upto("slots").alias("slot"),
            "anchor", "label", "v", "goals",
        )
        place = ["cluster", "block", "slot"]
        met = want.groupBy(*place).cogroup(have.groupBy(*place)).applyInPandas(_compare(same, most, low, high), "anchor long, goal long, id long, score long")
        if found is not None:
            met = met.unionByName(found.drop("rank"))
        found = materialize(met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most), "walked")
        # Certain: nothing behind this stretch can reach the last place, or the lowest score asked for.
        ends = F.element_at(F.array(*[F.lit(float(x)) for x in lists.ends[:, number + 1]]), F.col("cluster") + 1)
        reach = F.when(F.col("norm") > 0, F.col("norm") * ends * (1 + F.signum(ends) * 1e-9) + 1e-3).otherwise(F.lit(0.0))
        last = found.filter(F.col("rank") == most).select("anchor", "goal", F.col("score").alias("_last"))
        certain = F.coalesce(F.col("_last") > reach, F.lit(False))
        if not same:
            certain |= F.col("goal") * (low / 100) > reach + F.abs("goal") * 1e-9
        pending = open_.select("anchor", "cluster", "norm", F.explode("goals").alias("goal")).join(
            last, ["anchor", "goal"], "left"
        ).filter(~certain).select("anchor", "goal")
    return found


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as its own label's best rows.

    Scores are inner products of the components floor(scale * x); higher ones
    come first, ties by smaller id. An anchor's positives are its best other rows
    of the same label; each gets the best rows of other labels that score between
    ``low`` and ``high`` percent of it. ``is_anchor`` is a condition on the column
    ``id``. Rows without a label take no part; for others that can't, and for
    repeated ids, see ``integer_vectors``. A positive without such rows gives none.
    """
    spark = vectors.sparkSession
    rows, _ = integer_vectors(vectors, scale, id_col, vector_col, label_col)
    rows = materialize(rows.filter(F.col("label").isNotNull()), "vectors")
    anchors = rows.filter(is_anchor)
    total, asked = rows.count(), anchors.count()
    if not asked:
        return spark.createDataFrame([], RESULT)
    some = lambda df: np.array([r["v"] for r in df.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()], np.int64)
    centres = fit_centres(some(anchors), max(1, min(MOST_CLUSTERS, asked // MEMBERS)))
    anchors = materialize(_clustered(anchors, centres), "anchors")
    widest = np.zeros(len(centres))
    for row in anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect():
        widest[row["cluster"]] = row["angle"]
    sample = some(rows)
    ends = np.quantile(upper_bounds(sample, centres, widest), [1 - s for s in STRETCHES], axis=0).T
    lists = Lists(centres, widest, np.hstack([np.full((len(ends), 1), np.inf), ends, np.full((len(ends), 1), -np.inf)]))

    own = _walk(rows, total, sample, lists, anchors, anchors.select("anchor", F.lit(0).cast("long").alias("goal")), True, positives)
    own = own.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
    goals = own.select("anchor", "goal").distinct()
    others = _walk(rows, total, sample, lists, anchors, goals, False, negatives, low, high)
    if others is None:
        return spark.createDataFrame([], RESULT)
    return own.join(others, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("goal").alias("positive_score"), F.col("score").alias("negative_score"),
    )
