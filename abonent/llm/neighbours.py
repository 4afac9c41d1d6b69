"""Approximate nearest neighbours by balanced posting lists.

Vectors are dealt to the posting lists of their nearest centroids; one near a
border goes to several lists. A query searches the centroids through a small
in-memory graph and reads only the lists whose centroid is not much farther
than the nearest. How many that may be is measured on a sample: few where vectors
form groups, many where they point anywhere, for then neighbours lie in all lists.
Lists are read in blocks of bounded size, so a vector that occurs millions of
times is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abonent.session import materialize

SAMPLE = 20_000  # vectors that the centroids are fitted on, at most
LIST_SIZE = 500  # vectors a list is meant to hold
BLOCK = 4_000  # vectors of a list that one task compares at a time
COPIES = 4  # lists a border vector joins, at most
SPREAD = 1.1  # how much farther than the nearest their centroids may be
STEP = 2**18  # links that a search of the graph follows at once, at most


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the vectors that can be compared: not null, not zero, all components finite."""
    v = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = ~F.exists(v, bad) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter(F.col("id").isNotNull() & sound)


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray  # unit length
    links: np.ndarray  # of each centroid, the nearest others

    def near(self, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector the ``width`` nearest centroids found in the graph and their distances."""
        width = min(width, len(self.points))
        step = max(1, STEP // (width * self.links.shape[1]))
        found = [self._walk(rows[i : i + step], width) for i in range(0, max(len(rows), 1), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for all rows at once: open the unopened among the best until none is left."""
        count = len(self.points)
        marks = np.full((len(rows), count), -np.inf, np.float32)
        opened = np.zeros((len(rows), count), bool)
        entry = np.unique(np.linspace(0, count - 1, max(1, int(count**0.5))).astype(int))
        marks[:, entry] = rows @ self.points[entry].T
        each = np.arange(len(rows))[:, None]
        while True:
            best = np.argpartition(-marks, width - 1, axis=1)[:, :width]
            at, k = np.nonzero(~opened[each, best] & np.isfinite(marks[each, best]))
            if not len(at):
                break
            opened[at, best[at, k]] = True
            reached = np.zeros((len(rows), count), bool)
            reached[at[:, None], self.links[best[at, k]]] = True
            row, other = np.nonzero(reached & np.isneginf(marks))  # a centroid is compared once
            marks[row, other] = np.einsum("nd,nd->n", rows[row], self.points[other])
        best = best[each, np.argsort(-marks[each, best], axis=1, kind="stable")]
        return best, np.sqrt(np.maximum(2 - 2 * marks[each, best], 0))


def fit_centroids(sample: np.ndarray, total: int, size: int = LIST_SIZE, rounds: int = 8) -> Centroids:
    """Balanced centroids of a sample of ``total`` vectors; the graph links neighbouring ones."""
    rows = sample.astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows = np.unique(rows, axis=0)
    count = max(1, min(len(rows), 4096, total // size))
    rng = np.random.default_rng(7)
    points = rows[rng.choice(len(rows), count, replace=False)]
    burden = np.zeros(count, np.float32)
    for _ in range(rounds):
        own = np.concatenate([(x @ points.T - burden).argmax(1) for x in np.array_split(rows, len(rows) // 4096 + 1)])
        held = np.bincount(own, minlength=count)
        burden += 0.05 * (held / max(held.mean(), 1) - 1).clip(-1, 1)  # crowded lists repel
        sums = np.zeros_like(points)
        np.add.at(sums, own, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        points = np.where(norms > 0, sums / np.maximum(norms, 1e-12), points).astype(np.float32)
    links = np.argsort(-(points @ points.T), axis=1, kind="stable")[:, : min(count, 24)]
    return Centroids(points, links)


def _directions(rows: np.ndarray, longest: float | None) -> np.ndarray:
    """Unit vectors whose nearness is that of the inner products.

    One more component fills each vector up to the ``longest`` norm; it is 0 for
    queries (None), so long vectors are near to queries of a wider angle.
    """
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    if longest is None:
        return np.hstack([rows / norms, np.zeros_like(norms)]).astype(np.float32)
    return np.hstack([rows / longest, np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0))]).astype(np.float32)


def lists_needed(centroids: Centroids, sample: np.ndarray, longest: float, k: int, found: float = 0.97) -> int:
    """How many of the nearest lists hold the share ``found`` of the ``k`` nearest vectors, measured within a sample."""
    held = []
    for i in range(0, len(sample), 1024):  # the graph search holds the links of all rows at once
        lists, far = centroids.near(_directions(sample[i : i + 1024], longest), COPIES)
        held.append(np.where(far <= np.maximum(far[:, :1], 0.05) * SPREAD, lists, lists[:, :1]))
    held, needed = np.concatenate(held), []
    for query in range(0, len(sample), max(1, len(sample) // 256)):
        scores = sample @ sample[query]
        scores[query] = -np.inf
        near = np.argpartition(-scores, min(k, len(sample) - 1))[:k]
        order = np.argsort(-(centroids.points @ _directions(sample[query : query + 1], None)[0]), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        needed.append(place[held[near]].min(1) + 1)
    return int(np.quantile(np.concatenate(needed), found))


def _lists(rows: DataFrame, centroids: Centroids, width: int, ratio: float, longest: float | None = None) -> DataFrame:
    """Add ``lists``: the posting lists within ``ratio`` times the nearest centroid's distance."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)  # 4,096 points at most

    @F.pandas_udf("array<int>")
    def chosen(column: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(column), 1024):
            part = np.array(column.iloc[i : i + 1024].tolist(), np.float64)
            best, far = shared.value.near(_directions(part, longest), width)
            keep = far <= np.maximum(far[:, :1], 0.05) * ratio
            out += [b[k] for b, k in zip(best, keep, strict=True)]
        return pd.Series(out)

    return rows.withColumn("lists", chosen("v"))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probe: int = 48,
    ratio: float = 1.35,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank, vec_id, score.

    Nearness is the inner product of the original vectors in double precision,
    ties go to the smaller id. Vectors that are null, zero or hold a null or
    non-finite component take no part, neither do rows without an id; of rows
    with one id and one vector a single one counts. All vectors must have the
    same length. A query reads as many of the nearest lists as
    ``lists_needed`` says, ``probe`` at least; one that finds fewer than ``k`` is compared with all vectors.
    """
    # Both are read several times below.
    base = materialize(usable(vectors, id_col, vector_col).distinct(), "vectors")
    asked = materialize(usable(queries, id_col, vector_col).distinct(), "queries")
    if base.isEmpty() or asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample = np.array([r["v"] for r in part])
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    total, longest = base.agg(F.count("*"), F.max(norm)).first()
    centroids = fit_centroids(_directions(sample, longest), total)
    probe = max(probe, lists_needed(centroids, sample, longest, k))
    known = vectors.sparkSession.sparkContext.broadcast((np.array([r["id"] for r in part]), sample))

    @F.pandas_udf("double")
    def least(ids: pd.Series, rows: pd.Series) -> pd.Series:
        """The 3k-th best score within the sample: worse vectors are not needed, even if some better ones are missed."""
        others, points = known.value
        out = []
        for i in range(0, len(ids), 64):
            scores = np.array(rows.iloc[i : i + 64].tolist()) @ points.T
            scores[ids.iloc[i : i + 64].to_numpy()[:, None] == others] = -np.inf
            out += [np.partition(s, -3 * k)[-3 * k] if len(s) > 3 * k else -np.inf for s in scores]
        return pd.Series(out, dtype=float)

    # Lists are counted before they are read, but searched for once only.
    placed = materialize(_lists(base, centroids, COPIES, SPREAD, longest), "lists").withColumn("list", F.explode("lists"))
    sizes = placed.groupBy("list").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    blocks = F.broadcast(sizes.select("list", "blocks"))  # one row per list, 4,096 at most
    held = placed.join(blocks, "list").select("list", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "v")
    wanted = (
        _lists(asked.withColumn("least", least("id", "v")), centroids, probe, ratio)
        .withColumn("list", F.explode("lists"))
        .join(blocks, "list")
        .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "v", "least")
    )

    def compare(have: pd.DataFrame, want: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(have) and len(want):
            have = have.sort_values("id", kind="stable")
            ids, points = have["id"].to_numpy(), np.array(have["v"].tolist())
            for i in range(0, len(want), 256):
                part = want.iloc[i : i + 256]
                scores = np.array(part["v"].tolist()) @ points.T
                for query, floor, row in zip(part["id"], part["least"], scores, strict=True):
                    row = np.where(ids == query, -np.inf, row)
                    # All ties of the last place stay in, the smaller ids win.
                    edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    near = np.flatnonzero(row >= max(edge, floor) - 1e-9)
                    near = near[np.lexsort((ids[near], -row[near]))]
                    near = near[np.isfinite(row[near])][: 2 * k]
                    out.append((np.full(len(near), query), ids[near], row[near].round(10)))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "near"), columns, strict=True)))

    def compared(wanted: DataFrame) -> DataFrame:
        both = held.groupBy("list", "block").cogroup(wanted.groupBy("list", "block"))
        return both.applyInPandas(compare, "query_id long, vec_id long, near double")

    found = materialize(compared(wanted), "neighbours")
    served = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).filter(F.col("n") >= k)
    short = asked.join(served.select(F.col("query_id").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        everywhere = blocks.select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        rest = short.crossJoin(F.broadcast(everywhere)).select(
            F.col("list").alias("list"), "block", "id", "v", F.lit(float("-inf")).alias("least")
        )
        found = found.unionByName(compared(rest))
    # The rounded scores choose twice as many as asked for; only these are scored exactly.
    best = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("near").alias("near"))
    pairs = pairs.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= 2 * k).drop("_n", "near")
    dot = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = (
        pairs.join(asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
        .join(base.select(F.col("id").alias("vec_id"), "v"), "vec_id")
        .select("query_id", "vec_id", dot.alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
