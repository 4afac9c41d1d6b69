"""Product quantisation with exact, integer k-means under adaptive bounds.

Vectors are cut into equal parts, each replaced by the number of its nearest
codebook entry. Between the rounds of k-means every part keeps a list of its
closest entries with lower bounds of their distances, one outer bound for all
entries off the list, and an upper bound for its own entry. Entries move little
from round to round, so the bounds, loosened by the moves, settle most parts
without a distance; the others are verified with integers, as deep into the
list as their bounds ask for. The list length follows that depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abonent.llm.integer_vectors import integer_vectors, lists, matrix, squared_distances
from abonent.session import discard, materialize

LISTED = 16  # closest entries that a part remembers at first, besides its own
LEAST_LISTED = 4
MARGIN = 1e-5  # relative slack for the rounding of stored bounds

_STATE = "id long, label long, v array<long>, near array<short>, low array<float>, outer array<float>, depth short"


def search_all(x: np.ndarray, book: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries of each row (own first, ties to the lower index), their distances, and that of the next one."""
    far = squared_distances(x, book)
    order = np.argsort(far, axis=1, kind="stable")
    near = order[:, : listed + 1]
    low = np.sqrt(np.take_along_axis(far, near, 1))
    if len(book) <= listed + 1:
        return near, low, np.full(len(x), np.inf)
    return near, low, np.sqrt(np.take_along_axis(far, order[:, listed + 1 : listed + 2], 1)[:, 0])


def settle(
    x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lists and bounds after the entries moved by ``moved``, and how many listed entries each row had to look at.

    ``low`` holds the upper bound of a row's own entry first, then the lower
    bounds of the others. A row whose outer bound fails searches all entries.
    """
    upper = low[:, 0] + moved[near[:, 0]]
    low = low - moved[near]
    outer = outer - moved.max(initial=0)
    # Ordered bounds: each also holds for everything behind it in the list.
    behind = np.minimum.accumulate(np.hstack([low[:, 1:], outer[:, None]])[:, ::-1], axis=1)[:, ::-1]

    def deep(rows: np.ndarray) -> np.ndarray:
        return (upper[rows, None] * (1 + MARGIN) + MARGIN >= behind[rows]).sum(1)

    depth = deep(np.arange(len(x)))
    open_ = np.flatnonzero(depth)
    own = x[open_] - book[near[open_, 0]]
    upper[open_] = np.sqrt((own * own).sum(1))
    depth[open_] = deep(open_)
    low[:, 0] = upper

    some = np.flatnonzero((depth > 0) & (depth < behind.shape[1]))
    if len(some):
        looked = np.arange(near.shape[1]) <= depth[some, None]
        at, place = np.nonzero(looked)
        apart = x[some[at]] - book[near[some[at], place]]
        far = np.full(looked.shape, np.iinfo(np.int64).max)
        far[at, place] = (apart * apart).sum(1)
        bounds = np.where(looked, np.sqrt(far), low[some])
        order = np.lexsort((near[some], far), axis=1)
        near[some] = np.take_along_axis(near[some], order, 1)
        low[some] = np.take_along_axis(bounds, order, 1)
    every = np.flatnonzero(depth == behind.shape[1])
    if len(every):
        near[every], low[every], outer[every] = search_all(x[every], book, near.shape[1] - 1)
    return near, low, outer, depth


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, listed: int) -> DataFrame:
    """The state after assigning every part; without ``moved`` all entries are searched."""
    parts, count, width = books.shape
    held = min(listed + 1, count)
    shared = rows.sparkSession.sparkContext.broadcast((books, moved))  # the codebooks: parts x entries

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            x = matrix(batch["v"]).reshape(-1, parts, width)
            if moved is not None:
                old = matrix(batch["near"]).reshape(len(x), parts, -1).astype(np.int64)
                lows = matrix(batch["low"]).reshape(old.shape).astype(np.float64)
                outers = matrix(batch["outer"]).astype(np.float64).reshape(len(x), parts)
            out = []
            for p in range(parts):
                if moved is None:
                    out.append((*search_all(x[:, p], books[p], listed), np.zeros(len(x), int)))
                    continue
                near, low, outer = old[:, p], lows[:, p], outers[:, p]
                if near.shape[1] > held:  # a shorter list: what leaves it falls under the outer bound
                    outer = np.minimum(outer, low[:, held:].min(1))
                    near, low = near[:, :held].copy(), low[:, :held].copy()
                out.append(settle(x[:, p], books[p], moved[p], near, low, outer))
            near, low, outer, depth = (np.stack(c, 1) for c in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["v"], lists(near.reshape(len(x), -1).astype(np.int16)),
                 lists(low.reshape(len(x), -1).astype(np.float32)), lists(outer.astype(np.float32)),
                 pa.array(depth.max(1).astype(np.int16))],
                ["id", "label", "v", "near", "low", "outer", "depth"],
            )

    return rows.mapInArrow(step, _STATE)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the floor of its parts' mean; entries without parts stay."""
    parts, count, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            x = matrix(batch["v"]).reshape(-1, width)
            own = matrix(batch["near"]).reshape(len(x), -1)[:, 0].astype(np.int64) + np.tile(np.arange(parts), len(x) // parts) * count
            np.add.at(total, own, x)
            held += np.bincount(own, minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(held[used]), lists(total[used])], ["entry", "n", "total"]
        )

    each = [F.sum(F.col("total")[i]) for i in range(width)]
    partial = state.select("v", "near").mapInArrow(sums, "entry long, n long, total array<long>")
    new = books.reshape(-1, width).copy()
    for row in partial.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*each).alias("total")).collect():
        new[row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return new.reshape(books.shape)


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (id, label, code, error) and the codebooks (parts x entries x part length).

    Components become floor(scale * x). The codebooks start as the parts of the
    smallest ids, as many as there are up to ``entries``; ``error`` is the
    squared distance between a vector and its entries. Which rows can't take
    part, and what becomes of repeated ids, says ``integer_vectors``; a table
    without usable rows gives no codes. A vector's length must be a multiple of
    ``parts``.
    """
    spark = vectors.sparkSession
    rows, length = integer_vectors(vectors, scale, id_col, vector_col, label_col)
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    rows = materialize(rows, "vectors")
    first = rows.orderBy("id").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "id long, label long, code array<short>, error long"), np.zeros((parts, 0, 0), np.int64)
    books = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    listed, moved, state = LISTED, None, rows
    for _ in range(rounds):
        before, state = state, materialize(_assign(state, books, moved, listed), "vector-bounds")
        discard(before)
        if moved is not None:
            needed = state.agg(F.percentile_approx("depth", 0.95)).first()[0]
            listed = min(listed, max(LEAST_LISTED, needed))
        new = _means(state, books)
        moved, books = np.sqrt(((new - books) ** 2).sum(2)), new
    shared = spark.sparkContext.broadcast(books)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["v"]).reshape(len(batch), parts, -1)
            code = matrix(batch["near"]).reshape(len(batch), parts, -1)[:, :, 0]
            apart = x - shared.value[np.arange(parts), code]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], lists(code), pa.array((apart * apart).sum((1, 2)))],
                ["id", "label", "code", "error"],
            )

    last = _assign(state, books, moved, listed)
    codes = materialize(last.mapInArrow(finish, "id long, label long, code array<short>, error long"), "vector-codes")
    discard(state)
    return codes, books
