"""Vector codes and hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from abonent.llm import negatives, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, near string"  # near clashes with a working column


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v if v is None else list(map(float, v)), lab, "x") for i, v, lab in rows], SCHEMA)


ODD = [
    (900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1), (904, [1.0] * 3, 1),
    (905, [1e30] * 8, 1), (906, [], 1),
]


def _rows(count, seed, clusters=0):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(count, 8)).round(2)
    if clusters:  # tight groups far from each other
        v = (rng.normal(size=(clusters, 8)) * 5)[np.arange(count) % clusters] + v / 20
    v[1::10] = v[0]  # one very common vector
    return [(i, x, None if i % 23 == 5 else i % 3) for i, x in enumerate(v)]


def _spark_rows(spark, rows):
    frame = _vectors(spark, [r for r in rows if r[1] is not None and None not in list(r[1])])
    broken = spark.createDataFrame([(i, v, lab, "x") for i, v, lab in rows if v is None or None in list(v)], SCHEMA)
    return frame.unionByName(broken)


def _brute_codes(x, parts, entries, rounds):
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    assign = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        own = assign()
        for p in range(parts):
            for k in range(books.shape[1]):
                if (own[:, p] == k).any():
                    books[p, k] = x[own[:, p] == k, p].sum(0) // (own[:, p] == k).sum()
    own = assign()
    return own, sum(((x[:, p] - books[p, own[:, p]]) ** 2).sum(1) for p in range(parts)), books


@pytest.mark.parametrize("count, entries, listed", [(300, 40, 5), (300, 40, 60), (6, 40, 5)])
def test_vector_codes_equal_plain_kmeans(spark, monkeypatch, count, entries, listed):
    monkeypatch.setattr(vector_codes, "LISTED", listed)
    rows = _rows(count, 3)
    found, books = vector_codes.encode_vectors(_spark_rows(spark, rows + ODD), parts=4, entries=entries, rounds=4, scale=100)
    x = np.floor(100 * np.array([v for _, v, _ in rows])).astype(np.int64)
    codes, errors, expected = _brute_codes(x, 4, entries, 4)
    got = sorted(found.select("id", "code", "error").collect())
    assert [r["id"] for r in got] == list(range(count)) and (books == expected).all()
    assert [r["code"] for r in got] == codes.tolist() and [r["error"] for r in got] == errors.tolist()


def test_bounds_settle_most_parts_without_a_full_search():
    rng = np.random.default_rng(5)
    centres = rng.integers(-9000, 9000, (64, 4))
    x = centres[rng.integers(0, 64, 2000)] + rng.integers(-50, 50, (2000, 4))
    near, low, outer = vector_codes.search_all(x, centres, 8)
    moved = centres + rng.integers(-5, 6, centres.shape)
    near, _, _, depth = vector_codes.settle(x, moved, np.sqrt(((moved - centres) ** 2).sum(1)), near.copy(), low, outer)
    assert (near[:, 0] == ((x[:, None] - moved) ** 2).sum(2).argmin(1)).all()
    assert (depth == 0).mean() > 0.9


def test_no_usable_vector_gives_no_codes_and_no_negatives(spark):
    none = _spark_rows(spark, ODD[:4])
    assert vector_codes.encode_vectors(none)[0].isEmpty()
    assert negatives.mine_negatives(none, F.col("id") % 2 == 0).isEmpty()


def _brute_negatives(rows, step, low=80):
    rows = [r for r in rows if r[2] is not None]
    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    out = []
    for a in np.flatnonzero(ids % step == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            fits = [n for n in order if labels[n] != labels[a] and low * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            out += [(ids[a], ids[p], r, ids[n], scores[p], scores[n]) for r, n in enumerate(fits[:5], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("clusters, block", [(0, 2048), (6, 16)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, clusters, block):
    """With a small block, anchors and candidates of a cluster meet in many tasks."""
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "MEMBERS", 10)
    rows = _rows(400, 4, clusters)
    found = negatives.mine_negatives(_spark_rows(spark, rows + ODD), F.col("id") % 9 == 0)
    expected = _brute_negatives(rows, 9)
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_certain_anchors_leave_the_list_early(spark, monkeypatch):
    """In tight groups far apart, no anchor needs the last stretch of its list."""
    read = []
    stretch = negatives._stretch
    monkeypatch.setattr(negatives, "_stretch", lambda rows, lists, number, slots: read.append(number) or stretch(rows, lists, number, slots))
    monkeypatch.setattr(negatives, "MEMBERS", 5)
    rng = np.random.default_rng(6)
    base = np.eye(8) * 100
    rows = [(i, base[i % 8] + rng.normal(size=8), i // 8 % 2) for i in range(400)]
    found = negatives.mine_negatives(_spark_rows(spark, rows), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _brute_negatives(rows, 10)
    assert read and max(read) < len(negatives.STRETCHES)
