"""Near-duplicate documents by SuperMinHash.

A document is its set of word shingles. SuperMinHash gives each shingle a random
permutation of the signature's slots and ranks: in round j every shingle offers
a value between j and j+1 to the slot that its permutation names next. A slot
filled in one round can't improve in a later one, so a document is done once all
its slots are filled, for most after a round or two. Bands of equal slots bring
candidates together, their full sets confirm the links, and union-find groups
them, in its distributed form of alternating stars.

A bucket too large for one task is first compared within its parts, each joined
by the same few members. Only members that this leaves outside the bucket's main
group are then compared across parts, so the copies of one page are sent to a
task or two each, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abonent.operators.components import connected_components
from abonent.llm.frames import shuffle_partitions
from abonent.session import materialize

ROWS, BANDS = 4, 20  # a link at 0.8 is missed once in 30,000 times, at 0.85 once in 2 million
SLOTS = ROWS * BANDS
BLOCK = 1024  # members of a bucket that are compared with as many others in one task
GUIDES = 32  # members of a large bucket, about, that are compared with all of it first
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")  # what a word is; bytes.split() finds the same, faster
_EMPTY = np.uint64(2**64 - 1)


def _mix(a: np.ndarray, b) -> np.ndarray:
    """A 64-bit hash of a pair, element by element."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct shingles of the whole text as sorted 64-bit hashes.

    A-Z are lower-cased; words are separated by spaces and ASCII controls 9-13.
    A text with fewer words is one shingle, one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    grams = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        grams = _mix(grams, hashes[k : len(hashes) - size + 1 + k])
    grams.sort()
    return grams[np.append(True, grams[1:] != grams[:-1])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per set; sets must not be empty."""
    sizes = np.array([len(s) for s in sets])
    marks = np.full((len(sets), SLOTS), _EMPTY)
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    slots = None
    for j in range(SLOTS):
        if not len(items):
            break
        chance = _mix(items, np.uint64(j + 1))
        pick = j + (chance & np.uint64(0xFFFFFFFF)).astype(np.int64) % (SLOTS - j)
        if slots is None:
            slot = pick
        else:
            each = np.arange(len(items))
            slot = slots[each, pick].astype(np.int64)
            slots[each, pick] = slots[:, j]
        np.minimum.at(marks.reshape(-1), owner * SLOTS + slot, np.uint64(j << 32) | chance >> np.uint64(32))
        open_ = (marks == _EMPTY).any(1)[owner]
        if slots is None:
            slots = np.tile(np.arange(SLOTS, dtype=np.uint8), (int(open_.sum()), 1))
            slots[np.arange(len(slots)), pick[open_]] = 0
        else:
            slots = slots[open_]
        items, owner = items[open_], owner[open_]
    return marks


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and the keys of its bands (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
                full = [i for i, s in enumerate(sets) if len(s)]
                digests, bands = [None] * len(sets), [None] * len(sets)
                marks = signatures([sets[i] for i in full]).reshape(len(full), BANDS, ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for r in range(ROWS):
                    keys = _mix(keys, marks[:, :, r])
                for i, row in zip(full, keys.astype(np.int64), strict=True):
                    digests[i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                    bands[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def link_groups(sets: list[np.ndarray], percent: int, first: int = 0) -> list[tuple[int, int]]:
    """Links that join all sets whose overlap is at least ``percent`` of their union.

    Every pair is judged on the full sets by counting common shingles in a
    matrix product; returned are only as many links as the groups need. With
    ``first`` above 0 only pairs of one of the first so many sets and a later one count.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    row, column = row[shared], number[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :] - common)
    if first:
        linked[:first, :first] = linked[first:, first:] = False
    out, waiting = [], np.ones(len(sets), bool)
    while waiting.any():
        front = [int(waiting.argmax())]
        waiting[front[0]] = False
        while front:
            at = front.pop()
            reached = np.flatnonzero(linked[at] & waiting)
            waiting[reached] = False
            out += [(at, int(x)) for x in reached]
            front += reached.tolist()
    return out


def _within_parts(members: DataFrame, bins: int) -> DataFrame:
    """Tasks that compare small buckets whole, and large ones part by part, each part with the bucket's guides."""
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    guide = (parts > 1) & (F.pmod(F.xxhash64("bucket", "head"), "size") < GUIDES)
    own = F.array(F.pmod(F.xxhash64("head"), parts).cast("int"))
    placed = members.withColumn("part", F.explode(F.when(guide, F.sequence(F.lit(0), parts - 1)).otherwise(own)))
    spread = F.when(parts == 1, F.pmod("bucket", F.lit(bins))).otherwise(F.xxhash64("bucket", "part"))
    return placed.select("head", "bucket", spread.alias("bin"), F.lit(False).alias("left"), F.lit(False).alias("pair"))


def _across_parts(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Tasks that compare the members outside a large bucket's main group with all its other members."""
    known = members.join(groups.withColumnRenamed("node", "head"), "head", "left")
    known = materialize(known.select("head", "bucket", F.coalesce("component", "head").alias("component")), "members")
    sizes = known.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"))
    # Parts below ``outer`` hold the members outside the main group, the others the main group.
    outer = F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int")
    inner = F.ceil(F.col("main.n") / BLOCK).cast("int")
    main = main.select("bucket", F.col("main.component").alias("of"), outer.alias("outer"), inner.alias("inner"))
    placed = known.join(main.filter("outer > 0"), "bucket")
    inside = F.col("component") == F.col("of")
    turn = F.xxhash64("head")
    own = F.when(inside, F.col("outer") + F.pmod(turn, "inner")).otherwise(F.pmod(turn, "outer")).cast("int")
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    placed = placed.select("head", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return placed.select(
        "head", "bucket", F.xxhash64("bucket", low, high).alias("bin"), (F.col("own") == low).alias("left"), (low != high).alias("pair")
    )


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (doc_id = component_id), one row per row of ``docs``. A
    document without words is its own component. Rows with a null doc_id are in
    no component (null) and kept. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = materialize(_sets(rows, words), "sets")
    # Equal sets are linked; from here on the smallest id stands for all of them.
    same = sets.filter("digest is not null and doc_id is not null").groupBy("digest")
    classes = materialize(same.agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands")), "classes")
    members = classes.select("head", F.posexplode("bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("head").cast("decimal(38,0)")).alias("who")
    )
    # Buckets with the same members are compared once.
    once = buckets.filter("size > 1").groupBy("size", "who").agg(F.min(F.struct("band", "key")).alias("of"))
    once = materialize(once.select("of.band", "of.key", "size"), "buckets")
    bucket = F.xxhash64("band", "key").alias("bucket")
    placed = members.join(once, ["band", "key"]).select("head", bucket, "size")

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        known = {i: shingles(t, words) for i, t in zip(group["head"], group["text"], strict=True)}
        out = []
        for _, bucket in group.sort_values(["bucket", "left"], ascending=False).groupby("bucket", sort=False):
            ids = bucket["head"].to_numpy()
            first = int(bucket["left"].sum()) if bucket["pair"].iloc[0] else 0
            if len(ids) < 2 or bucket["pair"].iloc[0] and first in (0, len(ids)):
                continue
            out += [(ids[a], ids[b]) for a, b in link_groups([known[i] for i in ids], percent, first)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    def links(tasks: DataFrame) -> DataFrame:
        texts = tasks.join(rows.withColumnRenamed("doc_id", "head"), "head")
        return texts.groupBy("bin").applyInPandas(confirm, "a long, b long")

    groups = connected_components(links(_within_parts(placed, shuffle_partitions(docs) * 4)))
    large = F.col("size") > BLOCK
    if not once.filter(large).isEmpty():
        across = _across_parts(placed.filter(large).select("head", "bucket"), groups)
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.unionByName(links(across)))
    groups = groups.withColumnRenamed("node", "head")
    named = classes.select("digest", "head").join(groups, "head", "left")
    named = named.select("digest", F.coalesce("component", "head").alias("component_id"))
    whole = sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return whole.select(
        "doc_id", "n_shingles", found.alias("component_id"), F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept")
    )
