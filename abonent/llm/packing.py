"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; all others stay whole. Packing works
on the histogram of piece lengths, which has at most one entry per possible
length whatever the corpus holds. A bin is filled greedily, then its smallest
piece gives way to two unpacked ones that fill the freed room more tightly
(best-two-fit). The bin's composition is repeated for as long as its lengths
last. Pieces, numbered within their length, then find their place in the plan.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abonent.llm.frames import shuffle_partitions
from abonent.session import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK = "<|endoftext|>"  # one token, numbered after the ranks


@lru_cache(maxsize=2)
def byte_encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; ``encode_ordinary`` takes the end mark as ordinary text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


def cut_documents(docs: DataFrame, ranks_file: str, size: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token pieces of each whole text: doc_id, piece, start, length, ids_crc32 (and ids).

    Each document closes with ``end_id``. One longer than ``size`` is cut into
    pieces of ``size``, of which the first may be shorter. A null text is empty.
    An end mark written in a text is its single token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_file)
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    if len(ids) <= size:
                        cuts = [0, len(ids)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        part = ids[a:b]
                        rows.append((doc_id, k, a, b - a, zlib.crc32(part.tobytes()), part) )
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
                arrays = [pa.array(c, t) for c, t in zip(columns[:5], types, strict=True)]
                if keep_ids:
                    arrays.append(pa.array(list(columns[5]), pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def fill_bins(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts[length]`` pieces each: (times, [(length, pieces in the bin), ...]).

    Every piece is placed exactly once and no bin exceeds ``size``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(size + 1)
    plan = []
    while left.any():
        room, taken = size, {}

        def take(length: int, n: int = 1, taken: dict = taken) -> None:
            taken[length] = taken.get(length, 0) + n
            left[length] -= n

        while room and (fitting := np.flatnonzero(left[: room + 1])).size:
            length = int(fitting[-1])
            n = min(room // length, int(left[length]))
            take(length, n)
            room -= n * length
        while room and left.any():
            small = min(taken)
            gap = room + small
            largest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            first = np.flatnonzero(left[: gap + 1])
            # The largest partner that still fits; a second of the same length must exist.
            second = largest[gap - first]
            lone = (second == first) & (left[first] < 2)
            second = np.where(lone, largest[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if not both.size or both.max() <= small:
                break
            best = int(both.argmax())
            take(small, -1)
            if not taken[small]:
                del taken[small]
            take(int(first[best]))
            take(int(second[best]))
            room = gap - int(both[best])
        again = min(int(left[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            left[length] -= again * n
        plan.append((1 + again, sorted(taken.items(), reverse=True)))
    return plan


def place(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length.

    ``pieces`` is read more than once and must give the same rows each time.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    starts, first_bin, used = [], 0, dict.fromkeys(counts, 0)
    for times, content in fill_bins(counts, size):
        offset = 0
        for length, n in content:
            starts.append((length, used[length], n, first_bin, offset))
            used[length] += n * times
            offset += n * length
        first_bin += times
    slots = np.array(sorted(starts), np.int64).reshape(-1, 5)
    keys = slots[:, 0] << 48 | slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def spot(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        slot = slots[np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1]
        past = number.to_numpy() - slot[:, 1]
        return pd.DataFrame(
            {"sequence_id": slot[:, 3] + past // slot[:, 2], "offset": slot[:, 4] + past % slot[:, 2] * slot[:, 0]}
        )

    # Numbers within a length, counted by blocks so that a frequent length is no single task.
    names = pieces.columns
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(pieces)))
    dealt = pieces.withColumn("_block", block)
    order = Window.partitionBy("length", "_block")
    within = dealt.withColumn("_n", F.row_number().over(order.orderBy("doc_id", "piece", "ids_crc32")) - 1)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("length", "_block").count()
    offsets = sums.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = within.join(offsets, ["length", "_block"])
    return numbered.withColumn("_spot", spot("length", F.col("_n") + F.col("_before"))).select(*names, "_spot.*")


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, ids if
    asked for, sequence_id, offset. Null texts are packed as their end id alone,
    repeated rows are packed each, other columns are ignored.
    """
    return place(materialize(cut_documents(docs, ranks_file, size, end_id, keep_ids), "pieces"), size)
