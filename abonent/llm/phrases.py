"""Lempel-Ziv phrase fingerprints of documents.

A text is parsed into dictionary phrases: each is the shortest stretch not seen
before in the same text. Texts that would compress well together share many
phrases, so the overlap of two phrase sets measures likeness as a compressor
would. A fingerprint keeps the smallest hashes of the set; two fingerprints
estimate the overlap, and give it exactly when the sets are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abonent.llm.frames import shuffle_partitions

KEPT = 128  # smallest phrase hashes kept
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_NO_ID, _LAST_ID = -(2**63), 2**63 - 1  # where rows without an id stand, and the largest id


def parse(text: str, start: int, seen: set[str]) -> list[int]:
    """Ends of the new phrases of ``text`` from ``start`` on; they join ``seen``."""
    ends: list[int] = []
    first, end, size = start, start + 1, len(text)
    while end <= size:
        phrase = text[first:end]
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            first = end
        end += 1
    return ends


def phrase_hashes(text: str, start: int, ends: list[int]) -> np.ndarray:
    """32-bit hashes of the phrases that follow each other from ``start`` to each end."""
    if not ends:
        return np.empty(0, np.uint32)
    codes = np.frombuffer(text[start : ends[-1]].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    inverses = np.full(len(codes) + 1, _INVERSE, np.uint64)
    powers[0] = inverses[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverses, out=inverses)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[1:])])
    stops = np.array(ends) - start
    starts = np.concatenate([[0], stops[:-1]])
    mixed = (sums[stops] - sums[starts]) * inverses[starts]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The fingerprint of a set of phrase hashes: its smallest members, ascending."""
    return np.unique(hashes)[:KEPT]


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of one text; an empty text has an empty one."""
    return smallest(phrase_hashes(text, 0, parse(text, 0, set())))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; two empty sets are alike."""
    one, other = set(a.tolist()), set(b.tolist())
    lowest = sorted(one | other)[:KEPT]
    return sum(h in one and h in other for h in lowest) / len(lowest) if lowest else 1.0


def as_text(print_: np.ndarray) -> str:
    return print_.astype(">u4").tobytes().hex()


def _runs(docs: DataFrame) -> DataFrame:
    """Documents dealt into runs of neighbouring ids, each closed by the document that follows it.

    Runs open with ids of the table itself, found exactly, so the first document
    of a run is known without looking: it also goes to the run before as its
    ``guest``. Null ids come first.
    """
    runs = shuffle_partitions(docs) * 2
    steps = [i / runs for i in range(runs)]
    # Quantiles are doubles and miss large ids; they only share out the table.
    rough = {min(int(x), _LAST_ID) for x in docs.approxQuantile("doc_id", steps, 1 / (4 * runs))}
    place = F.coalesce("doc_id", F.lit(_NO_ID))

    def run_of(borders: list[int]) -> Column:
        first = np.array(borders, np.int64)

        @F.pandas_udf("int")
        def run(ids):
            import pandas as pd

            return pd.Series(np.maximum(np.searchsorted(first, ids.to_numpy(), "right") - 1, 0))

        return run(place)

    shares = docs.select(run_of(sorted(rough)).alias("run"), place.alias("id")).groupBy("run").agg(F.min("id"))
    borders = sorted(r[1] for r in shares.collect())  # at most one row per run
    last = max(len(borders) - 1, 0)
    placed = docs.withColumn("run", run_of(borders))
    opens = place.isin(borders)
    before: Column = F.when(F.col("run") == 0, F.lit(last)).otherwise(F.col("run") - 1)
    own = F.struct(F.col("run").alias("run"), F.lit(False).alias("guest"))
    guest = F.struct(before.cast("int").alias("run"), F.lit(True).alias("guest"))
    return (
        placed.withColumn("place", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own))))
        .select("doc_id", "text", F.col("place.run").alias("run"), F.col("place.guest").alias("guest"))
        .repartition(shuffle_partitions(docs), "run")
        .sortWithinPartitions("run", "guest", "doc_id", "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text, its edited form, and compare both with it and the next document.

    The edited form replaces the last quarter of the text by as many characters
    from the start of the next document by doc_id (the first follows the last).
    Null texts count as empty. Rows with a repeated or null doc_id are ordered
    by text among themselves, nulls first. Other columns are ignored. A document
    whose next one is gone when the rows are read again meets an empty text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, run_, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] != run_:
                    out.append(_compared(*held[1:], "", smallest(np.empty(0, np.uint32))))
                    held = None
                if guest and not held:
                    continue  # further rows with the id that opens the next run
                seen: set[str] = set()
                ends = parse(text, 0, seen)
                hashes = phrase_hashes(text, 0, ends)
                print_ = smallest(hashes)
                if held:
                    out.append(_compared(*held[1:], text, print_))
                held = None if guest else (run_, doc_id, text, ends, hashes, print_)
            yield pa.RecordBatch.from_pylist(out, schema=arrow)
        if held:
            last = _compared(*held[1:], "", smallest(np.empty(0, np.uint32)))
            yield pa.RecordBatch.from_pylist([last], schema=arrow)

    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
    fields += [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    arrow = pa.schema(fields)
    return _runs(rows).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _compared(doc_id, text, ends, hashes, print_, following, next_print) -> dict:
    size = len(text)
    cut = size - size // 4
    edited = text[:cut] + following[: size // 4]
    # The phrases up to the cut are those of the original.
    same = int(np.searchsorted(ends, cut, "right")) if ends else 0
    first = ends[same - 1] if same else 0
    starts = [0, *ends[: same - 1]] if same else []
    seen = {text[a:b] for a, b in zip(starts, ends[:same], strict=True)}
    changed = smallest(np.concatenate([hashes[:same], phrase_hashes(edited, first, parse(edited, first, seen))]))
    return {
        "doc_id": doc_id,
        "n_chars": size,
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": as_text(print_),
        "edited_fingerprint": as_text(changed),
        "near_edited": likeness(print_, changed),
        "near_next": likeness(print_, next_print),
    }
