"""Removal of passages that an earlier document already has, by suffix buckets.

Suffixes are sorted only as deep as a passage is long, by bucket-pointer
refinement: a bucket holds the suffixes that start with the same q bytes, and is
refined by the buckets in which the same suffixes lie at later offsets, which
doubles the compared depth each time. Bucket pointers are content hashes, so
they mean the same on every machine and the work splits by bucket.

Not every suffix travels. Of the windows of passage length that overlap, those
that share their least q-gram form a run, known by the bucket of that q-gram and
by the bucket of the run's whole text. A run that an earlier document has as a
whole is settled. Where a q-gram bucket holds different texts, the windows of
its first holders are compared one by one.

Documents are handled in blocks. A block sends each bucket once, however many
of its documents are in it, and a q-gram found in very many contexts is not
gathered at all but goes straight to its windows. What a block sends is dealt in
one step while there are few blocks and in several steps beyond that, so that the
number of messages a block writes stays bounded however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abonent.llm.frames import shuffle_partitions

GRAM = 20  # bytes of the initial buckets
BLOCK_BYTES = 8 << 20  # text of a block, about
STRETCH = 1 << 20  # suffixes scanned at a time
PORTION = 1 << 13  # pointers computed at a time
CROWDED = 32  # different texts around one q-gram that a block reports
FAN_OUT = 4096  # messages that a block writes in one step, at most
_LAST = 2**63 - 1  # stands for a missing doc_id
_POSITION = np.uint64((1 << 24) - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of a pair, element by element, in portions that stay in the processor's cache."""
    out = np.empty(len(a), np.uint64)
    spare = np.empty(min(len(a), PORTION), np.uint64)
    for i in range(0, len(a), PORTION):
        x = out[i : i + PORTION]
        high = spare[: len(x)]
        x[:] = a[i : i + PORTION]
        x ^= np.right_shift(x, np.uint64(31), out=high)
        x *= np.uint64(0x9FB21C651E98DF25)
        x += b[i : i + PORTION]
        x ^= np.right_shift(x, np.uint64(28), out=high)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= np.right_shift(x, np.uint64(32), out=high)
    return out


def _depths(length: int) -> tuple[int, int]:
    """The depth before the last refinement, and the later offset that completes ``length``."""
    half = 8
    while 2 * half < length:
        half *= 2
    return half, length - half


def pointers(words: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """Buckets of the suffixes ``at`` these positions by their first ``length`` bytes."""
    if length == 8:
        return words[at]
    half, later = _depths(length)
    if isinstance(at, slice) and later < at.stop - at.start:
        both = pointers(words, slice(at.start, at.stop + later), half)
        return _mix(both[: at.stop - at.start], both[later:])
    ahead = slice(at.start + later, at.stop + later) if isinstance(at, slice) else at + later
    return _mix(pointers(words, at, half), pointers(words, ahead, half))


class Block:
    """The texts of a block, their runs and the q-gram and text buckets of these."""

    def __init__(self, ids: list[int | None], texts: list[str | None], length: int):
        known = [_LAST if i is None else i for i in ids]
        order = sorted(range(len(known)), key=lambda i: (known[i], texts[i] or ""))
        self.order, self.length = order, length
        self.ids = np.array([known[i] for i in order], np.int64)
        self.bytes = [(texts[i] or "").encode("utf-8", "surrogatepass") for i in order]
        self.starts = np.cumsum([0, *map(len, self.bytes)])
        data = b"".join(self.bytes) + bytes(2 * length + 64)
        self.words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
        # Windows must end in the document they start in.
        inside = np.zeros(self.starts[-1] + 1, np.int32)
        ends = np.maximum(self.starts[1:] - length + 1, self.starts[:-1])
        np.add.at(inside, self.starts[:-1], 1)
        np.add.at(inside, ends, -1)
        self.inside = np.cumsum(inside[:-1], dtype=np.int32) > 0
        found = [self._scan(i) for i in range(0, len(self.inside), STRETCH)]
        gram, first, last = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
        self.first, self.last = first, last
        anchor = pointers(self.words, gram, GRAM)
        text = _mix(pointers(self.words, first, length), pointers(self.words, last, length) + (last - first).astype(np.uint64))
        self.doc = np.searchsorted(self.starts, first, "right") - 1
        order = np.lexsort((text >> np.uint64(16), anchor))
        anchor, text = anchor[order], text[order] >> np.uint64(16)
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        # Runs with equal text form a group; its first document stands for the block.
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.anchor, self.text = anchor[heads], text[heads]
        runs = self.ids[self.doc[order]]
        self.holder = np.minimum.reduceat(runs, heads) if len(heads) else runs
        _, which, contexts = np.unique(self.anchor, return_inverse=True, return_counts=True)
        self.crowded = contexts[which] > CROWDED

    def _scan(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the least q-gram, first and last window of each run in one stretch."""
        valid = self.inside[at : at + STRETCH]
        width = self.length - GRAM + 1
        size = len(valid) + width - 1
        least = pointers(self.words, slice(at, at + size), GRAM)
        least &= ~_POSITION
        least |= np.arange(size, dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: len(valid)], least[width - span :][: len(valid)])
        gram = np.where(valid, (least & _POSITION).astype(np.int64), -1)
        change = np.flatnonzero(np.diff(gram, prepend=-2))
        last = np.append(change[1:], len(gram)) - 1
        real = gram[change] >= 0
        return gram[change[real]] + at, change[real] + at, last[real] + at

    def windows(self, settled: np.ndarray, doubtful: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, bucket) of the windows to compare one by one: of doubtful groups, in their first document."""
        runs = np.flatnonzero(doubtful[self.group] & (self.ids[self.doc] <= settled[self.group]))
        counts = self.last[runs] - self.first[runs] + 1
        at = np.repeat(self.first[runs] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return at, pointers(self.words, at, self.length)


# Columns of each kind of message. The first three are packed by their differences; ``to`` is the address.
RUNS, CROWDS, WINDOWS, RUN_ANSWERS, WINDOW_ANSWERS = range(5)
_ANSWER = ("<u4", "<u4", "u1", "<u4", "<i4")  # to, seat, open, doc_id low and high
_COLUMNS = {
    RUNS: ("<u4", "<u4", "<u4", "<u4", "<u4", "<u2", "<u4", "<i4"),  # to, bucket, seat, block, text low and high, doc_id low and high
    CROWDS: ("<u4", "<u4"),  # to, bucket
    WINDOWS: ("<u4", "<u8", "<u4", "<u4", "<u4", "<i4"),  # to, bucket, seat, block, doc_id low and high
    RUN_ANSWERS: _ANSWER,
    WINDOW_ANSWERS: _ANSWER,
}


def _pack(kind: int, columns: list[np.ndarray]) -> bytes:
    """Columns of one length as bytes."""
    typed = [np.asarray(c).astype(k, copy=False) for c, k in zip(columns, _COLUMNS[kind], strict=True)]
    typed[:3] = [np.diff(c, prepend=c.dtype.type(0)) for c in typed[:3]]
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in typed]
    return zstandard.compress(b"".join(planes), 1)


def _unpack(kind: int, messages: pa.Table) -> list[np.ndarray]:
    """The columns of all messages of one kind, one after the other."""
    kinds = _COLUMNS[kind]
    parts = [[np.empty(0, k) for k in kinds]]
    for of, data in zip(messages["kind"].to_pylist(), messages["rows"].to_pylist(), strict=True):
        if of == kind:
            data = zstandard.decompress(data)
            n, out, at = len(data) // sum(np.dtype(k).itemsize for k in kinds), [], 0
            for k in kinds:
                size = np.dtype(k).itemsize
                out.append(np.frombuffer(data, np.uint8, n * size, at).reshape(size, n).T.copy().view(k).reshape(n))
                at += n * size
            out[:3] = [np.cumsum(c, dtype=c.dtype) for c in out[:3]]
            parts.append(out)
    return [np.concatenate(c) for c in zip(*parts, strict=True)]


class Routes:
    """Addresses 0 to ``size`` - 1 of blocks and parts, and the steps in which entries reach them.

    An address has one digit per step, and each step puts one digit right. So a
    task writes at most ``base`` messages a step, and gets as many.
    """

    def __init__(self, wanted: int, most: int):
        self.steps = 1
        while most**self.steps < wanted:
            self.steps += 1
        self.base = next(b for b in range(1, most + 1) if b**self.steps >= wanted)
        self.size = self.base**self.steps

    def deal(self, here: int, step: int, kind: int, columns: list[np.ndarray]) -> list[tuple[int, int, bytes]]:
        """Messages (node, kind, rows) that take entries from the node ``here`` one step towards their first column."""
        if not len(columns[0]):
            return []
        order = np.argsort(columns[0], kind="stable")
        weight = self.base ** (self.steps - 1 - step)
        digit = columns[0][order].astype(np.int64) // weight % self.base
        borders = np.flatnonzero(np.diff(digit, prepend=-1))
        stay = here - here // weight % self.base * weight
        return [
            (stay + int(digit[a]) * weight, kind, _pack(kind, [c[order[a:b]] for c in columns]))
            for a, b in zip(borders, [*borders[1:], len(order)], strict=True)
        ]

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Messages of the first step, taken through the other steps."""

        def relay(step: int):
            def run(table: pa.Table) -> pa.Table:
                here, kinds = table["node"][0].as_py(), set(table["kind"].to_pylist())
                return _messages([m for k in sorted(kinds) for m in self.deal(here, step, k, _unpack(k, table))])

            return run

        for step in range(1, self.steps):
            messages = messages.groupBy("node").applyInArrow(relay(step), _MESSAGE)
        return messages


def _narrowed(edges: np.ndarray, data: bytes) -> np.ndarray:
    """Begins moved on and ends moved back to the start of a character."""
    out = []
    for begin, end in edges.reshape(-1, 2).tolist():
        while begin < end and data[begin] & 0xC0 == 0x80:
            begin += 1
        while begin < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        if begin < end:
            out += [begin, end]
    return np.array(out, np.int64)


_MESSAGE = "node int, kind int, rows binary"


def _split_id(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (ids & 0xFFFFFFFF).astype("<u4"), (ids >> 32).astype("<i4")


def _join_id(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low.astype(np.int64)


def _messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    kinds = [pa.int32(), pa.int32(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["node", "kind", "rows"])


def _apply(answers: pa.Table, kind: int, first: np.ndarray, doubt: np.ndarray) -> None:
    """Take over the answers of one kind: earlier holders, and whether windows must be compared."""
    _, seat, open_, low, high = _unpack(kind, answers)
    first[seat] = _join_id(low, high)
    doubt[seat] = open_ > 0


def find_repeats(
    docs: DataFrame, length: int = 50, keep: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """Mark the bytes of each text that lie in a ``length``-byte string which also starts in an earlier document.

    Earlier means a smaller doc_id. Texts are taken as UTF-8, strings never cross
    documents and all are judged on the input. Returns doc_id, n_bytes, spans
    (array of begin and end, maximal and in order), kept (the remaining bytes) and
    the columns named in ``keep``. Null texts count as empty; rows that share a
    doc_id don't count as earlier than each other; a null doc_id is later than all.
    With ``whole_characters`` spans are narrowed so that they cut no character.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes = Routes(max(shuffle_partitions(docs), total // BLOCK_BYTES), FAN_OUT)
    extra = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None).cast("int")
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(routes.size)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        extra.alias("extra"),
    )
    no_answers = _messages([])

    def block_of(table: pa.Table) -> Block:
        return Block(table["doc_id"].to_pylist(), table["text"].to_pylist(), length)

    def part_of(bucket: np.ndarray) -> np.ndarray:
        return ((bucket & np.uint64(0xFFFFFFFF)) % np.uint64(routes.size)).astype("<u4")

    def send(table: pa.Table) -> pa.Table:
        block, name = block_of(table), table["block"][0].as_py()
        to, bucket = part_of(block.anchor), (block.anchor >> np.uint64(32)).astype("<u4")
        some, crowd = np.flatnonzero(~block.crowded), np.flatnonzero(block.crowded)
        crowd = crowd[np.unique(block.anchor[crowd], return_index=True)[1]]
        text = block.text[some]
        runs = [to[some], bucket[some], some, np.full(len(some), name), text & np.uint64(0xFFFFFFFF), text >> np.uint64(32)]
        rows = routes.deal(name, 0, RUNS, [*runs, *_split_id(block.holder[some])])
        return _messages(rows + routes.deal(name, 0, CROWDS, [to[crowd], bucket[crowd]]))

    def settle(table: pa.Table) -> pa.Table:
        """Per q-gram bucket, sorted by the text around it: who holds a text first, and which texts differ."""
        _, bucket, seat, name, low, high, id_low, id_high = _unpack(RUNS, table)
        if not len(bucket):
            return no_answers
        crowds = _unpack(CROWDS, table)[1]
        text, ids = high.astype(np.uint64) << np.uint64(32) | low, _join_id(id_low, id_high)
        order = np.lexsort((text, bucket))
        bucket, text, ids, name, seat = bucket[order], text[order], ids[order], name[order], seat[order]
        new_bucket = np.diff(bucket.astype(np.int64), prepend=-1) != 0
        new_text = new_bucket | np.r_[True, text[1:] != text[:-1]]
        heads, tops = np.flatnonzero(new_text), np.flatnonzero(new_bucket)
        first = np.minimum.reduceat(ids, heads)[np.cumsum(new_text) - 1]
        of = np.cumsum(new_bucket) - 1
        texts = np.add.reduceat(new_text.astype(np.int64), tops)
        several = np.minimum.reduceat(ids, tops) != np.maximum.reduceat(ids, tops)
        open_ = ((texts > 1) & several | np.isin(bucket[tops], crowds))[of]
        return answer(table, RUN_ANSWERS, name, seat, ids, first, open_)

    def answer(table, kind, name, seat, ids, first, open_) -> pa.Table:
        tell = np.flatnonzero((first < ids) | open_)
        tell = tell[np.lexsort((seat[tell], name[tell]))]
        columns = [name[tell], seat[tell], open_[tell], *_split_id(first[tell])]
        return _messages(routes.deal(table["node"][0].as_py(), 0, kind, columns))

    def judged(table: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The block, the first holder of each group, and the windows left to compare with their buckets and holders."""
        block = block_of(table)
        first, doubt = block.holder.copy(), block.crowded.copy()
        _apply(answers, RUN_ANSWERS, first, doubt)
        at, bucket = block.windows(first, doubt)
        buckets, which = np.unique(bucket, return_inverse=True)
        holder = np.full(len(buckets), _LAST)
        np.minimum.at(holder, which, block.ids[np.searchsorted(block.starts, at, "right") - 1])
        return block, first, at, buckets, which, holder

    def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return no_answers
        _, _, _, buckets, _, holder = judged(table, answers)
        name = table["block"][0].as_py()
        seat = np.arange(len(buckets))
        return _messages(routes.deal(name, 0, WINDOWS, [part_of(buckets), buckets, seat, np.full(len(seat), name), *_split_id(holder)]))

    def compare(table: pa.Table) -> pa.Table:
        """Per window bucket, the first document that has it."""
        _, bucket, seat, name, low, high = _unpack(WINDOWS, table)
        ids = _join_id(low, high)
        order = np.argsort(bucket, kind="stable")
        new = np.r_[True, np.diff(bucket[order]) != 0]
        first = np.empty(len(ids), np.int64)
        first[order] = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        return answer(table, WINDOW_ANSWERS, name, seat, ids, first, np.zeros(len(ids), bool))

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return empty
        block, first, at, buckets, which, holder = judged(table, answers)
        _apply(answers, WINDOW_ANSWERS, holder, np.zeros(len(buckets), bool))
        cover = np.zeros(block.starts[-1] + length + 1, np.int32)
        gone = first[block.group] < block.ids[block.doc]
        np.add.at(cover, block.first[gone], 1)
        np.add.at(cover, block.last[gone] + length, -1)
        late = at[holder[which] < block.ids[np.searchsorted(block.starts, at, "right") - 1]] if len(at) else at
        np.add.at(cover, late, 1)
        np.add.at(cover, late + length, -1)
        covered = np.cumsum(cover, dtype=np.int32) > 0
        spans, kept = [None] * len(block.order), [None] * len(block.order)
        for i, data, begin in zip(block.order, block.bytes, block.starts, strict=False):
            edge = np.flatnonzero(np.diff(covered[begin : begin + len(data)].astype(np.int8), prepend=0, append=0))
            if whole_characters:
                edge = _narrowed(edge, data)
            spans[i] = [{"begin": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)]
            rest = np.r_[0, edge, len(data)].reshape(-1, 2)
            kept[i] = b"".join([data[a:b] for a, b in rest])
        sizes = table["text"].cast(pa.large_binary())
        n = pa.array([0 if t is None else len(t) for t in sizes.to_pylist()], pa.int64())
        found = {"doc_id": table["doc_id"], "n_bytes": n, "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary()), "extra": table["extra"]}
        return pa.table(found)

    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "spans": pa.array([], span), "kept": pa.array([], pa.binary())})
    by_block = dealt.groupBy("block")
    runs = routes.deliver(by_block.applyInArrow(send, _MESSAGE))
    answers = routes.deliver(runs.groupBy("node").applyInArrow(settle, _MESSAGE))
    asked = routes.deliver(by_block.cogroup(answers.groupBy("node")).applyInArrow(ask, _MESSAGE))
    later = routes.deliver(asked.groupBy("node").applyInArrow(compare, _MESSAGE))
    kind = dealt.schema["extra"].dataType.simpleString()
    result = by_block.cogroup(answers.unionByName(later).groupBy("node")).applyInArrow(
        cut, f"doc_id long, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary, extra {kind}"
    )
    return result.select("doc_id", "n_bytes", "spans", "kept", *[F.col(f"extra.{c}").alias(c) for c in keep])
