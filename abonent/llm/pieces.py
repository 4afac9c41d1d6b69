"""SentencePiece encoding by backtracking over longest matches, and decoding.

The encoder gives exactly the ids of a merge-type (BPE) SentencePiece model
without running the merges over the text. An Aho-Corasick automaton finds the
vocabulary pieces that start at each character; the longest is tried first and
accepted if it is compatible with the piece before it, which holds when merging
the two pieces' joint text again yields just these two. When no piece fits, the
position is marked in a bit field as failed and the encoder steps back. Two
neighbours that are compatible everywhere make the whole sequence the one that
merging would have produced.

Texts are first cut where no piece of the vocabulary can span the cut, such as
before a space, and each distinct stretch is encoded once per worker.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = float("inf")
# Ways to cut a normalised text into stretches, finest first: at changes between
# letters and other characters, at spaces and line breaks, not at all.
CUTS = (
    rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}\n]+|{SPACE}+|\n",
    rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n",
    ".+",
)
# Results remembered per function and worker, and the greatest length of their argument.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 100


class Memory(dict):
    """Results of a function by its argument if that is short; emptied when full."""

    def __init__(self, work: Callable, size: int = REMEMBERED):
        super().__init__()
        self.work, self.size = work, size

    def __missing__(self, key):
        value = self.work(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts with one merge-type model."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids, self.rank, self.bytes = {}, {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.rank[piece] = -model.get_score(i)
        # Characters get the id of their piece, or one above the vocabulary.
        self.outside = outside = model.get_piece_size()
        self.chars = Memory(lambda c: self.ids.get(c, outside + ord(c)))
        self.text = {i: piece for piece, i in self.ids.items()}
        self.digits = [str(i) for i in range(outside)]
        self.length = defaultdict(lambda: 1, ((i, len(piece)) for piece, i in self.ids.items()))
        # A piece that merging never builds can't be part of a result.
        built = {p for p in self.ids if len(p) > 1 and self.merge(p) == [p]}
        self.shorter = {}  # of each piece, the longest that it starts with
        self.trie = ahocorasick.Automaton()
        for piece in built:
            i = self.ids[piece]
            self.trie.add_word(piece, (len(piece) - 1, i))
            part = next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in built)
            self.shorter[i] = self.ids[part] if part in built else self.chars[part]
        self.trie.make_automaton()
        # The finest way to cut a text that cuts no piece of the vocabulary.
        self.cut = next(
            cut
            for cut in (regex.compile(p, regex.S) for p in CUTS)
            if all(len(cut.findall(piece)) == 1 for piece in self.ids)
        )
        self.fits = Memory(self.compatible)
        self.stretches = Memory(self.stretch)
        self.words = Memory(self.word, 2 * REMEMBERED)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, leftmost on ties."""
        parts, rank = list(text), self.rank.get
        scores = [rank(a + b, NEVER) for a, b in pairwise(parts)]
        while scores and (best := min(scores)) != NEVER:
            i = scores.index(best)
            joined = parts[i] + parts[i + 1]
            parts[i : i + 2] = [joined]
            del scores[i]
            if i:
                scores[i - 1] = rank(parts[i - 1] + joined, NEVER)
            if i < len(scores):
                scores[i] = rank(joined + parts[i + 1], NEVER)
        return parts

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joint text of two pieces leaves just these two."""
        texts = [self.text.get(i) or chr(i - self.outside) for i in pair]
        return self.merge(texts[0] + texts[1]) == texts

    def split(self, text: str) -> list[int]:
        """The pieces of one stretch by id; a character outside the vocabulary stands alone."""
        longest = list(map(self.chars.__getitem__, text))
        for end, (more, i) in self.trie.iter(text):
            longest[end - more] = i
        size, length, fits, shorter = len(text), self.length, self.fits, self.shorter
        out: list[int] = []
        before, at, failed = None, 0, 0  # failed: bit field of positions with no compatible rest
        piece = longest[0]
        while True:
            end = at + length[piece]
            if not failed >> end & 1 and (before is None or fits[before, piece]):
                out.append(piece)
                if end == size:
                    return out
                before, at, piece = piece, end, longest[end]
                continue
            piece = shorter.get(piece)
            while piece is None:  # nothing fits here: step back and shorten the piece before
                failed |= 1 << at
                last = out.pop()
                at -= length[last]
                before = out[-1] if out else None
                piece = shorter.get(last)

    def spelt(self, piece: int) -> list[int]:
        """The id of a piece; those of its bytes for a character outside the vocabulary."""
        if piece < self.outside:
            return [piece]
        return [self.bytes[b] for b in chr(piece - self.outside).encode()] if self.bytes else [self.model.unk_id()]

    def stretch(self, text: str) -> tuple[int, ...]:
        """The ids of one stretch."""
        ids = self.split(text)
        return tuple(ids if max(ids) < self.outside else chain.from_iterable(map(self.spelt, ids)))

    def joined(self, text: str) -> tuple[int, ...]:
        """The ids of any normalised text."""
        return tuple(chain.from_iterable([self.stretches[s] for s in self.cut.findall(text)]))

    def word(self, text: str) -> tuple[int, ...]:
        """The ids of a word and the space before it."""
        found = self.cut.findall(SPACE + text)
        # The words remember a stretch that is a whole word, so the stretches need not.
        return self.stretch(found[0]) if len(found) == 1 else tuple(chain.from_iterable([self.stretches[s] for s in found]))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, closed by the end id."""
        if not text:
            ids = []
        elif text[0] == " " or "  " in text or SPACE in text:
            ids = list(self.joined(SPACE + text.replace(" ", SPACE)))
        else:
            ids = list(chain.from_iterable(map(self.words.__getitem__, text.split(" "))))
        ids.append(self.model.eos_id())
        return ids

    def in_decimal(self, ids: list[int]) -> str:
        """Ids as decimal numbers joined by spaces."""
        return " ".join(map(self.digits.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per worker and model."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, keep_ids: bool = True) -> DataFrame:
    """Encode and decode each whole text: doc_id, n_tokens, ids, ids_sha256, decoded, decoded_sha256.

    The ids close with the end id. A null text counts as empty and yields the
    end id alone. Repeated rows are encoded each. Other columns of ``docs`` are
    ignored. With ``keep_ids`` false the ids and the decoded text are left out
    and only their digests are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                encoded = [pieces.encode(t or "") for t in part.column(1).to_pylist()]
                decoded = pieces.model.decode(encoded)
                columns = [
                    part.column(0),
                    pa.array([len(ids) for ids in encoded], pa.int64()),
                    pa.array([hashlib.sha256(pieces.in_decimal(ids).encode()).hexdigest() for ids in encoded], pa.string()),
                    pa.array([hashlib.sha256(s.encode()).hexdigest() for s in decoded], pa.string()),
                ]
                if keep_ids:
                    columns += [pa.array(encoded, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>, decoded string"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, schema)
