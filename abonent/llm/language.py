"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams present in both, over the
root of the product of their own numbers (a blended spectrum of several n).
Nyström landmarks turn it into a finite feature map on which a one-versus-rest
kernel ridge regression is fitted. As the kernel is linear in n-gram presence,
the fitted model folds into one matrix of n-grams by languages, and a batch of
texts is scored by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 15  # n-grams are told apart by a hash of so many bits
SIZES = (2, 3, 4)  # bytes in an n-gram
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def presence(text: str) -> np.ndarray:
    """For each hashed n-gram, whether the whole text has it."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    found = np.zeros(1 << BITS, bool)
    grams = data
    for n in range(2, max(SIZES) + 1):
        if len(data) < n:
            break
        grams = grams[:-1] | data[n - 1 :] << np.uint32(8 * (n - 1))
        if n in SIZES:
            found[(grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - BITS)] = True
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams by languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; without a letter ``und`` and 0."""
        names, scores = [], []
        for i in range(0, len(texts), 64):
            part = texts[i : i + 64]
            found = np.stack([presence(t or "") for t in part])
            sizes = np.sqrt(np.maximum(found.sum(1), 1))
            marks = (found.astype(np.float32) @ self.weights) / sizes[:, None]
            for text, row in zip(part, marks, strict=True):
                if not text or not self.languages or not _LETTER.search(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(row.argmax())
                odds = np.exp(4.0 * (row - row[best]))
                names.append(self.languages[best])
                scores.append(float(1 / odds.sum()))
        return names, scores


def fit(labelled: DataFrame, per_language: int = 400, landmarks: int = 50, ridge: float = 1e-2) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each language of (doc_id, text, lang).

    The rows with the smallest hash of their doc_id are taken, so the sample is
    the same at every run. Rows without a text or language take no part. With no
    rows left the model knows no language and answers ``und``.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
    chosen = chosen.filter(F.col("_n") <= per_language).select("doc_id", "lang")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence(t)).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.binary())], ["doc_id", "lang", "bits"])

    # At most ``per_language`` rows a language: small enough for every executor.
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
    sample = sorted(map(tuple, texts.mapInArrow(pack, "doc_id long, lang string, bits binary").collect()), key=lambda r: (r[1], r[0] or 0, r[2]))
    languages = sorted({r[1] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    spread = lambda rows: np.unpackbits(np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    marks = [r for lang in languages for r in [x for x in sample if x[1] == lang][:landmarks]]
    base = spread(marks)
    base /= np.sqrt(np.maximum(base.sum(1, keepdims=True), 1))
    values, vectors = np.linalg.eigh((base @ base.T).astype(float))
    kept = values > 1e-6 * max(values.max(), 1e-12)
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = []
    for i in range(0, len(sample), 200):
        part = spread(sample[i : i + 200])
        features.append(part @ base.T / np.sqrt(np.maximum(part.sum(1, keepdims=True), 1)) @ root)
    features = np.concatenate(features)
    target = np.array([[1.0 if r[1] == lang else -1.0 for lang in languages] for r in sample])
    solved = np.linalg.solve(features.T @ features + ridge * len(sample) * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, (base.T @ (root @ solved)).astype(np.float32))


def has_letter(column: str) -> Column:
    """Whether a text has a letter of any script; a null text has none."""

    @F.pandas_udf("boolean")
    def found(texts):
        return texts.map(lambda t: bool(t and _LETTER.search(t))).astype(bool)

    return found(F.col(column))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with lang_pred and score for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: n-grams by languages
    spare = [c for c in docs.columns if c not in ("lang_pred", "score")]

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts):
        import pandas as pd

        names, scores = shared.value.predict(texts.where(texts.notna(), None).tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Marked so that a filter on the language doesn't make the planner predict twice.
    once = guess.asNondeterministic()
    return docs.select(*spare).withColumn("_guess", once(F.col("text"))).select(*spare, "_guess.*")
