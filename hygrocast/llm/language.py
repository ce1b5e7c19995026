"""Language of texts in two steps: the family first, then the language within it.

Texts are read as shares of hashed three-byte runs.  One linear classifier
per family tells families apart; within the chosen family, a linear support
vector machine for each pair of languages votes between the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.llm.textbatch import Texts, runs

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "semitic": ("am", "ar", "he", "mt"),
}

#: What a text without letters gets.
UNKNOWN = "und"

#: Buckets of hashed byte runs, and documents to learn from per language, at most.
BUCKETS = 1 << 12
LEARN_DOCUMENTS = 1000

_LETTER = re.compile(r"[^\W\d_]")
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[ord("0"):ord("9") + 1] = ord("0")
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[ord("a"):ord("z") + 1] = _ASCII_LETTER[ord("A"):ord("Z") + 1] = True


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def byte_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes from each position on, and which positions have them within one text."""
    data = _LOWER[texts.data]
    mixed = data.copy()
    mixed[:-1] += data[1:] * np.uint32(0x9E3779B1)
    mixed[:-2] += data[2:] * np.uint32(0x85EBCA77)
    mixed *= np.uint32(0xC2B2AE3D)
    whole = np.ones(len(data), dtype=bool)
    for back in (1, 2):
        at = texts.offsets[1:] - back
        whole[at[at >= texts.offsets[:-1]]] = False
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), whole


@dataclass
class Model:
    """Columns of ``weights``: one per family, then one per pair of languages (positive for the first)."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        buckets, whole = byte_runs(texts)
        sizes = np.diff(texts.offsets)
        full = sizes > 0
        margins = np.tile(self.bias, (len(texts), 1))
        counts = np.zeros(len(texts))
        if full.any():
            first = texts.offsets[:-1][full]
            counts[full] = np.add.reduceat(whole, first, dtype=np.int64)
            for k in range(self.weights.shape[1]):
                sums = np.add.reduceat(np.where(whole, self.weights[:, k][buckets], 0), first, dtype=np.float64)
                margins[full, k] += sums / np.maximum(counts[full], 1)
        n = len(self.families)
        chance = np.exp(margins[:, :n] - margins[:, :n].max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chosen = chance.argmax(1)
        votes = np.zeros((len(texts), len(self.languages)))
        for k, (a, b) in enumerate(self.pairs):
            first = 1 / (1 + np.exp(-2 * np.clip(margins[:, n + k], -15, 15)))
            votes[:, a] += first
            votes[:, b] += 1 - first
        of = np.array([self.families.index(family(x)) for x in self.languages])
        rivals = np.array([max(1, int((of == f).sum()) - 1) for f in of])
        alone = np.array([int((of == f).sum()) == 1 for f in of])
        votes = np.where(of == chosen[:, None], np.where(alone, 1.0, votes / rivals), -1.0)
        best = votes.argmax(1)
        score = np.clip(votes.max(1) * chance.max(1), 0, 1)
        letters = np.zeros(len(texts), dtype=bool)
        if full.any():
            letters[full] = np.logical_or.reduceat(_ASCII_LETTER[texts.data], texts.offsets[:-1][full])
        for row in np.flatnonzero(full & ~letters):
            letters[row] = bool(_LETTER.search(texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode()))
        return [self.languages[b] if yes else UNKNOWN for b, yes in zip(best, letters, strict=True)], np.where(letters, score, 0.0)


def separate(x: np.ndarray, y: np.ndarray, rounds: int = 200, pull: float = 1e-4) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) for labels 1 and -1; the last weight is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1), dtype=x.dtype)], axis=1)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w, speed = np.zeros(x.shape[1], dtype=x.dtype), np.zeros(x.shape[1], dtype=x.dtype)
    step = 0.5 / float((share * (x * x).sum(1)).sum() + pull)
    for _ in range(rounds):
        ahead = w + 0.9 * speed
        short = np.maximum(0, 1 - y * (x @ ahead))
        speed = 0.9 * speed + step * ((share * short * y) @ x - pull * ahead)
        w = w + speed
    return w


def features(docs: DataFrame) -> DataFrame:
    """Per document: ``lang`` and bucket counts of its text, and again of a short stretch of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"]):
                buckets, whole = byte_runs(texts)
                langs, rows = batch["lang"].slice(texts.first_row, len(texts)).to_pylist(), []
                for lang, a, b in zip(langs, texts.offsets[:-1], texts.offsets[1:], strict=True):
                    middle = (a + b) // 2
                    for begin, end in ((a, b), (middle, min(b, middle + 60))):
                        own = buckets[begin:end][whole[begin:end]]
                        if len(own):
                            share = np.bincount(own, minlength=BUCKETS) / len(own)
                            rows.append((lang, share.astype(np.float16).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["lang", "shares"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, shares binary")


def learn(docs: DataFrame, most: int = LEARN_DOCUMENTS) -> Model:
    """A model from the ``text`` and ``lang`` of at most ``most`` documents of each language.

    Rows without a language, or with less than three bytes of text, teach nothing; without any row left, every text is ``und``.
    """
    known = docs.filter("lang is not null and text is not null").select("doc_id", "lang")
    # One pass draws the documents of all languages; each task keeps only its first ones.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
    rows = features(docs.filter("lang is not null").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi")).collect()
    if not rows:
        return Model([UNKNOWN], [UNKNOWN], [], np.zeros((BUCKETS, 1), dtype=np.float32), np.zeros(1))
    languages = sorted({r["lang"] for r in rows})
    x = np.frombuffer(b"".join(bytes(r["shares"]) for r in rows), dtype=np.float16).reshape(-1, BUCKETS).astype(np.float32)
    scale = np.float32(1 / np.sqrt((x * x).sum(1).mean()))
    x = x * scale
    label = np.array([languages.index(r["lang"]) for r in rows])
    families = sorted({family(x) for x in languages})
    of = np.array([families.index(family(languages[k])) for k in label])
    found = [separate(x, np.where(of == f, 1, -1).astype(np.float32)) for f in range(len(families))]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family(languages[a]) == family(languages[b])]
    for a, b in pairs:
        both = (label == a) | (label == b)
        found.append(separate(x[both], np.where(label[both] == a, 1, -1).astype(np.float32)))
    w = np.stack(found, axis=1)
    return Model(languages, families, pairs, np.ascontiguousarray(w[:-1] * scale), w[-1].astype(np.float64))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document; null and letterless texts are ``und`` with 0; rows that repeat are each reported."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"]):
                names, score = model.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(names), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
