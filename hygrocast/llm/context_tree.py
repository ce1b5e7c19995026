"""Probability of texts by context-tree weighting over bytes.

Each byte is eight binary choices.  For every context of up to ``depth``
preceding bytes and every choice, the Krichevsky-Trofimov estimate predicts
the next bit from the counts seen there, and the weighted mixture over all
depths decides how far back it pays to look.

Counts of byte runs come from the whole corpus and grow with it; no context
is left out.  They are a stored table.  Contexts with the same last bytes form
a part of the tree that is weighted on its own, and only the few shortest
contexts are held in one place.  For scoring, every task holds the predictions
of the most frequent byte runs; the rarer ones of each document are joined with
theirs.

A context that never met a choice has nothing to say on it, and its weight
goes to the longest one that did.

Texts are taken as lower-case words (A-Z only) joined by one space, with a
line feed as their end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm.textbatch import Texts, find_words, runs

#: Preceding bytes that a context may hold.
DEPTH = 5

#: Contexts with as many last bytes in common are weighted together; shorter ones are held in one place.
SHARED = 3

#: Byte runs weighted together, about.
PART_RUNS = 100_000

#: Bytes of text whose runs are counted before they are sent on, about.
COUNT_BYTES = 1 << 22

#: Predictions held by every task, at most: 16 bytes each.
HELD_RUNS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE, _END = 0x20, 0x0A


def plain(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in their plain form, where each begins (and the last ends), and their numbers of words."""
    words = find_words(texts)
    counts = words.counts()
    sizes = words.ends - words.starts
    gap = np.full(len(sizes), _SPACE, dtype=np.uint8)
    gap[words.first[1:][counts > 0] - 1] = _END
    empty_before = np.cumsum(counts == 0) - (counts == 0)
    begins = np.cumsum(sizes + 1) - (sizes + 1) + np.repeat(empty_before, counts)
    out = np.full(int(sizes.sum()) + len(sizes) + int((counts == 0).sum()), _END, dtype=np.uint8)
    inside = np.repeat(begins - words.starts, sizes)
    at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(words.starts, sizes)
    out[at + inside] = _LOWER[texts.data[at]]
    out[begins + sizes] = gap
    length = np.add.reduceat(np.append(sizes + 1, 0), words.first[:-1]) if len(counts) else np.zeros(0, dtype=int)
    length = np.where(counts > 0, length, 1)
    return out, np.concatenate([[0], np.cumsum(length)]), counts


def preceding(data: np.ndarray, offsets: np.ndarray, back: int) -> np.ndarray:
    """The byte ``back`` places before each; before a text's start there are ends."""
    out = np.full(len(data), _END, dtype=np.uint8)
    out[back:] = data[:-back] if back < len(data) else data[:0]
    for k in range(back):
        at = offsets[:-1] + k
        out[at[at < offsets[1:]]] = _END
    return out


def run_codes(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``depth`` bytes before it as one number (lowest byte is the last), and where texts begin."""
    data, offsets, _ = plain(texts)
    code = data.astype(np.int64)
    for back in range(1, depth + 1):
        code |= preceding(data, offsets, back).astype(np.int64) << (8 * back)
    return code, offsets


def byte_runs(docs: DataFrame, depth: int) -> DataFrame:
    """How often each byte follows each ``depth`` bytes: ``code`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"], COUNT_BYTES):
                codes, n = np.unique(run_codes(texts, depth)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["code", "n"])

    return docs.select("text").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def choices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight choices that make up each code's last byte, and the bits chosen.

    A choice has the code's number with the bits chosen before, after a 1, as its last byte.
    """
    level, byte = np.arange(8), (codes & 255)[:, None]
    return (codes & ~255)[:, None] | (1 << level) | (byte >> (8 - level)), (byte >> (7 - level)) & 1


@dataclass
class Level:
    """Choices met after contexts of ``depth`` bytes, sorted: the chance of a 1, and the context's weight against longer ones."""

    depth: int
    keys: np.ndarray
    one: np.ndarray
    share: np.ndarray


@dataclass
class Sums:
    """Choices with their counts of 0 and 1, and how well longer contexts explain them (None: there are no longer ones)."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray | None = None


def weigh(sums: Sums, depths: range) -> tuple[list[Level], Sums]:
    """Levels of the contexts of ``depths``, longest first, and the sums for the next shorter ones."""
    levels = []
    for depth in depths:
        sums = _shorter(sums, depth)
        own = _log_kt(sums.zeros, sums.ones)
        both = own if sums.longer is None else np.logaddexp(own, sums.longer)
        levels.append(Level(depth, sums.keys, (sums.ones + 0.5) / (sums.zeros + sums.ones + 1), np.exp(own - both)))
        sums.longer = own if sums.longer is None else both - math.log(2)
    return levels, sums


def _shorter(sums: Sums, depth: int) -> Sums:
    """Sums over contexts that agree in their last ``depth`` bytes."""
    keys, at = np.unique(sums.keys & ((1 << (8 * (depth + 1))) - 1), return_inverse=True)
    return Sums(keys, *(None if v is None else np.bincount(at, v, len(keys)) for v in (sums.zeros, sums.ones, sums.longer)))


def _counted(codes: np.ndarray, n: np.ndarray) -> Sums:
    keys, bits = choices(codes)
    n = np.repeat(n.astype(float), 8)
    return Sums(keys.ravel(), n * (1 - bits.ravel()), n * bits.ravel())


def predict(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of each code's last byte after the others; ``levels`` from the shortest contexts to the longest."""
    keys, bits = choices(codes)
    known, lead, one = np.zeros(keys.shape), np.ones(keys.shape), np.full(keys.shape, 0.5)
    for level in levels:
        if len(level.keys):
            wanted = keys & ((1 << (8 * (level.depth + 1))) - 1)
            at = np.minimum(np.searchsorted(level.keys, wanted), len(level.keys) - 1)
            met = level.keys[at] == wanted
            one = np.where(met, level.one[at], one)
            share = np.where(met, level.share[at], 0)
            known += lead * share * one
            lead *= 1 - share
    chance = np.clip(known + lead * one, 1e-7, 1 - 1e-7)
    return np.log10(np.where(bits == 1, chance, 1 - chance)).sum(1)


@dataclass
class Model:
    """Counts of all byte runs (``code``, ``n``), the number of parts to weigh them in, and the levels of the shortest contexts."""

    depth: int
    counts: DataFrame
    parts: int
    short: list[Level]

    @property
    def shared(self) -> int:
        return min(SHARED, self.depth)

    def part(self) -> Column:
        """The part of the tree that a ``code`` belongs to."""
        return _part(self.shared, self.parts)

    def predictions(self, codes: DataFrame) -> DataFrame:
        """``code`` and ``log10`` of distinct codes, whether the corpus has them or not."""
        short, depths = self.short, range(self.depth, self.shared - 1, -1)

        def run(table: pa.Table) -> pa.Table:
            code, n, wanted = (table[c].to_numpy() for c in ("code", "n", "wanted"))
            levels, _ = weigh(_counted(code[n > 0], n[n > 0]), depths)
            code = code[wanted > 0]
            return pa.table({"code": code, "log10": predict(code, short + levels[::-1])})

        both = self.counts.select("code", "n", F.lit(0).alias("wanted")).unionByName(codes.select("code", F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("wanted")))
        return both.groupBy(self.part().alias("part")).applyInArrow(run, "code bigint, log10 double")


def _part(shared: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.expr(f"shiftright(code, 8) & {(1 << (8 * shared)) - 1}L")), F.lit(parts))


def learn(docs: DataFrame, depth: int = DEPTH) -> Model:
    """A model of the ``text`` of all ``docs``."""
    counted = store(byte_runs(docs, depth), docs.sparkSession, "byte_runs")
    shared, parts = min(SHARED, depth), -(-counted.count() // PART_RUNS) or 1

    def run(table: pa.Table) -> pa.Table:
        _, sums = weigh(_counted(table["code"].to_numpy(), table["n"].to_numpy()), range(depth, shared - 1, -1))
        sums = _shorter(sums, shared - 1)
        return pa.table({"key": sums.keys, "zeros": sums.zeros, "ones": sums.ones, "longer": sums.longer})

    sums = counted.groupBy(_part(shared, parts).alias("part")).applyInArrow(run, "key bigint, zeros double, ones double, longer double")
    rows = sums.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow()
    levels, _ = weigh(Sums(*(rows[c].to_numpy() for c in ("key", "zeros", "ones", "longer"))), range(shared - 1, -1, -1))
    return Model(depth, counted, parts, levels[::-1])


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The ``code`` of the most frequent byte runs: as many classes of like counts as have at most ``most`` in all."""
    kind = F.floor(F.log2("n") * 8)
    least, held = float("inf"), 0
    for row in sorted(counts.groupBy(kind.alias("kind")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["kind"]
    return counts.filter(kind >= least).select("code")


def places(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` is among sorted ``codes``, and whether it is there."""
    if not len(codes):
        return np.zeros(len(wanted), dtype=int), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return at, codes[at] == wanted


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``log10_probability`` and ``n_bytes`` (plain form) of every document; null counts as empty.

    Rows that repeat a ``doc_id`` are each scored.
    """
    spark, depth = docs.sparkSession, model.depth
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = model.predictions(most_frequent(model.counts, HELD_RUNS)).toArrow().sort_by("code")
    shared = spark.sparkContext.broadcast((held["code"].to_numpy(), held["log10"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, log10_of = shared.value
        for batch in batches:
            for texts in runs(batch["text"]):
                code, offsets = run_codes(texts, depth)
                distinct, which = np.unique(code, return_inverse=True)
                at, met = places(frequent, distinct)
                chance = np.where(met, log10_of[at] if len(log10_of) else 0, 0)[which]
                rare = np.flatnonzero(~met[which])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, offsets), pa.int32()), pa.array(code[rare]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(np.add.reduceat(chance, offsets[:-1])), pa.array(np.diff(offsets)), lists],
                    names=["doc_id", "log10", "n_bytes", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, log10 double, n_bytes bigint, rare array<bigint>")
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), spark, "scores_of_frequent_runs")
    rare = scored.select("row", F.explode("rare").alias("code"))
    known = store(model.predictions(rare.select("code").distinct()), spark, "run_predictions").withColumnRenamed("log10", "of_rare")
    rest = rare.join(known, "code").groupBy("row").agg(F.sum("of_rare").alias("of_rare"))
    return scored.join(rest, "row", "left").select(
        "doc_id", (F.col("log10") + F.coalesce("of_rare", F.lit(0.0))).alias("log10_probability"), "n_bytes")
