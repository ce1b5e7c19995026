"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

Each register keeps the smallest of one exponential variate per shingle, on a
logarithmic scale and truncated: like sets agree in many registers, and the
registers of a union are the larger ones of each pair.

1. Documents with equal shingle sets become one, whatever their number.
2. Bands of registers put likely pairs into the same bucket.
3. Within a bucket, the likelihood of two documents' registers and set sizes
   tells which pairs may reach the wanted similarity, and those are
   confirmed on their full sets.  Only a tree of confirmed links leaves the
   task.  Buckets larger than a block are compared block by block.
4. Confirmed links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm.components import components
from hygrocast.llm.textbatch import mix, runs, shingle_sets


@dataclass(frozen=True)
class SetSketch:
    """Parameters: bands times rows are the registers; ``base`` is their scale, ``top`` their limit.

    The finer the scale, the fewer unrelated documents share a band by chance.
    ``mark_bits`` sets the size of a filter that every task holds (27: 16 MB).
    """

    width: int = 5
    similarity: float = 0.75
    bands: int = 24
    rows: int = 3
    base: float = 1.001
    top: int = 2**16 - 2
    block: int = 1024
    mark_bits: int = 27

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def sketch(grams: np.ndarray, first: np.ndarray, config: SetSketch) -> np.ndarray:
    """Registers of each non-empty set of 64-bit hashes; ``first`` has where each set begins."""
    out = np.empty((len(first), config.registers), dtype=np.uint16)
    salts = mix(np.arange(config.registers, dtype=np.uint64), 7) | np.uint64(1)
    for k, salt in enumerate(salts):
        least = np.minimum.reduceat(grams * salt, first).astype(np.float64)
        variate = -np.log1p(-(least + 1) / 2.0**64.001)
        # Variates lie between 2**-64 and 45; a smaller one gives a larger register, and none is below 0.
        out[:, k] = np.clip(np.floor((np.log(45) - np.log(variate)) / np.log(config.base)), 0, config.top)
    return out


def _chance(x: np.ndarray, base: float) -> np.ndarray:
    return -np.log1p(-x * (base - 1) / base) / np.log(base)


def may_reach(above: np.ndarray, below: np.ndarray, n: int, sizes: np.ndarray, config: SetSketch) -> np.ndarray:
    """Whether sets of ``n`` and ``sizes`` elements may be as similar as wanted.

    ``above`` and ``below`` count registers in which the first set is larger
    or smaller.  False where the best similarity below the wanted one is
    over ``exp(9)`` times as likely as any that reaches it.
    """
    u = n / (n + sizes)
    v = 1 - u
    most = np.minimum(u / v, v / u)
    equal = config.registers - above - below
    best = {False: np.full(len(sizes), -np.inf), True: np.full(len(sizes), -np.inf)}
    for share in (*np.linspace(0.3, 1, 6, endpoint=False) * config.similarity, config.similarity * 0.97, *np.linspace(config.similarity, 1, 4)):
        j = np.minimum(share, most)
        more = np.maximum(_chance(np.maximum(u - v * j, 0), config.base), 1e-12)
        less = np.maximum(_chance(np.maximum(v - u * j, 0), config.base), 1e-12)
        same = np.maximum(1 - more - less, 1e-12)
        found = above * np.log(more) + below * np.log(less) + equal * np.log(same)
        reach = bool(share >= config.similarity)
        best[reach] = np.maximum(best[reach], found)
    return (most >= config.similarity) & (best[True] >= best[False] - 9)


def sketches(docs: DataFrame, config: SetSketch) -> DataFrame:
    """Per document: ``doc_id``, size of its shingle set, a 128-bit hash of the set, and its registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"]):
                grams, first = shingle_sets(texts, config.width)
                sizes = np.diff(first)
                full = sizes > 0
                marks = [np.zeros(len(texts), dtype=np.uint64) for _ in range(2)]
                registers = [None] * len(texts)
                if full.any():
                    for salt, mark in enumerate(marks):
                        mark[full] = np.add.reduceat(mix(grams, 20 + salt), first[:-1][full])
                    for row, values in zip(np.flatnonzero(full), sketch(grams, first[:-1][full], config), strict=True):
                        registers[row] = values.tobytes()
                ids = batch["doc_id"].slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), *(pa.array(m.view(np.int64)) for m in marks), pa.array(registers, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary")


def _id_place(bits: int) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(2**bits))


def id_marks(ids: DataFrame, bits: int) -> np.ndarray:
    """One bit for each of ``2**bits`` hashes of a ``doc_id``, set where ``ids`` has it."""
    place = _id_place(bits)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    words = ids.select(F.shiftright(place, 6).alias("word"), one.alias("one")).groupBy("word").agg(F.bit_or("one").alias("set"))
    held = words.toArrow()
    marks = np.zeros(max(1, 2**bits // 64), dtype=np.int64)
    marks[held["word"].to_numpy()] = held["set"].to_numpy()
    return marks


def shingles(docs: DataFrame, members: DataFrame, config: SetSketch) -> DataFrame:
    """``doc_id`` and sorted shingle hashes as bytes, of all ``members`` and perhaps of a few others.

    Texts of others are left out where they are read, so that they need not
    be shuffled to be told apart.  The more members, the more others pass.
    """
    marks = docs.sparkSession.sparkContext.broadcast(id_marks(members, config.mark_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch.filter(pa.array((marks.value[place >> 6] >> (place & 63)) & 1 == 1))
            for texts in runs(batch["text"]):
                grams, first = shingle_sets(texts, config.width)
                sets = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("place", _id_place(config.mark_bits)).mapInArrow(run, "doc_id bigint, shingles binary")


def confirmed(ids: np.ndarray, side: np.ndarray, registers: np.ndarray, sets: list[np.ndarray], config: SetSketch) -> np.ndarray:
    """For each row, the smallest id that it reaches by links confirmed among these rows.

    ``side`` is 0 or 1 where only rows of different blocks are compared, and
    2 where all are.
    """
    # Registers agree at least as often as elements do; this few are out of the question.
    few = config.registers * config.similarity - 5 * (config.registers * config.similarity * (1 - config.similarity)) ** 0.5
    group = np.arange(len(ids))
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(int(flat.max()) + 1, dtype=bool)
    for i in range(len(ids) - 1):
        rest = np.flatnonzero((group[i + 1:] != group[i]) & ((side[i] == 2) | (side[i + 1:] != side[i]))) + i + 1
        if not len(rest):
            continue
        equal = (registers[i] == registers[rest]).sum(1)
        rest, equal = rest[equal >= few], equal[equal >= few]
        above = (registers[i] > registers[rest]).sum(1)
        below = config.registers - equal - above
        rest = rest[may_reach(above, below, sizes[i], sizes[rest], config)]
        if not len(rest):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        mark[own] = True
        if len(rest) * 8 > len(ids):
            shared = np.add.reduceat(mark[flat], starts, dtype=np.int64)[rest]
        else:
            shared = np.array([mark[flat[starts[j]:starts[j] + sizes[j]]].sum() for j in rest])
        mark[own] = False
        alike = rest[shared * 100 >= round(config.similarity * 100) * (sizes[i] + sizes[rest] - shared)]
        if len(alike):
            joined = np.unique(group[np.append(alike, i)])
            group[np.isin(group, joined)] = joined[0]
    least = ids.copy()
    np.minimum.at(least, group, ids)
    return least[group]


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows sorted by ``key`` in tables that split no group, with the row where each group begins."""
    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        more = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, more]) if waiting else more
        columns = [waiting[c].to_numpy() for c in key]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(starts):
            yield waiting.slice(0, starts[-1]), [0, *starts[:-1].tolist()]
            waiting = waiting.slice(starts[-1])
    if waiting:
        yield waiting, [0]


def links(sketched: DataFrame, docs: DataFrame, config: SetSketch) -> DataFrame:
    """Confirmed links between different shingle sets (``doc_id`` and ``other``), enough to join every group."""
    distinct = (sketched.filter("n_shingles > 0").groupBy("set_a", "set_b")
                .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")))
    distinct = store(distinct.select("doc_id", "registers"), docs.sparkSession, "distinct_sets")
    size = 2 * config.rows
    keys = F.array(*[F.xxhash64(F.lit(k), F.expr(f"substring(registers, {k * size + 1}, {size})")) for k in range(config.bands)])
    banded = distinct.select("doc_id", F.explode(keys).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.min("doc_id").alias("low")).filter("n > 1")
    # Buckets with the same members need only one look.
    buckets = buckets.groupBy("n", "x", "low").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / config.block).cast("int")
    members = store(
        banded.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
        .withColumn("own", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int")),
        docs.sparkSession, "bucket_members")
    sets = shingles(docs, members, config).dropDuplicates(["doc_id"])
    placed = (members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
              .select("doc_id", "bucket", F.least("own", "with").alias("left"), F.greatest("own", "with").alias("right"),
                      F.when(F.col("blocks") == 1, 2).when(F.col("own") == F.col("with"), 2)
                      .when(F.col("own") < F.col("with"), 0).otherwise(1).alias("side")))
    place = ["bucket", "left", "right"]
    full = placed.join(distinct.join(sets, "doc_id"), "doc_id").select(*place, "side", "doc_id", "registers", "shingles")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, place):
            ids, side = rows["doc_id"].to_numpy(), rows["side"].to_numpy()
            registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), dtype=np.uint16).reshape(len(ids), -1)
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows["shingles"]]
            least = np.empty_like(ids)
            for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                order = np.arange(a, b)
                if b - a > 2:
                    # The most typical rows come first: they join most others at once, which need no more looks among themselves.
                    typical = (registers[a:b] == np.median(registers[a:b], axis=0).astype(np.uint16)).sum(1)
                    order = order[np.lexsort((ids[a:b], -typical))]
                least[order] = confirmed(ids[order], side[order], registers[order], [sets[k] for k in order], config)
            linked = ids != least
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[linked])], names=["doc_id", "other"])

    dealt = full.repartition(*place).sortWithinPartitions(*place)
    return dealt.mapInArrow(look, "doc_id bigint, other bigint").distinct()


def near_duplicates(docs: DataFrame, config: SetSketch = SetSketch()) -> DataFrame:
    """Group documents whose word shingles are alike.

    Returns per row of ``docs`` its ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is that document).  Null and blank texts have an
    empty set and stay alone; A-Z count as a-z.  Rows that repeat a
    ``doc_id`` should not exist; if they do, each is reported.
    """
    sketched = store(sketches(docs, config), docs.sparkSession, "sketches")
    joined = components(links(sketched, docs, config))
    least = sketched.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    sets = least.join(joined, least["first"] == joined["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    out = sketched.join(sets, ["set_a", "set_b"], "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
