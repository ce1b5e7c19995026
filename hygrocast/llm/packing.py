"""Packing token runs of many lengths into few sequences of a fixed capacity.

The number of pieces may be huge but there are at most ``capacity`` distinct
lengths, so everything is decided on the histogram of lengths:

1. Lengths are rounded up to classes, and a configuration is a mix of classes
   that fits one sequence.  The configuration linear program (cover all
   pieces with the fewest configurations) is solved by multiplicative
   weights: classes that are covered least gain weight, and a knapsack
   dynamic program finds the configuration of greatest weight.
2. The solution is rounded down to whole sequences.  Their slots take the
   exact lengths of their classes, longest first; the last slot takes the
   longest piece for which there is still room.
3. What is left, and the short pieces, go where they fit best.

Sequences with the same lengths at the same places are kept as one group
with a count, so the plan's size depends on the capacity alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.llm.bpe import encoded

#: Classes of lengths in the linear program, and its rounds of reweighting.
CLASSES = 128
ROUNDS = 3000

#: Shares into which the rows of one length are dealt to number them.
SHARES = 256


class Plan:
    """Groups of like sequences, and where each piece of a length goes."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.groups: list[list] = []  # [count, [lengths]]
        self.room: list[tuple[int, int]] = []  # (room left, group), sorted

    def add(self, count: int, lengths: list[int]) -> None:
        self.groups.append([count, lengths])
        insort(self.room, (self.capacity - sum(lengths), len(self.groups) - 1))

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces, each in a sequence with the least room that holds it."""
        while count:
            at = bisect_left(self.room, (length, -1))
            if at == len(self.room):
                each = self.capacity // length
                if count >= each:
                    self.add(count // each, [length] * each)
                if count % each:
                    self.add(1, [length] * (count % each))
                return
            _, g = self.room.pop(at)
            n, lengths = self.groups[g]
            used = min(n, count)
            if used < n:
                self.groups[g] = [n - used, lengths]
                insort(self.room, (self.capacity - sum(lengths), g))
                self.add(used, [*lengths, length])
            else:
                self.groups[g] = [n, [*lengths, length]]
                insort(self.room, (self.capacity - sum(lengths) - length, g))
            count -= used

    def sequences(self) -> int:
        return sum(n for n, _ in self.groups)

    def places(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: first rank, first sequence and offset of its runs of places, by rank.

        The piece of rank r in the run that begins at rank f goes to
        sequence ``first sequence + r - f`` at the run's offset.
        """
        runs, ranks, first = defaultdict(list), defaultdict(int), 0
        for count, lengths in self.groups:
            offset = 0
            for length in lengths:
                runs[length].append((ranks[length], first, offset))
                ranks[length] += count
                offset += length
            first += count
        return {k: tuple(np.array(x, dtype=np.int64) for x in zip(*v, strict=True)) for k, v in runs.items()}


def knapsack(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size, for the greatest total value within the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    reach = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        if k := reach[room]:
            total = values[:k] + best[room - sizes[:k]]
            top = int(total.argmax())
            best[room], choice[room] = total[top], top
    taken, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while choice[room] >= 0:
        taken[choice[room]] += 1
        room -= sizes[choice[room]]
    return taken


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple, float]:
    """A fractional solution of the configuration program: how many sequences to fill in each way."""
    covered, uses = np.zeros(len(sizes)), defaultdict(float)
    for _ in range(rounds):
        weight = np.exp(covered.min() - covered)
        # A slight value of mere length makes configurations fill their sequence.
        taken = knapsack(weight / demand + 1e-9 * sizes / demand.sum(), sizes, capacity)
        some = taken > 0
        step = (demand[some] / taken[some]).min()
        covered += step * taken / demand
        uses[tuple(taken.tolist())] += step
    return {k: v / np.median(covered) for k, v in uses.items()}


def pack(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Plan:
    """Plan sequences for ``histogram[length]`` pieces of each length (1 to ``capacity``)."""
    plan = Plan(capacity)
    left = {k: int(n) for k, n in histogram.items() if n}
    unit = max(1, capacity // CLASSES)
    by_class = defaultdict(list)
    for length in sorted(left):
        # Short pieces need no plan: they fill the gaps that the others leave.
        if length > 4 * unit:
            by_class[-(-length // unit)].append(length)
    if by_class:
        sizes = np.array(sorted(by_class))
        demand = np.array([sum(left[x] for x in by_class[s]) for s in sizes.tolist()], dtype=float)
        solved = configurations(sizes, demand, capacity // unit, rounds)
        for taken, uses in sorted(solved.items(), key=lambda x: -x[1]):
            slots = [s for s, k in zip(sizes.tolist(), taken, strict=True) for _ in range(k)][::-1]
            todo = int(uses)
            while todo:
                lengths, used = [], Counter()
                for s in slots[:-1]:
                    while by_class[s] and not left[by_class[s][-1]]:
                        by_class[s].pop()
                    fit = next((x for x in reversed(by_class[s]) if left[x] > used[x]), None)
                    if fit is None:
                        break
                    lengths.append(fit)
                    used[fit] += 1
                room = capacity - sum(lengths)
                fit = next((x for x in range(room, 0, -1) if left.get(x, 0) > used[x]), None)
                if len(lengths) < len(slots) - 1 or fit is None:
                    break
                lengths.append(fit)
                used[fit] += 1
                count = min(todo, *(left[x] // k for x, k in used.items()))
                for x, k in used.items():
                    left[x] -= k * count
                plan.add(count, lengths)
                todo -= count
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token runs of at most ``capacity`` ids: each document's ids and ``end_id``, cut only where longer.

    Columns: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit numbers.
    """
    def cut(_, ids: np.ndarray) -> tuple[list]:
        ids = np.append(ids, end_id).astype("<u4")
        return ([(k, a, len(ids[a:a + capacity]), zlib.crc32(ids[a:a + capacity].tobytes()))
                 for k, a in enumerate(range(0, len(ids), capacity))],)

    fields = "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
    return encoded(docs, vocabulary, fields=fields, derive=cut, by_word=True).select("doc_id", F.inline("pieces"))


def pack_pieces(rows: DataFrame, capacity: int, order: list[str], rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    ``rows`` should be a stored table, as it is read twice.  ``order`` names
    the columns that tell rows apart; which of two rows of equal length goes
    where follows from it.
    """
    # Rows of one length are numbered within shares, so a length that a third of all rows have is no single task.
    shared = rows.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(SHARES)))
    counts = shared.groupBy("length", "share").count()
    bases = counts.withColumn("base", F.sum("count").over(
        Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = pack(histogram, capacity, rounds).places()

    ranked = (shared.withColumn("nth", F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1)
              .join(bases.select("length", "share", "base"), ["length", "share"])
              .withColumn("nth", F.col("nth") + F.coalesce("base", F.lit(0))))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), dtype=np.int64)
        for size, at in length.groupby(length).indices.items():
            first, sequence, offset = places[size]
            ranks = nth.to_numpy()[at]
            run = np.searchsorted(first, ranks, side="right") - 1
            out[at, 0], out[at, 1] = sequence[run] + ranks - first[run], offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.select(*rows.columns, place("length", "nth").alias("at")).select(*rows.columns, "at.*")
