"""Hard negatives: vectors of another label that are nearly as like an anchor as its positives.

Vectors become whole numbers, and their inner product is the score.  Every
vector is kept with its angle to the nearest of some reference directions.
An anchor's angle to the same direction bounds the angle between the two
from both sides, and with their lengths the score.  Where the scores looked
for lie in a known window, only vectors whose bounds overlap it are scored:

1. An anchor's positives are first looked for around its own direction.
2. The last of those found is the least score worth looking for elsewhere.
3. Positives then set the windows in which negatives are looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm.rows import sampled

# Added to every angle bound, far above the rounding of angles in double precision.
_SLACK = 1e-6
# Scores held at a time.
_CELLS = 1 << 21


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives, and between which percentages of the positive's score.

    ``scale`` makes components whole.  At most ``block`` vectors and
    ``block`` anchors meet in one group.
    """

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    scale: int = 256
    block: int = 16384


@dataclass(frozen=True)
class Space:
    """What all vectors of a table have in common: ``width`` components of type ``kind``, and reference directions."""

    width: int
    kind: str
    exact: type
    directions: np.ndarray

    def vectors(self, column: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(column), dtype=self.kind).reshape(len(column), self.width)

    def angles(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of vectors, and their angles to all directions; a zero vector has angle 0."""
        x = x.astype(np.float64)
        norm = np.sqrt((x * x).sum(1))
        cosine = np.divide(x @ self.directions.T, norm[:, None], out=np.ones((len(x), len(self.directions))), where=norm[:, None] > 0)
        return norm, np.arccos(np.clip(cosine, -1, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of rows that lack none of them nor any finite component."""
    x = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                       F.col("embedding").cast("array<double>").alias("embedding"))
    return x.dropna().filter(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))


def survey(vectors: DataFrame, scale: int) -> Space | None:
    """Measure the vectors and choose directions among them, each far from those before.

    Their number grows with the square root of the table, and they are
    chosen from 16 times as many vectors.  They only decide what is skipped.
    """
    size = F.array_max(F.transform("embedding", F.abs))
    n, width, top = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(size)).first()
    if not n:
        return None
    width, top = max(width, 1), int(np.ceil((top or 0.0) * scale)) + 1
    kind = next(k for k, bits in (("<i2", 15), ("<i4", 31), ("<i8", 63)) if top < 2**bits or bits == 63)
    # Sums of products below these limits are exact in floating point.
    exact = next(t for t, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 0)) if width * top**2 < 2**bits or not bits)
    count = int(np.ceil(np.sqrt(n) / 4))
    chosen = sampled(vectors.select(F.col("vec_id").alias("doc_id")), 16 * count).select(F.col("doc_id").alias("vec_id"))
    rows = vectors.join(F.broadcast(chosen), "vec_id", "left_semi").orderBy("vec_id").select("embedding").limit(16 * count).toPandas()["embedding"]
    x = np.stack([np.pad(v, (0, width - len(v))) for v in rows])
    norm = np.linalg.norm(x, axis=1)
    x = x[norm > 0] / norm[norm > 0, None]
    if not len(x):
        x = np.eye(1, width)
    picked, nearest = [0], x @ x[0]
    while len(picked) < min(count, len(x)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[picked[-1]])
    return Space(width, kind, exact, x[picked])


def placed(vectors: DataFrame, space: Space, scale: int) -> DataFrame:
    """Whole-number vectors with their nearest direction, the angle to it, and their length."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(rows):
                whole = np.stack([np.pad(np.floor(scale * v), (0, space.width - len(v))) for v in rows["embedding"]]).astype(space.kind)
                norm, angles = space.angles(whole)
                cell = angles.argmin(1)
                yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "whole": [v.tobytes() for v in whole],
                                    "cell": cell, "angle": angles[np.arange(len(cell)), cell], "norm": norm})

    return vectors.mapInPandas(run, "vec_id bigint, label bigint, whole binary, cell int, angle double, norm double")


def bounds(norm: np.ndarray, angle: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles to a direction between which a vector may score from ``low`` to ``high`` with an anchor.

    ``norm`` and ``angle`` are the anchor's, ``least`` and ``most`` the
    vectors' lengths.  The angle between the two is at least the difference
    of their angles to the direction and at most the sum.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        # Only a positive score limits the angle, whatever the lengths.
        apart = np.where(low > 0, np.arccos(np.clip(low / (norm * most), -1, 1)), np.pi)
        close = np.where((high >= 0) & (norm * least > 0), np.arccos(np.clip(high / (norm * least), -1, 1)), 0)
    apart, close = np.nan_to_num(apart, nan=np.pi), np.nan_to_num(close, nan=0.0)
    return np.maximum(angle - apart, close - angle) - _SLACK, angle + apart + _SLACK


def best(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest allowed scores; columns are in the order of ``ids``."""
    # One number for score and id, so that equal scores go to the smaller id.
    key = np.where(allowed, score * len(ids) + np.arange(len(ids))[::-1], np.iinfo(np.int64).min)
    k = min(k, len(ids))
    at = np.argpartition(key, len(ids) - k, axis=1)[:, len(ids) - k:]
    row, place = np.nonzero(np.take_along_axis(allowed, at, axis=1))
    return row, at[row, place]


_ASKED = "vec_id bigint, label bigint, whole binary, tag int, low bigint, high bigint, part int, cell int"


def scan(rows: DataFrame, asked: DataFrame, space: Space, k: int, same: bool, own_cell: bool, block: int) -> DataFrame:
    """For each of ``asked``, its ``k`` best other vectors of the same label, or of other labels, within its window.

    ``asked`` has anchors (``vec_id``, ``label``, ``whole``, ``cell``) with
    a ``tag`` and the scores ``low`` to ``high`` that are wanted.  With
    ``own_cell`` only the anchor's own direction is searched.  Returns
    ``anchor``, ``tag``, ``vec_id`` and ``score``.
    """
    # One row for each direction.
    cells = rows.groupBy("cell").agg(F.count("*").alias("n"), F.min("angle").alias("first"), F.max("angle").alias("last"),
                                     F.min("norm").alias("least"), F.max("norm").alias("most")).toPandas()
    parts = max(1, -(-asked.count() // block))
    blocks = F.broadcast(rows.sparkSession.createDataFrame(cells.assign(blocks=-(-cells["n"] // block))[["cell", "blocks"]], "cell int, blocks int"))

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in frames:
            if not len(some):
                continue
            norm, angles = space.angles(space.vectors(some["whole"]))
            low, high = bounds(norm[:, None], angles[:, cells["cell"]], some["low"].to_numpy()[:, None], some["high"].to_numpy()[:, None],
                               cells["least"].to_numpy(), cells["most"].to_numpy())
            row, cell = np.nonzero((low <= cells["last"].to_numpy()) & (high >= cells["first"].to_numpy()))
            yield some.iloc[row].assign(cell=cells["cell"].to_numpy()[cell])

    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id", "tag"), F.lit(parts)).cast("int")).select(
        "vec_id", "label", "whole", "tag", "low", "high", "part", "cell")
    if not own_cell:
        asked = asked.mapInPandas(reach, _ASKED)
    asked = asked.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = rows.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def look(anchors: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(some):
            some = some.sort_values("angle")
            x, angle, labels, ids = space.vectors(some["whole"]).astype(space.exact), *(some[c].to_numpy() for c in ("angle", "label", "vec_id"))
            a = space.vectors(anchors["whole"])
            norm, angles = space.angles(a)
            own = angles[:, int(anchors["cell"].iloc[0])]
            low, high = (anchors[c].to_numpy() for c in ("low", "high"))
            begin, end = bounds(norm, own, low, high, some["norm"].min(), some["norm"].max())
            begin, end = np.searchsorted(angle, begin), np.searchsorted(angle, end, side="right")
            order = np.lexsort((end, begin))
            order = order[begin[order] < end[order]]
            step = max(1, _CELLS // len(some))
            for chunk in (order[i:i + step] for i in range(0, len(order), step)):
                span = np.arange(begin[chunk].min(), end[chunk].max())
                span = span[np.argsort(ids[span], kind="stable")]
                score = (a[chunk].astype(space.exact) @ x[span].T).astype(np.int64)
                alike = labels[span] == anchors["label"].to_numpy()[chunk, None]
                fine = (alike == same) & (ids[span] != anchors["vec_id"].to_numpy()[chunk, None])
                fine &= (score >= low[chunk, None]) & (score <= high[chunk, None])
                row, at = best(score, ids[span], fine, k)
                out.append(pd.DataFrame({"anchor": anchors["vec_id"].to_numpy()[chunk[row]], "tag": anchors["tag"].to_numpy()[chunk[row]],
                                         "vec_id": ids[span[at]], "score": score[row, at]}))
        return pd.concat(out) if out else pd.DataFrame({"anchor": [], "tag": [], "vec_id": [], "score": []})

    place = ["cell", "block", "part"]
    found = (asked.select(*place, "vec_id", "label", "whole", "tag", "low", "high").groupBy(*place)
             .cogroup(dealt.select(*place, "vec_id", "label", "whole", "angle", "norm").groupBy(*place))
             .applyInPandas(look, "anchor bigint, tag int, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Hard negatives among ``vectors`` for each anchor and each of its positives.

    Both tables have ``vec_id``, ``label`` and ``embedding``; every anchor's
    ``vec_id`` is among ``vectors``.  Rows where one is null, or with a null
    or non-finite component, take no part; a shorter vector counts as ending
    in zeros.  Positives are the anchor's best-scoring other vectors of its
    label.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to
    the smaller ``vec_id``, and repeated rows are vectors of their own.
    """
    spark, vectors = vectors.sparkSession, usable(vectors)
    space = survey(vectors, mining.scale)
    if space is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    rows = store(placed(vectors, space, mining.scale), spark, "placed_vectors")
    asked = store(placed(usable(anchors), space, mining.scale), spark, "anchors").select("vec_id", "label", "whole", "cell")
    limit = np.iinfo(np.int64).max // 2
    anywhere = asked.select("*", F.lit(0).alias("tag"), F.lit(-limit).alias("low"), F.lit(limit).alias("high"))
    near = scan(rows, anywhere, space, mining.positives, True, True, mining.block)
    least = near.groupBy("anchor").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") == mining.positives)
    wanted = anywhere.join(least.select(F.col("anchor").alias("vec_id"), "least"), "vec_id", "left").withColumn("low", F.coalesce("least", "low"))
    positives = store(scan(rows, store(wanted, spark, "anchors"), space, mining.positives, True, False, mining.block), spark, "positives")

    pairs = positives.select(F.col("anchor").alias("vec_id"), F.col("rank").alias("tag"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = F.ceil(F.col("positive_score") * mining.least / 100), F.floor(F.col("positive_score") * mining.most / 100)
    windows = asked.join(pairs, "vec_id").select("vec_id", "label", "whole", "cell", "tag", low.alias("low"), high.alias("high"))
    found = scan(rows, store(windows.filter("low <= high"), spark, "anchors"), space, mining.negatives, False, False, mining.block)
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        pairs.withColumnRenamed("vec_id", "anchor"), ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
