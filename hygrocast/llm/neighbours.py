"""Nearest neighbours by cosine over learned partitions.

On a bounded sample, a graph links each vector to its nearest ones, and the
graph is cut into partitions of about equal size that keep neighbours
together.  A small network learns to tell a vector's partitions.  It puts
every vector into its most probable partition, sends each query to several,
and the vectors found there are ranked by their exact cosine.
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


@dataclass(frozen=True)
class Settings:
    """``sample`` vectors teach ``partitions`` cells; ``block`` vectors make a task.

    A query searches as many cells as hold ``recall`` of the nearest
    neighbours within the sample: few where vectors form groups, and more
    than half where they have no structure.
    """

    partitions: int = 32
    recall: float = 0.95
    sample: int = 8192
    neighbours: int = 10
    hidden: int = 128
    block: int = 8192


def nearest(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of each row, by dot product."""
    k, out = min(k, len(x) - 1), []
    for begin in range(0, len(x), 1024):
        likeness = x[begin:begin + 1024] @ x.T
        likeness[np.arange(len(likeness)), np.arange(begin, begin + len(likeness))] = -np.inf
        out.append(np.argpartition(-likeness, k - 1, axis=1)[:, :k] if k else np.zeros((len(likeness), 0), dtype=int))
    return np.concatenate(out)


def balanced(wish: np.ndarray, room: int) -> np.ndarray:
    """Give each row the column it wishes most for, while no column takes more than ``room`` rows."""
    cell, taken = np.full(len(wish), -1), np.zeros(wish.shape[1], dtype=int)
    ranked = np.argsort(-wish, axis=1, kind="stable")
    top = np.sort(wish, axis=1)
    for row in np.argsort(-(top[:, -1] - (top[:, -2] if wish.shape[1] > 1 else 0)), kind="stable"):
        cell[row] = next(c for c in ranked[row] if taken[c] < room)
        taken[cell[row]] += 1
    return cell


def cut_graph(x: np.ndarray, near: np.ndarray, parts: int, seed: int = 1) -> np.ndarray:
    """Cells of about equal size that keep neighbours together."""
    rng, room = np.random.default_rng(seed), int(np.ceil(1.1 * len(x) / parts))
    centres = x[rng.choice(len(x), parts, replace=False)]
    for _ in range(8):
        cell = balanced(x @ centres.T, room)
        centres = np.stack([x[cell == c].sum(0) if (cell == c).any() else centres[c] for c in range(parts)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    for _ in range(5):
        votes = np.zeros((len(x), parts), dtype=np.float32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), cell[near].ravel()), 1)
        cell = balanced(votes + 0.5 * (x @ centres.T), room)
    return cell


class Router:
    """One hidden layer from a unit vector to the probabilities of its partitions; ``probes`` is how many to search."""

    probes = 1

    def __init__(self, size: int, parts: int, hidden: int, seed: int = 2):
        rng = np.random.default_rng(seed)
        self.layers = [rng.normal(0, 1.5 / np.sqrt(size), (size, hidden)).astype(np.float32) * np.sqrt(size) ** 0.5, np.zeros(hidden, dtype=np.float32),
                       rng.normal(0, 1 / np.sqrt(hidden), (hidden, parts)).astype(np.float32), np.zeros(parts, dtype=np.float32)]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        out = np.maximum(x @ a + b, 0) @ c + d
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def train(self, x: np.ndarray, target: np.ndarray, epochs: int = 10, rate: float = 3e-3, seed: int = 3) -> None:
        """Adam on the cross-entropy with the share of each vector's neighbours in every partition."""
        rng = np.random.default_rng(seed)
        mean, square, t = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in (order[i:i + 256] for i in range(0, len(x), 256)):
                hidden = np.maximum(x[at] @ self.layers[0] + self.layers[1], 0)
                wrong = (self.probabilities(x[at]) - target[at]) / len(at)
                back = (wrong @ self.layers[2].T) * (hidden > 0)
                t += 1
                for k, g in enumerate((x[at].T @ back, back.sum(0), hidden.T @ wrong, wrong.sum(0))):
                    mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                    self.layers[k] = (self.layers[k] - rate * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that have a direction: not null, zero, or with null or non-finite components."""
    x = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return x.filter("vec_id is not null and embedding is not null").filter(fine & F.exists("embedding", lambda v: v != 0))


def learn(vectors: DataFrame, settings: Settings) -> Router | None:
    """A router from a bounded sample of ``vectors``; None if there are too few to part."""
    chosen = sampled(vectors.select(F.col("vec_id").alias("doc_id")), settings.sample).select(F.col("doc_id").alias("vec_id"))
    rows = vectors.join(F.broadcast(chosen), "vec_id", "left_semi").select("embedding").toPandas()
    if len(rows) < 4 * settings.partitions:
        return None
    x = unit(rows["embedding"])
    near = nearest(x, settings.neighbours)
    cell = cut_graph(x, near, settings.partitions)
    target = np.zeros((len(x), settings.partitions), dtype=np.float32)
    np.add.at(target, (np.arange(len(x)), cell), 1)
    np.add.at(target, (np.repeat(np.arange(len(x)), near.shape[1]), cell[near].ravel()), 1)
    router = Router(x.shape[1], settings.partitions, settings.hidden)
    router.train(x, target / target.sum(1, keepdims=True))
    chance = router.probabilities(x)
    # How many cells are more probable for a vector than the one that holds its neighbour.
    holds = np.take_along_axis(chance, chance.argmax(1)[near], axis=1)
    ahead = np.stack([(chance > own[:, None]).sum(1) for own in holds.T])
    router.probes = int(np.quantile(ahead, settings.recall)) + 1
    return router


def route(vectors: DataFrame, router: Router | None, cells: int) -> DataFrame:
    """``vec_id``, ``embedding`` and the ``cells`` most probable partitions."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(rows):
                best = np.argsort(-router.probabilities(unit(rows["embedding"])), axis=1, kind="stable")[:, :cells] if router else np.zeros((len(rows), 1))
                yield rows.assign(cells=list(best.astype(np.int32)))

    return vectors.mapInPandas(run, "vec_id bigint, embedding array<double>, cells array<int>")


def best_of(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, ties to the smaller id, by exact cosine in double precision."""
    vectors = vectors.sort_values("vec_id")
    x = np.stack(vectors["embedding"].to_numpy())
    ids = vectors["vec_id"].to_numpy()
    # Of equal vectors only the first few ids can be among a query's nearest, its own id aside.
    equal = pd.Series([v.tobytes() for v in x])
    few = (equal.groupby(equal).cumcount() <= k).to_numpy()
    x, ids = x[few], ids[few]
    norms = np.sqrt((x * x).sum(1))
    out = []
    for query, own in zip(queries["embedding"], queries["vec_id"], strict=True):
        query = np.asarray(query, dtype=np.float64)
        rough = x @ query / norms
        rough[ids == own] = -np.inf
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        at = np.flatnonzero((rough >= least - 1e-9 * np.sqrt(query @ query)) & (ids != own))
        # Summed in one order for all, so that equal vectors tie exactly.
        score = (x[at] * query).sum(1) / (norms[at] * np.sqrt((query * query).sum()))
        for i in np.lexsort((ids[at], -score))[:k]:
            out.append((own, ids[at[i]], score[i]))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, but for the query's own id.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the exact cosine.  Vectors without a
    direction take no part.  Large partitions are searched in blocks.
    """
    vectors = usable(vectors)
    router = learn(vectors, settings)
    placed = store(route(vectors, router, 1).select("vec_id", "embedding", F.col("cells")[0].alias("cell")), vectors.sparkSession, "placed_vectors")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / settings.block).cast("int").alias("blocks"))
    base = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asked = (route(usable(queries), router, router.probes if router else 1).select("vec_id", "embedding", F.explode("cells").alias("cell"))
             .join(F.broadcast(blocks), "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def look(query_rows: pd.DataFrame, vector_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(query_rows) or not len(vector_rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of(query_rows, vector_rows, k)

    keys, columns = ["cell", "block"], ["cell", "block", "vec_id", "embedding"]
    found = asked.select(*columns).groupBy(*keys).cogroup(base.select(*columns).groupBy(*keys)).applyInPandas(
        look, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
