"""Probability of texts by smoothed word frequencies, the yardstick for better models.

A text's tokens are its words, A-Z taken as a-z, and one end.  A token that
the training texts have c times among N tokens, V of them distinct, has
probability (c + a) / (N + a (V + 1)).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm.rows import sampled
from hygrocast.llm.textbatch import find_words, runs, word_hashes

#: Documents in which frequent words are looked for, and how many words count as frequent.
FREQUENT_DOCUMENTS, FREQUENT_WORDS = 2000, 8192


def _distinct_words(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, hashes and counts of each text's distinct words, and all texts' numbers of words."""
    words = find_words(texts)
    hashes, rows = word_hashes(texts, words, lower=True).view(np.int64), words.text_of()
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(fresh)
    return rows[at], hashes[at], np.diff(np.append(at, len(hashes))), words.counts()


def word_counts(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts; of the sorted hashes ``only`` where given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"]):
                words, n = np.unique(word_hashes(texts, find_words(texts), lower=True).view(np.int64), return_counts=True)
                if only is not None:
                    own = np.isin(words, only)
                    words, n = words[own], n[own]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, trained: F.Column, smoothing: float = 0.1) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``.

    ``trained`` says which rows are training texts; null texts count as
    empty, and rows that repeat a ``doc_id`` as one document.  ``base_score`` is the log10 probability.  The few most frequent
    words are looked up within the tasks; each other word meets its documents
    in a shuffle, as their number grows with the corpus.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", trained.alias("trained"))
    some = sampled(rows.select("doc_id").distinct(), FREQUENT_DOCUMENTS)
    often = word_counts(rows.join(F.broadcast(some), "doc_id", "left_semi")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word").collect()
    frequent = np.sort(np.array([r["word"] for r in often], dtype=np.int64))
    known = {r["word"]: r["n"] for r in word_counts(rows.filter("trained"), frequent).collect()}
    counts = np.array([known.get(w, 0) for w in frequent.tolist()], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(counts + smoothing)
        for batch in batches:
            for texts in runs(batch["text"]):
                owner, words, times, n_words = _distinct_words(texts)
                at = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
                own = frequent[at] == words if len(frequent) else np.zeros(len(words), dtype=bool)
                total = np.bincount(owner[own], logs[at[own]] * times[own], minlength=len(texts))
                seen = np.bincount(owner[own], (counts[at[own]] > 0) * times[own], minlength=len(texts)).astype(np.int64)
                ids = batch["doc_id"].slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64)
                train = batch["trained"].slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False).astype(bool)
                rare, n = ~own, len(texts)
                # First a row for each document, then one for each of its rarer words.
                empty = pa.nulls(int(rare.sum()), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(ids, ids[owner[rare]])), pa.array(np.append(train, train[owner[rare]])),
                     pa.array(np.append(ids, words[rare])), pa.array(np.arange(n + len(empty)) < n),
                     pa.array(np.append(n_words + 1, times[rare]).astype(np.int64)),
                     pa.concat_arrays([pa.array(seen), pa.nulls(len(empty), pa.int64())]),
                     pa.concat_arrays([pa.array(total), empty])],
                    names=["doc_id", "trained", "word", "whole", "times", "n_known", "total"])

    found = rows.mapInArrow(run, "doc_id bigint, trained boolean, word bigint, whole boolean, times bigint, n_known bigint, total double")
    by_word = Window.partitionBy("word", "whole")
    seen = F.sum(F.when(F.col("trained"), F.col("times")).otherwise(0)).over(by_word)
    looked = found.select("*", seen.alias("seen"), (F.row_number().over(by_word.orderBy("doc_id")) == 1).alias("first"))
    rare = ~F.col("whole")
    whole = store(looked.groupBy("doc_id").agg(
        F.max("trained").alias("trained"), F.sum(F.when(F.col("whole"), F.col("times"))).alias("times"),
        F.sum(F.when(rare & (F.col("seen") > 0), F.col("times")).otherwise(F.coalesce("n_known", F.lit(0)))).alias("n_known"),
        F.sum(F.when(rare, F.col("times") * F.log10(F.col("seen") + smoothing)).otherwise(F.col("total"))).alias("total"),
        F.sum((rare & F.col("first") & (F.col("seen") > 0)).cast("bigint")).alias("distinct_words")), docs.sparkSession, "document_totals")
    # The end is a token of its own, with its share of the counts.
    tokens, texts, distinct_words = whole.agg(
        F.sum(F.when(F.col("trained"), F.col("times"))), F.count(F.when(F.col("trained"), 1)), F.sum("distinct_words")).first()
    tokens = tokens or 0
    distinct = (distinct_words or 0) + int((counts > 0).sum()) + (texts > 0)
    end, norm = math.log10(texts + smoothing), math.log10(tokens + smoothing * (distinct + 1))
    return whole.select(
        "doc_id", F.col("times").alias("n_tokens"),
        (F.col("n_known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("total") + end - F.col("times") * norm).alias("base_score"))
