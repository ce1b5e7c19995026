"""Long passages that repeat across documents, found on a word-level De Bruijn graph.

Edges of the graph are runs of ``width`` consecutive words.  A document is a
path over edges, and a passage that two documents share is a path that both
take.  Edges that only one document has need no shuffle:

1. Documents with equal word sequences become one, whatever their number.
2. Of each edge only the shorter word run with the smallest hash is counted.
   An edge repeats only if that run does, and neighbouring edges mostly have
   it in common, so few runs stand for all edges.
3. Edges that may repeat are joined with the first document that has them,
   on 128-bit hashes.
4. Neighbouring edges whose sources are neighbours too form a path without
   branches and are compacted into one span with its source's coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm.textbatch import Texts, Words, find_words, mix, runs, window_hashes, word_hashes

#: Words of an edge unless told otherwise.
WIDTH = 50


def least_runs(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each edge, the smallest hash among its runs of a third of its words, and its first word."""
    short = max(1, width // 3)
    grams, at = window_hashes(hashes, words, short)
    low = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    low[at] = grams
    span, reach = width - short + 1, 1
    while reach < span:  # low[p] covers the runs that begin at p to p + reach - 1
        step = min(reach, span - reach)
        covered = max(0, len(low) - step)
        low[:covered] = np.minimum(low[:covered], low[step:])
        reach += step
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(hashes))
    edges = np.flatnonzero(left >= width)
    return low[edges], edges


def _digest(texts: Texts, words: Words, row: int, keep: np.ndarray | None = None) -> str:
    """SHA-256 of a text's words joined by single spaces, of those in ``keep`` where given."""
    text = texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes()
    a, b = words.first[row], words.first[row + 1]
    if keep is None:
        return hashlib.sha256(b" ".join(text.split())).hexdigest()
    begins, ends = (x[a:b][keep] - texts.offsets[row] for x in (words.starts, words.ends))
    return hashlib.sha256(b" ".join([text[i:j] for i, j in zip(begins.tolist(), ends.tolist(), strict=True)])).hexdigest()


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its number of words, digest, 128-bit hash of its word sequence, and the runs that stand for its edges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"]):
                words = find_words(texts)
                hashes = word_hashes(texts, words)
                counts = words.counts()
                some = counts > 0
                whole = [counts.astype(np.uint64) for _ in range(2)]
                place = (np.arange(len(hashes)) - np.repeat(words.first[:-1], counts)).astype(np.uint64)
                for salt, sums in enumerate(whole):
                    if some.any():
                        sums[some] += np.add.reduceat(mix(hashes ^ mix(place, 30 + salt), salt), words.first[:-1][some])
                low, edges = least_runs(hashes, words, width)
                owner = words.text_of()[edges]
                fresh = np.ones(len(low), dtype=bool)
                fresh[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
                first = np.searchsorted(owner[fresh], np.arange(len(texts) + 1))
                marks = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(low[fresh].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(counts, pa.int64()),
                     pa.array([_digest(texts, words, row) for row in range(len(texts))]),
                     *(pa.array(w.view(np.int64)) for w in whole), marks],
                    names=["doc_id", "n_words", "digest", "whole_a", "whole_b", "marks"])

    return docs.mapInArrow(run, "doc_id bigint, n_words bigint, digest string, whole_a bigint, whole_b bigint, marks array<bigint>")


def edges(marked: DataFrame, width: int) -> DataFrame:
    """Edges of each document that may repeat: 128-bit hash, document and first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs(batch["text"]):
                words = find_words(texts)
                a, b = (word_hashes(texts, words, salt=salt) for salt in (0, 1))
                low, at = least_runs(a, words, width)
                marks = batch["marks"].slice(texts.first_row, len(texts))
                # A mark of another document of this run may slip in; the join on the whole edge sorts it out.
                may = np.isin(low, marks.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                (one, _), (two, _) = window_hashes(a, words, width), window_hashes(b, words, width)
                row, at = words.text_of()[at[may]], at[may]
                ids = batch["doc_id"].slice(texts.first_row, len(texts)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[may].view(np.int64)), pa.array(two[may].view(np.int64)), pa.array(ids[row], pa.int64()),
                     pa.array(at - words.first[row], pa.int32())], names=["a", "b", "doc_id", "start"])

    return marked.select("doc_id", "text", "marks").mapInArrow(run, "a bigint, b bigint, doc_id bigint, start int")


def repeated_spans(found: DataFrame, width: int) -> DataFrame:
    """Compact edges that an earlier document has into spans of words with their source.

    Columns: ``doc_id``, ``start``, ``words``, ``source_id``, ``source_start``.
    """
    sources = found.groupBy("a", "b").agg(F.min(F.struct("doc_id", "start")).alias("source"))
    later = found.join(sources, ["a", "b"]).filter("doc_id > source.doc_id").select(
        "doc_id", "start", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))
    path = Window.partitionBy("doc_id").orderBy("start")
    before = F.lag(F.struct("source_id", (F.col("source_start") + 1).alias("s"), (F.col("start") + 1).alias("p"))).over(path)
    joined = before == F.struct("source_id", F.col("source_start").alias("s"), F.col("start").alias("p"))
    numbered = later.withColumn("fresh", (~F.coalesce(joined, F.lit(False))).cast("int")).withColumn(
        "path", F.sum("fresh").over(path))
    return numbered.groupBy("doc_id", "path", "source_id").agg(
        F.min("start").alias("start"), (F.count("*") + width - 1).cast("int").alias("words"),
        F.min("source_start").alias("source_start")).drop("path")


def cut(marked: DataFrame, spans: DataFrame, keep_text: bool) -> DataFrame:
    """Remove the words of spans: ``doc_id``, ``n_removed``, ``digest`` of what is left, and the text where asked for.

    The text keeps its own white space before each word that stays.
    """
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["spans"].to_pylist()
            for texts in runs(batch["text"]):
                words, out = find_words(texts), []
                for row in range(len(texts)):
                    keep = np.ones(words.first[row + 1] - words.first[row], dtype=bool)
                    for span in listed[texts.first_row + row]:
                        keep[span["start"]:span["start"] + span["words"]] = False
                    text = None
                    if keep_text:
                        base, ends = int(texts.offsets[row]), words.ends[words.first[row]:words.first[row + 1]]
                        begins = np.concatenate([[base], ends[:-1]])
                        data = texts.data
                        text = b"".join([data[i:j].tobytes() for i, j in zip(begins[keep], ends[keep], strict=True)]).decode().lstrip()
                    out.append((int((~keep).sum()), _digest(texts, words, row, keep), text))
                removed, digests, kept = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(removed, pa.int64()), pa.array(digests),
                     pa.array(kept, pa.string())], names=["doc_id", "n_removed", "new_digest", "kept_text"])

    return marked.select("doc_id", "text").join(own, "doc_id").mapInArrow(
        run, "doc_id bigint, n_removed bigint, new_digest string, kept_text string")


def remove_repeats(docs: DataFrame, width: int = WIDTH, keep_text: bool = False) -> DataFrame:
    """Remove every word that lies in ``width`` consecutive words which a document with a smaller id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the
    words left, joined by one space, and ``kept_text`` where asked for (null
    where nothing was removed).  Words count as written.  Null and blank
    texts have no words.  Repeats within one document stay, and so do rows
    that repeat an id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = store(profiles(docs, width), spark, "word_profiles")
    firsts = known.filter(F.col("n_words") >= width).groupBy("whole_a", "whole_b").agg(F.min("doc_id").alias("first_id"))
    known = known.join(firsts, ["whole_a", "whole_b"], "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
    runs_of = known.filter(~F.col("copy")).select("doc_id", F.explode("marks").alias("mark"))
    shared = runs_of.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    marks = runs_of.join(shared.select("mark"), "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    marked = store(docs.join(marks, "doc_id"), spark, "texts_with_repeats")
    spans = store(repeated_spans(edges(marked, width), width), spark, "repeated_spans")
    less = cut(marked, spans, keep_text).dropDuplicates(["doc_id"])
    empty = hashlib.sha256(b"").hexdigest()
    return known.join(less, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.lit(empty)).otherwise(F.coalesce("new_digest", "digest")).alias("kept_sha256"),
        *([F.when(F.col("copy"), F.lit("")).otherwise(F.col("kept_text")).alias("kept_text")] if keep_text else []))
