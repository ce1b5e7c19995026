"""Exact duplicates by a lasting index of text digests.

The index is a table, bucketed and sorted by digest, that holds the document
standing for each text.  New documents meet it in a sort-merge anti-join,
which leaves the buckets where they lie; only texts that it lacks are
appended.  Texts count as equal when they differ in white space alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.jobs.common import store

# Runs of white space other than a single space.
UNEVEN_SPACE = r"[ \t-\r]{2,}|[\t-\r]"

#: DuckDB statement of ``members`` over the table ``documents`` taken in order of ``doc_id``.
EXACT_DUPLICATES_SQL = r"""
with digests as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g')) as text_sha256 from documents)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = min(doc_id) over same as kept, text_sha256
from digests window same as (partition by text_sha256)
"""


@dataclass(frozen=True)
class DigestIndex:
    """A stored index: its table in the session's catalog, and in how many buckets it lies."""

    table: str
    buckets: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> DigestIndex:
    """The index in the folder ``path``, empty if it is new.

    ``buckets`` (by default as many as shuffles have partitions) belongs to
    the index: its files lie in a folder named for that number.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = f"{path.rstrip('/')}/buckets-{buckets}"
    table = "digest_index_" + "".join(c if c.isalnum() else "_" for c in place).lower()[-100:]
    quoted = place.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    return DigestIndex(table, buckets)


def text_digest(text: Column) -> Column:
    """SHA-256 in hexadecimal of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), UNEVEN_SPACE, " "), 256)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_sha256`` of every row."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))


def unknown(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """``text_sha256`` and ``keep_id`` of the texts of ``rows`` that the index lacks."""
    # Stored, as the join would otherwise be planned below the grouping, where all copies of a text meet in one task.
    first = store(rows.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id")), rows.sparkSession, "new_texts")
    return first.repartition(index.buckets, "text_sha256").join(index.read(rows.sparkSession).select("text_sha256").hint("merge"), "text_sha256", "left_anti")


def add(index: DigestIndex, rows: DataFrame) -> None:
    """Append the texts of ``rows`` (see ``digests``) that the index lacks.

    The smallest ``doc_id`` of those with one text stands for it, but never
    replaces one that is there already.  Adding the same rows again, as
    after a failure, changes nothing.  One writer at a time.
    """
    unknown(rows, index).write.insertInto(index.table)


def members(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """For each of ``rows``, which all are in the index, the document that stands for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (how many of ``rows``
    have the text), ``kept`` (whether it is that document) and
    ``text_sha256``.  Rows that repeat a ``doc_id`` are each reported and
    counted; a row without one is kept only if no row of its text has one.
    """
    spark = rows.sparkSession
    # A text may have any number of copies: they are counted and answered in parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    counts = dealt.groupBy("text_sha256", "part").agg(F.count("*").alias("n"))
    groups = counts.groupBy("text_sha256").agg(F.sum("n").alias("group_size"), F.collect_list("part").alias("parts"))
    answers = groups.join(index.read(spark), "text_sha256").select(
        "text_sha256", "keep_id", "group_size", F.explode("parts").alias("part"))
    return dealt.join(answers, ["text_sha256", "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
