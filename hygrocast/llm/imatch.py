"""Document fingerprints by the I-Match method, in DataFrame functions only.

A text counts as the set of its terms within a band of document frequency:
words that many documents use say little, and words of a single document
may be typing errors.  The lexicon is cut into random subsets, and for each
the sorted distinct terms that a text has in it are hashed.  Texts that differ
somewhat still agree in the subsets that the difference leaves alone.

So that a changed passage leaves many subsets alone in long texts as in
short ones, the lexicon is cut finer for texts with more terms.  A subset's
hash is the sum of its terms' hashes, so fine subsets add up to coarse ones
and texts of any length compare.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.jobs.common import store


# Hashes of terms are added up modulo this.
SUMS = 1 << 32


@dataclass(frozen=True)
class Settings:
    """Terms are used by at least ``least`` documents and at most the share ``most`` of them.

    The lexicon has ``subsets`` subsets for texts of up to ``terms`` terms, and twice as many each time that number doubles.
    """

    least: int = 2
    most: float = 0.05
    terms: int = 16
    subsets: int = 24


def term_set(text: F.Column) -> F.Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.filter(F.split(F.lower(text), r"[\s.,;:|!?()\"]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def rarer_terms(terms: F.Column, frequent: list[int]) -> F.Column:
    """The terms without frequent ones if there are others."""
    rarer = F.filter(terms, lambda t: ~t.isin(frequent)) if frequent else terms
    return _given(rarer, lambda r: F.when(F.size(r) > 0, r).otherwise(terms))


def lexicon(docs: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame, list[int]]:
    """Terms that at least ``least`` documents use, each document's terms that fewer use, and the frequent ones.

    No corpus size raises the number of frequent terms: if texts have t distinct terms on average, at most t / ``most`` can be frequent.
    The terms outside the lexicon are few beside all those of the texts, so looking them up by document moves little data.
    """
    spark = docs.sparkSession
    terms = docs.select("doc_id", F.explode(term_set(F.col("text"))).alias("term"))
    counted = store(terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"), F.min("doc_id").alias("doc_id")), spark, "term_counts")
    many = docs.count() * settings.most
    frequent = [r["term"] for r in counted.filter((F.col("count") > many) & (F.col("count") > settings.least)).select("term").collect()]
    outside = counted.filter(F.col("count") < settings.least)
    if settings.least > 2:
        outside = terms.join(outside.select("term"), "term")
    rare = store(outside.groupBy("doc_id").agg(F.collect_list("term").alias("rare")), spark, "rare_terms")
    return counted.filter(F.col("count") >= settings.least).select("term"), rare, frequent


def used_terms(terms: F.Column, outside: F.Column, frequent: list[int]) -> F.Column:
    """The terms that tell a text: those of the lexicon, or all it has if none are."""
    return _given(rarer_terms(terms, frequent), lambda t: _given(F.array_except(t, outside), lambda u: F.when(F.size(u) > 0, u).otherwise(t)))


def fingerprint(terms: F.Column, settings: Settings) -> F.Column:
    """A hash for each subset of the lexicon, ``-`` where ``terms`` has none of it; empty without terms."""
    def subsets(terms: F.Column) -> F.Column:
        times = F.floor((F.size(terms) - 1) / settings.terms)
        doublings = F.when(times > 0, F.length(F.bin(times))).otherwise(0)
        return (settings.subsets * F.pow(F.lit(2), doublings)).cast("int")

    def placed(terms: F.Column, subsets: F.Column) -> F.Column:
        return F.sort_array(F.transform(terms, lambda t: F.struct(
            F.pmod(F.xxhash64(t), subsets).cast("int").alias("subset"), F.pmod(F.xxhash64(t, F.lit(1)), F.lit(SUMS)).alias("hash"))))

    def starts(place: F.Column) -> F.Column:
        """Where each subset's terms begin."""
        return F.filter(F.sequence(F.lit(0), F.size(place) - 1),
                        lambda k: (k == 0) | (F.get(place, k)["subset"] != F.get(place, k - 1)["subset"]))

    def marks(place: F.Column, starts: F.Column, subsets: F.Column) -> F.Column:
        def mark(start: F.Column, k: F.Column) -> F.Column:
            end = F.coalesce(F.get(starts, k + 1), F.size(place))
            total = F.aggregate(F.sequence(start, end - 1), F.lit(0).cast("bigint"), lambda s, i: s + F.get(place, i)["hash"])
            before = F.when(start > 0, F.get(place, start - 1)["subset"]).otherwise(-1)
            return F.concat(F.repeat(F.lit("- "), F.get(place, start)["subset"] - before - 1), F.hex(F.pmod(total, F.lit(SUMS))))

        return F.concat(F.array_join(F.transform(starts, mark), " "), F.repeat(F.lit(" -"), subsets - 1 - F.element_at(place, -1)["subset"]))

    def told(terms: F.Column) -> F.Column:
        found = _given(subsets(terms), lambda n: _given(placed(terms, n), lambda p: _given(starts(p), lambda s: marks(p, s, n))))
        return F.when(F.size(terms) > 0, found).otherwise("")

    return _given(terms, told)


def _given(value: F.Column, result: Callable[[F.Column], F.Column]) -> F.Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.transform(F.array(value), result)[0]


def _coarser(marks: F.Column, subsets: F.Column) -> F.Column:
    """The marks of a text with the lexicon cut into ``subsets`` only."""
    def number(mark: F.Column) -> F.Column:
        return F.when(mark == "-", F.lit(0)).otherwise(F.conv(mark, 16, 10).cast("bigint"))

    def added(first: F.Column) -> F.Column:
        parts = F.sequence(first, F.size(marks) - 1, subsets)
        total = F.aggregate(parts, F.lit(0).cast("bigint"), lambda s, k: s + number(F.get(marks, k)))
        empty = F.forall(parts, lambda k: F.get(marks, k) == "-")
        return F.when(empty, "-").otherwise(F.hex(F.pmod(total, F.lit(SUMS))))

    return F.when(F.size(marks) == subsets, marks).otherwise(F.transform(F.sequence(F.lit(0), subsets - 1), added))


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Share of the subsets with terms in either text in which both fingerprints agree; 1 for equal ones."""
    def told(both: F.Column) -> F.Column:
        subsets = F.least(F.size(both["a"]), F.size(both["b"]))
        pairs = F.zip_with(_coarser(both["a"], subsets), _coarser(both["b"], subsets),
                           lambda x, y: F.when((x == "-") & (y == "-"), None).otherwise((x == y).cast("double")))
        return F.filter(pairs, lambda x: x.isNotNull())

    agreeing = _given(F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")), told)
    share = _given(agreeing, lambda t: F.aggregate(t, F.lit(0.0), lambda s, x: s + x) / F.greatest(F.size(t), F.lit(1)))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(share)


def with_next(docs: DataFrame, rare: DataFrame, described: Callable[[DataFrame], DataFrame], stretches: int = 4096) -> DataFrame:
    """Each document with its ``rare`` terms, and the document with the next smaller ``doc_id``, for the smallest the largest.

    ``described`` adds columns to ``doc_id``, ``text`` and ``rare``.  All but
    ``doc_id`` are also given for the next document, as ``next_`` columns.

    Documents are dealt out by stretches of ids that hold about as many each,
    so that neighbours meet without sorting all in one place.  The first of
    each stretch is copied to the end of the one above it; there are at most
    ``stretches`` such copies.  Rare terms travel as rows of their own, ahead
    of their document's text, so that texts are shuffled only once.
    """
    n = docs.count()
    parts = max(1, min(stretches, n // 256))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 8 * stretches)).first()[0] or []
    bounds = sorted(set(bounds))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    limits = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    # Binary search: how many bounds lie below the id.
    stretch = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))
    rows = docs.select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("rare"), F.lit(True).alias("is_text")).unionByName(
        rare.select("doc_id", F.lit(None).cast("string").alias("text"), "rare", F.lit(False).alias("is_text")))
    heads = docs.groupBy(stretch.alias("stretch")).agg(F.max("doc_id").alias("doc_id")).collect()
    heads = sorted((r["stretch"], r["doc_id"]) for r in heads if r["doc_id"] is not None)
    above = [s for s, _ in heads[1:]] + [s for s, _ in heads[:1]]
    targets = docs.sparkSession.createDataFrame([(d, s) for (_, d), s in zip(heads, above, strict=True)], "doc_id bigint, stretch int")
    copies = rows.join(F.broadcast(targets), "doc_id").withColumn("copy", F.lit(True))
    order = Window.partitionBy("stretch").orderBy("copy", F.desc("doc_id"), "is_text")
    latest = F.last(F.when(~F.col("is_text"), F.struct("doc_id", "rare")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    told = rows.withColumns({"stretch": stretch, "copy": F.lit(False)}).unionByName(copies).withColumn("latest", latest).filter("is_text")
    own = F.when(F.col("latest.doc_id") == F.col("doc_id"), F.col("latest.rare")).otherwise(F.array().cast("array<bigint>"))
    both = described(told.select("stretch", "copy", "is_text", "doc_id", "text", own.alias("rare")))
    following = {f"next_{c}": F.lead(c).over(order) for c in both.columns if c not in ("stretch", "copy", "is_text", "doc_id")}
    return both.withColumns(following).filter(~F.col("copy")).drop("copy", "is_text")


def compare_edited(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Fingerprint every document, and again with its last third replaced by the next document's beginning.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to that of the
    edited text (``near_edited``) and of the next document (``near_next``).
    Null texts count as empty.  ``doc_id`` should tell rows apart; of rows
    that repeat one, each is reported.

    Texts without any term of the lexicon are told by the terms they have.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known, rare, frequent = lexicon(docs, settings)
    none = F.array().cast("array<bigint>")

    def described(texts: DataFrame) -> DataFrame:
        return texts.withColumn("terms", term_set(F.col("text"))).withColumn(
            "fingerprint", fingerprint(used_terms(F.col("terms"), F.col("rare"), frequent), settings))

    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - third), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    paired = with_next(docs, rare, described).withColumn("edited", edited).select(
        "stretch", "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint",
        term_set(F.col("edited")).alias("changed"), F.concat("rare", F.coalesce("next_rare", none)).alias("outside"),
        F.concat("terms", F.coalesce("next_terms", none)).alias("terms"))
    # Words cut by the edit may be in neither text, so they are looked up.  Both uses of ``paired`` read the same columns: its texts are shuffled once.
    new = F.array_except("changed", F.concat("terms", "outside"))
    # ``at`` is never null, so that no filter on nulls makes the two uses differ.  Equal ids are told as a range: as a second key they
    # would have the texts shuffled again.
    found = paired.select("stretch", "doc_id", F.explode(new).alias("term")).join(known, "term").groupBy("stretch", "doc_id").agg(
        F.collect_set("term").alias("found")).select(F.coalesce("stretch", F.lit(-1)).alias("at"), F.col("doc_id").alias("id"), "found")
    same = (F.col("stretch") == F.col("at")) & F.col("doc_id").between(F.col("id"), F.col("id"))
    unknown = F.array_except(new, F.coalesce("found", none))
    told = paired.join(found, same, "left").withColumn(
        "edited_fingerprint", fingerprint(used_terms(F.col("changed"), F.concat("outside", unknown), frequent), settings))
    return told.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"))
