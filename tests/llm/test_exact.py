"""Exact duplicates, manifest proofs and hard negatives against plain versions."""

import hashlib
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hygrocast.llm import digests, jobs, merkle, negatives


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def copies(spark, texts):
    """Texts with copies that differ in white space alone, and more copies of one text than of all others."""
    spaced = [re.sub(" ", "\t \n", t) if t else t for t in texts]
    rows = [(i, t) for i, t in enumerate([*texts, *spaced, *["the same again"] * 60])]
    return spark.createDataFrame([(500 - i, t, "a", 7) for i, t in rows], "doc_id long, text string, keep_id string, part int").repartition(5)


def expected_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(sha(re.sub("[\x20\x09-\x0d]+", " ", text or "")), []).append(doc_id)
    return {i: (min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids}


def test_duplicates_by_index(spark, scratch, copies):
    rows = digests.digests(copies)
    index = digests.open_index(spark, f"{scratch}/index", buckets=4)
    # Loaded in two parts, one of them twice.
    for load in ("doc_id < 450", "doc_id >= 450", "doc_id < 450"):
        digests.add(index, rows.filter(load))
    made = {r.doc_id: tuple(r)[1:] for r in digests.members(rows, index).collect()}
    expected = expected_groups((r.doc_id, r.text) for r in copies.collect())
    assert made == expected
    assert index.read(spark).count() == len({e[0] for e in expected.values()})


def test_an_older_document_stays(spark, scratch):
    index = digests.open_index(spark, f"{scratch}/it's", buckets=3)
    for doc_id in (9, 3):
        digests.add(index, digests.digests(spark.createDataFrame([(doc_id, "one text")], "doc_id long, text string")))
    later = digests.digests(spark.createDataFrame([(3, "one  text"), (None, "one\ntext")], "doc_id long, text string"))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in digests.members(later, index).collect()} == {(3, 9, 2, False), (None, 9, 2, False)}


def test_index_is_read_by_bucket(spark, scratch, copies):
    """New texts come to the index's buckets; the index itself is not shuffled."""
    index = digests.open_index(spark, f"{scratch}/index", buckets=8)
    plan = digests.unknown(digests.digests(copies), index)._jdf.queryExecution().executedPlan().toString()
    new, stored = plan[plan.index("SortMergeJoin"):].rsplit("+- Sort", 1)
    assert "Exchange hashpartitioning" in new and "Exchange" not in stored and "SelectedBucketsCount: 8 out of 8" in stored


def test_duplicates_match_sql(spark, odd_dir):
    made = jobs.exact_duplicates(spark, odd_dir)
    sql = digests.EXACT_DUPLICATES_SQL.replace("from documents", f"from read_parquet('{odd_dir}/documents.parquet')")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = duckdb.sql(sql).df()[columns].itertuples(index=False, name=None)
    assert sorted(map(tuple, made.select(columns).collect())) == sorted(rows)


def test_no_documents(spark, scratch, none):
    index = digests.open_index(spark, f"{scratch}/index", buckets=2)
    digests.add(index, digests.digests(none))
    assert digests.members(digests.digests(none), index).count() == 0
    assert merkle.prove(none.select("doc_id", F.lit("x").alias("lang"), F.lit("y").alias("leaf")), "lang", "doc_id").count() == 0


def tree(nodes):
    """Root of a list of hashes, and for each of them the siblings on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p // 8 * 8:p // 8 * 8 + 8]
            paths[i] += run[:p % 8] + run[p % 8 + 1:]
        at = [p // 8 for p in at]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return (nodes[0] if nodes else None), paths


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 200}, {None: 9, "a": 65, "é": 1, "z": 8}, {f"group {k}": 1 + k for k in range(20)}])
def test_proofs_equal_brute_force(spark, sizes):
    rows = [(i * 7 % 1009, group, None if i % 5 == 0 else "Ä b" * (i % 4)) for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, group string, text string").repartition(3)
    leaves = table.select("group", "doc_id", merkle.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))

    def told(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    subroots, expected = [], {}
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted(r for r in rows if r[1] == group)
        hashes = [sha(told(r[0]) + told(r[2])) for r in own]
        subroot, paths = tree(hashes)
        subroots.append(subroot)
        expected |= {r[0]: (h, subroot, len(subroots) - 1, p) for r, h, p in zip(own, hashes, paths, strict=True)}
    root, upper = tree(subroots)
    proven = merkle.prove(leaves, "group", "doc_id").withColumns(
        {"siblings": merkle.siblings_digest(F.col("path")), "folded": merkle.fold(F.col("leaf"), F.col("path")), "other": merkle.fold(F.lit("x"), F.col("path"))})
    made = {r.doc_id: r for r in proven.collect()}
    assert len(made) == len(rows)
    for doc_id, (leaf, subroot, group, path) in expected.items():
        r = made[doc_id]
        assert (r.leaf, r.subroot, r.root, r.siblings) == (leaf, subroot, root, sha("".join(path + upper[group])))
        assert r.folded == root != r.other


def plain_negatives(rows, anchors, settings):
    """All scores of all anchors, sorted."""
    usable = [(i, label, v) for i, v, label in rows if None not in (i, v, label) and all(c is not None and np.isfinite(c) for c in v)]
    width = max(len(v) for _, _, v in usable)
    whole = np.array([np.pad(np.floor(np.float64(settings.scale) * np.array(v, dtype=np.float32)), (0, width - len(v))) for *_, v in usable]).astype(np.int64)
    out = []
    for a, (anchor, label, _) in enumerate(usable):
        if anchor not in anchors:
            continue
        ranked = sorted((-int(s), i, other) for s, (i, other, _) in zip(whole @ whole[a], usable, strict=True) if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:settings.positives]:
            fitting = [r for r in ranked if r[2] != label and settings.least * -score <= 100 * -r[0] <= settings.most * -score]
            out += [(anchor, positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fitting[:settings.negatives])]
    return sorted(out)


@pytest.mark.parametrize("grouped, settings", [
    (False, negatives.Mining()), (True, negatives.Mining(block=40)), (True, negatives.Mining(positives=2, negatives=9, least=10, most=100, scale=10**6))])
def test_negatives_equal_brute_force(spark, grouped, settings):
    """Vectors with and without groups, many equal ones, and some that are null, zero, short or not finite."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * 3
    x = rng.normal(size=(500, 8)) * (0.3 if grouped else 1) + (centres[rng.integers(12, size=500)] if grouped else 0)
    x[100:180] = x[100]
    x[200:203] = 0
    rows = [(i, v.astype(np.float32).tolist(), int(label)) for i, (v, label) in enumerate(zip(x, rng.integers(4, size=500), strict=True))]
    rows[10:15] = [(10, None, 1), (11, [1.0, None], 1), (12, [float("nan")] * 8, 2), (13, rows[13][1], None), (14, [float("inf")] * 8, 0)]
    rows[20] = (20, [2.0, 1.0], 1)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({"angle": F.lit("x"), "cell": F.lit(1)})
    made = negatives.mine(vectors, vectors.filter("vec_id % 10 = 0"), settings)
    expected = plain_negatives(rows, set(range(0, 500, 10)), settings)
    assert expected
    assert sorted(map(tuple, made.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == expected


def test_grouped_vectors_are_mostly_skipped():
    """Bounds from one direction hold, and leave out most of what cannot score within the window."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 16))
    norm, direction = np.linalg.norm(x, axis=1), x[0] / np.linalg.norm(x[0])
    angle = np.arccos(np.clip(x @ direction / norm, -1, 1))
    near = x[0] + 0.1 * rng.normal(size=16)
    own = np.arccos(near @ direction / np.linalg.norm(near))
    score = x @ near
    for low, high in ((8.0, 12.0), (-5.0, 3.0), (0.0, 0.5)):
        begin, end = negatives.bounds(np.linalg.norm(near), own, np.array(low), np.array(high), norm, norm)
        within = (angle >= begin) & (angle <= end)
        assert within[(score >= low) & (score <= high)].all()
        assert low <= 0 or within.mean() < 0.5


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert negatives.mine(none, none).count() == 0
