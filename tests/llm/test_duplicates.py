import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from hygrocast.llm import imatch, repeats, setsketch
from hygrocast.llm.components import components


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(docs, texts, none):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    made = {r.doc_id: r for r in setsketch.near_duplicates(docs).collect()}
    assert [made[i].component_id for i in range(len(sets))] == group
    assert [made[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [made[i].kept for i in range(len(sets))] == [g == i for i, g in enumerate(group)]
    assert setsketch.near_duplicates(none).count() == 0


def test_blocks_of_a_large_bucket_lose_no_link(docs):
    small = setsketch.near_duplicates(docs, setsketch.SetSketch(block=1))
    assert sorted(small.collect()) == sorted(setsketch.near_duplicates(docs).collect())


def test_unrelated_texts_share_no_band():
    """Among random sets of one size hardly any band agrees by chance, and those of like sets do."""
    rng = np.random.default_rng(1)
    config = setsketch.SetSketch()
    n, size = 20_000, 40
    grams = rng.integers(0, 2**63, n * size, dtype=np.uint64)
    registers = setsketch.sketch(grams, np.arange(0, n * size, size), config).reshape(n, config.bands, config.rows)
    chance = sum(n - len(np.unique(registers[:, k], axis=0)) for k in range(config.bands))
    assert chance <= 2
    like = np.concatenate([grams[:size], grams[3:size + 3]])
    a, b = setsketch.sketch(like, np.array([0, size]), config).reshape(2, config.bands, config.rows)
    assert (a == b).all(1).any()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    made = {r.node: r.component for r in components(links).collect()}
    assert made == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("width", [50, 10])
def test_repeats_equal_brute_force(docs, texts, width):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        w = words(text)
        keep = [True] * len(w)
        for p in range(len(w) - width + 1):
            if first.setdefault(tuple(w[p:p + width]), i) < i:
                keep[p:p + width] = [False] * width
        left = [x for x, k in zip(w, keep, strict=True) if k]
        expected[i] = (len(w), len(w) - len(left), hashlib.sha256(" ".join(left).encode()).hexdigest(), left)
    made = repeats.remove_repeats(docs, width, keep_text=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in made} == {i: e[:3] for i, e in expected.items()}
    assert all(words(r.kept_text) == expected[r.doc_id][3] for r in made if r.n_removed)


def test_no_documents_no_repeats(none):
    assert repeats.remove_repeats(none).count() == 0


def test_fingerprints(docs, texts, none):
    made = {r.doc_id: r for r in imatch.compare_edited(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        assert made[i].n_chars == len(text)
        assert made[i].edited_sha256 == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()
    assert made[0].fingerprint == made[1].fingerprint != made[9].fingerprint
    long = [made[i] for i in range(15, 34)]
    assert sum(r.near_edited for r in long) / len(long) > 0.25 > sum(r.near_next for r in long) / len(long)
    assert imatch.compare_edited(none).count() == 0


def test_fingerprints_tell_every_term_of_a_long_text(spark):
    words = [f"w{k}" for k in range(2000)]
    one_changed = [*words[:1999], "w2000"]
    rows = [(0, " ".join(words)), (1, " ".join(one_changed)), (2, " ".join(words[:1000])), (3, " ".join(words[1000:])), (4, "w2000 w0"), (5, "")]
    settings = imatch.Settings(most=1.0)
    made = {r.doc_id: r for r in imatch.compare_edited(spark.createDataFrame(rows, "doc_id bigint, text string"), settings).collect()}
    assert made[0].fingerprint != made[1].fingerprint
    assert 0.99 < made[1].near_next < 1
    # Half the words: compared with the lexicon cut as coarsely as for the shorter text.
    assert 0.2 < made[2].near_next < 0.8
    assert made[5].fingerprint == "" and made[5].near_next == 0


@pytest.mark.parametrize("least", [2, 3])
@pytest.mark.parametrize("others", [[], ["three"], ["three", "three f", "one", "two f"]])
def test_words_cut_by_an_edit_count_as_in_any_text(spark, least, others):
    # Document 9, edited with the beginning of document 8, becomes document 1: "three" and "f" are in neither text.
    texts = {9: "one two thqqqqq", 8: "ree fgh and so on", 1: "one two three f"} | {20 + k: t for k, t in enumerate(others)}
    settings = imatch.Settings(least=least, most=1.0)
    made = {r.doc_id: r for r in imatch.compare_edited(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), settings).collect()}
    assert made[9].edited_sha256 == hashlib.sha256(texts[1].encode()).hexdigest()
    assert made[9].edited_fingerprint == made[1].fingerprint != ""


def test_fingerprints_shuffle_texts_once(spark):
    texts = [(9, "one two thqqqqq"), (8, "ree fgh and so on"), (1, "one two three f"), (0, "three")]
    made = imatch.compare_edited(spark.createDataFrame(texts, "doc_id bigint, text string"), imatch.Settings(most=1.0))
    made.collect()
    plan = made._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"\+- Exchange hashpartitioning\(stretch#\d+, \d+\)", plan)) == plan.count("ReusedExchange") == 1


def test_an_outlying_id_leaves_stretches_even(spark):
    rows = spark.range(2000).selectExpr("if(id = 1999, 1000000000000000, id) AS doc_id", "cast(id AS string) AS text")
    none = spark.createDataFrame([], "doc_id bigint, rare array<bigint>")
    made = imatch.with_next(rows, none, lambda texts: texts).select("doc_id", "stretch", "next_text").collect()
    assert {r.doc_id: r.next_text for r in made} == {k: str((k - 1) % 2000) for k in range(1999)} | {10**15: "1998"}
    assert max(Counter(r.stretch for r in made).values()) < 400



def test_texts_shorter_than_any_passage(spark):
    rows = spark.createDataFrame([(1, "two words"), (2, None), (3, "two words")], "doc_id long, text string").coalesce(1)
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in repeats.remove_repeats(rows).collect()) == [(1, 2, 0), (2, 0, 0), (3, 2, 0)]
