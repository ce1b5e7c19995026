"""Stages of the corpus pipeline on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp


@pytest.fixture(scope="module")
def given(docs):
    """Documents with columns named like those that the stages use, and one more with a made-up password."""
    rows = docs.select("doc_id", "text", F.lit("de").alias("lang"), F.length("text").cast("long").alias("n_chars"), F.lit("x").alias("kept_text"), F.lit(1).alias("cut_id"))
    return rows.unionByName(rows.limit(1).selectExpr("900L doc_id", "'The password = Tr0ub4dor99 is old' text", "lang", "0L n_chars", "kept_text", "cut_id"))


@pytest.mark.parametrize("name, stage", cp.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, given, small_dir, name, stage):
    made = stage(spark, given, small_dir)
    assert made.columns == given.columns and made.count() > 0
    assert stage(spark, given.limit(0), small_dir).count() == 0


def test_what_the_stages_decide(spark, given, texts):
    before = {r.doc_id: r for r in given.collect()}
    unique = {r.doc_id for r in cp.drop_near_duplicates(spark, given, "").collect()}
    assert set(before) - unique == {1, 2, 7}
    cut = {r.doc_id: r for r in cp.cut_repeats(spark, given, "").collect()}
    assert cut.keys() == before.keys()
    # The later document loses the passage that it shares; the earlier one keeps it.
    assert cut[9].text == texts[9] and cut[10].text.split() == texts[10].split()[70:]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.kept_text == "x" and r.cut_id == 1 for r in cut.values())
    hidden = {r.doc_id: r.text for r in cp.hide_secrets(spark, given, "").collect()}
    assert "Tr0ub4dor99" not in hidden[900] and hidden[900].endswith("is old") and hidden[3] is None and hidden[0] == texts[0]
