"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables; all but the last return the columns of ``documents``.
``run`` stores the result of every stage, so a later failure repeats only
its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm import jobs, repeats, secrets, setsketch, toxicity


def _with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """Replace the text, and its length where the table has one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity grammar scores as toxic."""
    score = toxicity.scorer(jobs.toxicity_model(spark, sf_dir, docs))
    return docs.filter(score("text") < jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = setsketch.near_duplicates(docs).filter("kept or doc_id is null").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has."""
    cut = repeats.remove_repeats(docs, keep_text=True).filter("n_removed > 0").select(
        "doc_id", F.struct("kept_text").alias("cut")).dropDuplicates(["doc_id"])
    # Whole rows travel as one column, so that no name of theirs can clash.
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given"))
    joined = rows.join(cut, "doc_id", "left")
    text = F.when(F.col("cut").isNotNull(), F.col("cut.kept_text")).otherwise(F.col("given.text"))
    whole = joined.select(F.col("given").withField("text", text).alias("given")).select("given.*")
    return _with_text(whole, F.col("text"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return _with_text(docs, secrets.redactor(secrets.learn(docs))("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), spark, f"pipeline_{name}")
    return docs
