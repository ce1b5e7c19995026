"""The operations of this package over stored tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.jobs.common import store
from hygrocast.llm import bpe, context_tree, digests, imatch, language, neighbours, packing, repeats, secrets, setsketch, toxicity, unigram
from hygrocast.session import new_location
from hygrocast.sources.tables import table_path

#: File name of the word-end BPE vocabulary in the tokenizer folder.
VOCABULARY = "word_bpe_49k.json"

#: Tokens of a packed training sequence.
SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def vocabulary(folder: str | None = None) -> str:
    """Path of the vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    return bpe.encoded(
        documents(spark, data_dir), vocabulary(tokenizer_dir),
        fields="n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        derive=lambda model, ids: (len(ids), sha256(model.decimal(ids)), sha256(model.decode(ids))))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token runs, packed into training sequences."""
    return pack_documents(spark, documents(spark, data_dir), tokenizer_dir)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    cut = store(packing.pieces(docs, vocabulary(tokenizer_dir), SEQUENCE_TOKENS), spark, "token_pieces")
    return packing.pack_pieces(cut, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return setsketch.near_duplicates(documents(spark, data_dir))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 50-word passages that an earlier document has."""
    return repeats.remove_repeats(documents(spark, data_dir))


def bucket(parts: int) -> F.Column:
    """Which of ``parts`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


#: Score from which a document counts as toxic.
TOXIC = 0.7


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Model:
    """Learned from the labelled documents of two folds in three."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(bucket(3) != 1)
    return toxicity.learn(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model of those outside the held-out fold."""
    docs = documents(spark, data_dir)
    scored = toxicity.score(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", (bucket(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of what the fixed patterns find, and all spans."""
    docs = documents(spark, data_dir)
    found = secrets.find(docs, secrets.learn(docs))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model of those outside the held-out fold."""
    docs = documents(spark, data_dir)
    model = language.learn(docs.filter(bucket(4) != 2))
    return language.identify(docs, model).select("doc_id", (bucket(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    rows = vectors(spark, data_dir)
    return neighbours.search(rows, rows.filter("vec_id % 50 = 0"), 5)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by context-tree weighting, and by word frequencies as a yardstick."""
    docs = documents(spark, data_dir)
    learned = bucket(10) != 0
    model = context_tree.learn(docs.filter(learned))
    scored = context_tree.score(docs, model).select("doc_id", F.col("log10_probability").alias("score"))
    return unigram.score(docs, learned).join(scored, "doc_id").select(
        "doc_id", (bucket(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return imatch.compare_edited(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Which document stands for each text, by a digest index that takes the table in two loads.

    The earlier half of the ids comes first, so the smallest id of equal
    texts stands for them.  With the ``index_path`` of an older index, its
    documents come before all.
    """
    rows = store(digests.digests(documents(spark, data_dir)), spark, "text_digests")
    index = digests.open_index(spark, index_path or new_location(spark, "digest_index"))
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    for load in (rows.filter(early), rows.filter(~early)):
        digests.add(index, load)
    return digests.members(rows, index)
