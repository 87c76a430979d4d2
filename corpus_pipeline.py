"""A document table made ready for training: language, copies, near copies, repeats, packing.

Each stage works on the documents that the one before it kept.  ``run`` writes every stage's result
to a run folder in the cluster's checkpoint directory and passes on what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import bpe, exact_dedup, jobs, language, ngram_join, packing, suffix_dedup
from tablewash.llm.rows import KEY, documents, store, with_row

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 2000


def _short_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at a time to Python workers, in this session from now on.

    An executor holds several copies of each batch outside its heap, and a batch of long texts is
    large.  The setting stays, as a stage's result is computed only when it is written.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of ``keys``; rows equal in id and text count once."""
    rows = with_row(docs, "doc_id", "text").drop("bytes").join(keys.hint("shuffle_hash"), KEY)
    return rows.dropDuplicates(KEY).select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters go."""
    _short_batches(spark)
    found = language.identify_language(docs, jobs.learned_languages(docs))
    return found.where("lang_pred <> 'und' AND score >= 0.5").select(*docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with identical texts."""
    return _only(docs, exact_dedup.identical_texts(docs).where("kept").select(*KEY))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar five-word runs; texts without words stay."""
    _short_batches(spark)
    groups = ngram_join.similar_groups(docs)
    kept = groups.where("size > 0").groupBy("group").agg(F.min(F.struct("id", *KEY)).alias("first")).select("first.key_hi", "first.key_lo")
    return _only(docs, kept.union(groups.where("size = 0").select(*KEY)))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of more than 50 words that the corpus repeats; those left empty go."""
    _short_batches(spark)
    left = suffix_dedup.drop_repeated_passages(docs, words=51)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    left = left.withColumn("text", text).where("size(removed) = 0 OR length(trim(text)) > 0")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    _short_batches(spark)
    return packing.pack_documents(docs, bpe.tokenizer_path("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus_pipeline/" + name.replace(" ", "_"))
    return docs
