"""The corpus operators applied to a folder of tables, one function a report.

Each function takes the session and a folder with ``documents.parquet`` (and the other tables it
names) and returns a small table of ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import (
    bpe, exact_dedup, language, license_scan, mixing, ngram_join, packing, quality, suffix_dedup, token_counts, vector_join, whitening,
)
from tablewash.llm.rows import documents, store
from tablewash.sources.tables import load_table, run_folder


def _held_out() -> Column:
    """One document in five, by its id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the quality labels of four documents in five."""
    described = store(quality.with_statistics(documents(spark, folder).select("doc_id", "text")), "quality")
    labels = load_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit_quality(described.where(~_held_out()).join(labels, "doc_id"))
    return quality.score_quality(described, model).select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    path = bpe.tokenizer_path("word_bpe_49k.json")
    encoded = bpe.encode_texts(documents(spark, folder).select("doc_id", "text"), path)
    return bpe.decode_tokens(encoded, path).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 1024 tokens."""
    counts = token_counts.count_tokens(documents(spark, folder), bpe.tokenizer_path("byte_bpe_50k.json"), run_folder(spark, "token_cache"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word runs."""
    groups = ngram_join.similar_groups(documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts, and which document of each stays."""
    return exact_dedup.identical_texts(documents(spark, folder)).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents, with their coverage and place."""
    return license_scan.scan_licenses(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), bpe.tokenizer_path("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


def learned_languages(docs: DataFrame) -> language.LanguageModel:
    """A language model of the labelled documents, without one in five by id."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return language.fit_languages(docs.where(~_held_out()), path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labels of four documents in five."""
    docs = documents(spark, folder)
    found = language.identify_language(docs.select("doc_id", "text"), learned_languages(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that the corpus repeats."""
    left = suffix_dedup.drop_repeats(documents(spark, folder).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    groups = vector_join.similar_vectors(load_table(spark, folder, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of each embedding, and its exact squared distance from the mean."""
    vectors = load_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    exact = "decimal(38,0)"
    distances = F.zip_with("units", F.array(*map(F.lit, model.sums)), lambda x, total: x * F.lit(model.count) - total)
    deviation = F.aggregate(distances, F.lit(0).cast(exact), lambda found, d: (found + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))).cast(exact))
    found = whitening.whiten(vectors, model).select("vec_id", deviation.cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("place") + 1)
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mix = mixing.mix_sources(documents(spark, folder))
    taken = mix.pieces.groupBy("source_number", "offset").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    place = F.when(F.col("size") > 0, F.col("offset")).alias("offset")  # a document without words shares its place with the next
    found = mix.documents.select("id", "size", "source_size", "target", "source_number", place).join(taken, ["source_number", "offset"], "left")
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
