"""Corpus-preparation queries over the tables of a folder.

Each function takes (spark, folder) and returns one row per document, piece,
page, conversation or vector, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm import (
    decontamination,
    embedding_join,
    line_dedup,
    main_text,
    masked_lm,
    ngram_join,
    packing,
    toxicity,
    url_filter,
)
from linesight.llm.page_examples import labelled_pages
from linesight.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    docs = read_table(spark, folder, "documents")
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.repeated_line_bitmaps(docs))
    text = F.encode(F.coalesce("row.text", F.lit("")), "UTF-8")
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """Classifier weights from the training part of the labels.

    The toxic share among the labelled rows serves as the class prior.
    """
    seen = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = seen.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.train(docs.where(~held_out()), seen.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    weights = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


# Hosts and path beginnings, with what becomes of their pages.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and their similarity."""
    return decontamination.contaminated_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_join.near_vectors(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of all documents."""
    return masked_lm.score_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, under a model trained on made-up labelled pages."""
    model = main_text.train(labelled_pages())
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text.main_text("html", model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
