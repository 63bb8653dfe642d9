"""Turn raw documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns
a frame; all but the last return the columns of ``documents``. ``run`` writes
every step's result to shared storage and starts the next one from there, so
a lost executor never repeats a finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm import decontamination, line_dedup, ngram_join, packing, queries, toxicity
from linesight.llm.storage import small_ids, stored
from linesight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    weights = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity("text", weights) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds.

    A document that has no text left goes, as all it said stands in others. One
    that was empty before stays.
    """
    # stored, so that no task holds one Python worker for the bitmaps and another for the texts
    bitmaps = stored(line_dedup.repeated_line_bitmaps(docs), "line-bitmaps")
    kept = line_dedup.drop_repeated_lines(docs, bitmaps)
    emptied = (F.col("n_dropped") > 0) & (F.coalesce(F.btrim("row.text", F.lit(" \t\n\x0b\f\r")), F.lit("")) == "")
    return kept.where(~emptied).select("row.*").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, and all that have none."""
    groups = ngram_join.similar_documents(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.contaminated_documents(docs, read_table(spark, folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(small_ids(ids), "doc_id", "left_anti").select(docs.columns)
