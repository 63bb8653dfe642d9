"""Streaming reports over arriving order lines and text lines.

Two kinds of job, kept apart on purpose:

- **per-batch** jobs forget everything between micro-batches. They aggregate
  inside ``foreachBatch`` by the data's own ``batch_no`` column and store
  partial sums for each epoch. Their readers (:func:`batch_word_counts`,
  :func:`batch_province_revenue` and so on) add these up and rank them, so
  results do not depend on how the engine cut the stream;
- **running** jobs accumulate from the first batch in Spark's state store
  (``complete`` mode, one checkpoint per query) and replace their table with
  the current totals, one row per key, so a restart or a replayed batch
  cannot double-count.

Every job takes a streaming DataFrame (files, a queue or a socket, see
:mod:`linesight.streaming.sources`), reuses the batch parsers and joins, and
starts one query with its own checkpoint. ``trigger`` defaults to
``availableNow`` (process what has arrived, then stop); pass
``{"processingTime": "5 seconds"}`` for a continuously running job.
Dimension tables (rules, tags) are snapshotted once at start, so they are
not re-read every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linesight.functions.ipv4 import ipv4_to_number
from linesight.functions.money import money_sum
from linesight.functions.text import explode_words
from linesight.operators.parsing import parse_orders
from linesight.operators.range_join import range_lookup
from linesight.operators.ranking import rank_within_group
from linesight.operators.tags import tag_lists
from linesight.session import materialize
from linesight.streaming.sinks import (
    BatchFunction,
    append_partials_jdbc,
    read_partials_jdbc,
    replace_epoch,
    snapshot_table,
)

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str,
           batch_fn: BatchFunction | None = None, path: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format(fmt).start(path)


def _per_batch(transform: Callable[[DataFrame], DataFrame], sink: BatchFunction) -> BatchFunction:
    def run(batch: DataFrame, epoch_id: int) -> None:
        sink(transform(batch), epoch_id)

    return run


def located(order_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid orders with province and city; the rule intervals are stored now, once."""
    orders = parse_orders(order_lines).withColumn("ip_num", ipv4_to_number("ip"))
    return range_lookup(orders, rules, key="ip_num", on_miss="label", store_intervals=True)


# ---------------------------------------------------------------- pass-through

def echo(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every message of each batch, unchanged, appended to a Parquet file sink."""
    return _start(messages, checkpoint, trigger, "append", path=out)


def consume_orders(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                   keep: tuple[str, ...] = ("msg_id", "batch_no")) -> StreamingQuery:
    """Decode queue messages to text lines (key dropped) into a file sink.

    The file sink's log and the query checkpoint make the output exactly
    once: a restart resumes after the last finished batch.
    """
    decoded = messages.select(*keep, F.col("value").cast("string").alias("value"))
    return _start(decoded, checkpoint, trigger, "append", path=out)


# ---------------------------------------------------------------- per-batch jobs

def word_counts_per_batch(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          batch_col: str | None = "batch_no") -> StreamingQuery:
    """Partial (batch, word, counts) of each micro-batch, for :func:`batch_word_counts`.

    With ``batch_col=None`` the micro-batch's epoch numbers the batch (for
    sources such as a socket that carry no batch column).
    """

    def count(batch: DataFrame, epoch_id: int) -> None:
        keyed = batch if batch_col else batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
        key = batch_col or "batch_id"
        counts = explode_words(keyed, "value", "word", keep=(key,)).groupBy(key, "word").agg(
            F.count(F.lit(1)).alias("counts")
        )
        replace_epoch(out, checkpoint)(counts, epoch_id)

    return _start(lines, checkpoint, trigger, "append", batch_fn=count)


def batch_word_counts(spark: SparkSession, out: str, batch_col: str = "batch_no") -> DataFrame:
    """(batch, word, counts) over all micro-batches that held a part of the batch."""
    return spark.read.parquet(out).groupBy(batch_col, "word").agg(F.sum("counts").alias("counts"))


def province_revenue_per_batch(order_lines: DataFrame, rules: DataFrame, url: str, table: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Partial (batch_no, province, total) of each micro-batch, appended to a database table."""
    orders = located(order_lines, rules)

    def totals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("batch_no", "province").agg(money_sum("amount").alias("total"))

    return _start(orders, checkpoint, trigger, "append", batch_fn=_per_batch(totals, append_partials_jdbc(url, table, checkpoint)))


def city_ranking_per_batch(order_lines: DataFrame, rules: DataFrame, url: str, table: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Partial city revenue of each micro-batch, for :func:`batch_city_ranking`."""
    orders = located(order_lines, rules)

    def totals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("batch_no", "province", "city").agg(money_sum("amount").alias("total"))

    return _start(orders, checkpoint, trigger, "append", batch_fn=_per_batch(totals, append_partials_jdbc(url, table, checkpoint)))


def category_revenue_per_batch(order_lines: DataFrame, url: str, table: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Partial category revenue of each micro-batch, for :func:`batch_category_ranking`."""
    orders = parse_orders(order_lines)

    def totals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("batch_no", "category").agg(money_sum("amount").alias("total"))

    return _start(orders, checkpoint, trigger, "append", batch_fn=_per_batch(totals, append_partials_jdbc(url, table, checkpoint)))


def batch_province_revenue(spark: SparkSession, url: str, table: str) -> DataFrame:
    """(batch_no, province, total) of every stored batch."""
    return read_partials_jdbc(spark, url, table, ["batch_no", "province"], "total")


def batch_city_ranking(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Each batch's city revenue ranked within its province (no cut)."""
    totals = read_partials_jdbc(spark, url, table, ["batch_no", "province", "city"], "total")
    return rank_within_group(totals, ["batch_no", "province"], [F.desc("total"), F.asc("city")])


def batch_category_ranking(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Each batch's category revenue with its position, highest first."""
    totals = read_partials_jdbc(spark, url, table, ["batch_no", "category"], "total")
    return rank_within_group(totals, ["batch_no"], [F.desc("total"), F.asc("category")], "position")


def tag_purchases_stream(order_lines: DataFrame, tags: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Each arriving purchase with its product's tags, from a tag snapshot taken at start."""
    lists = materialize(tag_lists(tags))
    tagged = parse_orders(order_lines).join(lists, "product", "left")
    rows = tagged.select("msg_id", "batch_no", "user_id", "product", "tags")
    return _start(rows, checkpoint, trigger, "append", path=out)


# ---------------------------------------------------------------- running jobs

def running_word_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """All words seen so far with their counts, re-emitted in full each batch.

    State never expires; for large vocabularies run the session with the
    RocksDB state store provider.
    """
    counts = explode_words(lines, "value", "word").groupBy("word").agg(F.count(F.lit(1)).alias("counts"))
    return _start(counts, checkpoint, trigger, "complete", batch_fn=snapshot_table(out))


def running_total(order_lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Total revenue since the start, under key 'INCOME'."""
    totals = parse_orders(order_lines).groupBy(F.lit("INCOME").alias("key")).agg(money_sum("amount").alias("total"))
    return _start(totals, checkpoint, trigger, "complete", batch_fn=snapshot_table(out))


def running_by(order_lines: DataFrame, key: str, out: str, checkpoint: str, trigger: dict | None = None,
               rules: DataFrame | None = None) -> StreamingQuery:
    """Revenue since the start per ``key`` ('category', or 'province' given rules)."""
    orders = located(order_lines, rules) if rules is not None else parse_orders(order_lines)
    totals = orders.groupBy(key).agg(money_sum("amount").alias("total"))
    return _start(totals, checkpoint, trigger, "complete", batch_fn=snapshot_table(out))


def order_counters(order_lines: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """One keyed counter table: (metric, key, value) for the total, each category
    and each province. A category and a province with the same text stay apart."""
    orders = located(order_lines, rules)
    keyed = orders.select(
        "amount",
        F.explode(F.array(
            F.struct(F.lit("total").alias("metric"), F.lit("INCOME").alias("key")),
            F.struct(F.lit("category").alias("metric"), F.col("category").alias("key")),
            F.struct(F.lit("province").alias("metric"), F.col("province").alias("key")),
        )).alias("k"),
    )
    totals = keyed.groupBy(F.col("k.metric").alias("metric"), F.col("k.key").alias("key")).agg(
        money_sum("amount").alias("value")
    )
    return _start(totals, checkpoint, trigger, "complete", batch_fn=snapshot_table(out))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for catch-up (availableNow) queries to finish; re-raise their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
