"""Live revenue per hour and province, by the time when orders were placed.

Shop messages may arrive twice and long after the order. A message counts in
the hour in which it was placed if it arrives within 24 hours. The stream's
watermark follows the latest order and stays 25 hours behind, so Spark keeps
the ids and hours that can still matter and forgets all older ones. A copy that
comes later than that is older than the watermark and is dropped as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linesight.functions.ipv4 import ipv4_to_number
from linesight.functions.money import MONEY, money_sum
from linesight.operators.range_join import range_lookup
from linesight.plans.checkout import order_value, placed_at, read_orders
from linesight.streaming.sinks import changed_rows, latest_rows

_LONGEST_WAY = "INTERVAL 24 HOURS"  # from order to arrival
_MEMORY = "25 hours"  # an hour more, for messages that overtake each other
_ID_MEMORY = "1 hour"  # copies carry the same arrival time


def hourly_revenue(log: DataFrame, rules: DataFrame, out: str, late: str, checkpoint: str,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both jobs: revenue per hour and province into ``out``, late messages into ``late``.

    ``log`` is a stream of (event_id, arrived, line) in order of arrival;
    lines that are not one complete JSON object are left out. A message is on time when it was
    placed before it arrived and at most 24 hours before. All others, also
    those without a usable time, are appended once to ``late`` as (event_id, line).
    Read the totals with :func:`hourly_totals`.
    """
    orders = read_orders(log.select("event_id", "arrived", "line")).where("order is not null").withColumn("placed_at", placed_at())
    on_time = F.coalesce(F.expr(f"placed_at <= arrived and placed_at >= arrived - {_LONGEST_WAY}"), F.lit(False))
    trigger = trigger or {"availableNow": True}

    once = orders.where(on_time).select(
        "event_id", "placed_at", ipv4_to_number(F.try_variant_get("order", "$.ip", "string")).alias("ip_num"),
        order_value().alias("value")).withWatermark("placed_at", _MEMORY).dropDuplicates(["event_id", "placed_at"])
    located = range_lookup(once, rules, key="ip_num", on_miss="label", store_intervals=True)
    totals = located.groupBy(F.window("placed_at", "1 hour").alias("hour"), "province").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("value").alias("total"))
    totals = totals.select(F.col("hour.start").alias("hour_start"), "province", "orders", "total")
    revenue = totals.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/revenue").trigger(
        **trigger).foreachBatch(changed_rows(out)).start()

    missed = orders.where(~on_time).select("event_id", "arrived", "line").withWatermark("arrived", _ID_MEMORY)
    missed = missed.dropDuplicates(["event_id", "arrived"]).select("event_id", "line")
    aside = missed.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/late").trigger(
        **trigger).format("parquet").start(late)
    return [revenue, aside]


def hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    """(hour_start, province, orders, total) as of the last finished batch."""
    return latest_rows(spark, out, ["hour_start", "province"]).select(
        "hour_start", "province", "orders", F.col("total").cast(MONEY).alias("total"))
