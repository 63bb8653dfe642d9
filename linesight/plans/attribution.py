"""Which web page a buyer's address viewed last before an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.functions.ipv4 import ipv4_to_number
from linesight.functions.money import MONEY
from linesight.plans.checkout import order_value, parse_messages, placed_at
from linesight.plans.reference_sql import ACCESS_HITS, CHECKOUT_ITEMS, ipv4_number
from linesight.plans.traffic import LOG_TIME
from linesight.plans.visits import located_hits
from linesight.sources.tables import read_table

_HIT = "struct<event_time:timestamp,entry_id:bigint,page:string>"


def last_hits(orders: DataFrame, hits: DataFrame) -> DataFrame:
    """All columns of ``orders`` and the latest hit of the same address, not after the order, as ``hit``.

    ``orders`` has ip_num and placed_at, ``hits`` has ip_num, event_time, entry_id
    and page. Of hits in one second the highest entry_id counts. Orders
    without an address, a time or an earlier hit keep a NULL.

    One address may send a large share of all hits. They are first reduced to one
    a second. Orders then meet the hits of their own hour, and only the last
    hit of each hour is carried on to later ones.
    """
    def hour(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / 3600)

    usable = F.col("ip_num").isNotNull() & F.col("placed_at").isNotNull()
    seconds = hits.where("ip_num is not null and event_time is not null").groupBy("ip_num", "event_time").agg(
        F.max(F.struct("entry_id", "page")).alias("last"))
    seconds = seconds.select("ip_num", hour("event_time").alias("hour"), F.col("event_time").alias("at"),
                             F.struct("event_time", "last.entry_id", "last.page").cast(_HIT).alias("hit"))
    placed = orders.where(usable).select(
        "ip_num", hour("placed_at").alias("hour"), F.col("placed_at").alias("at"), F.struct(*orders.columns).alias("order"))
    events = seconds.unionByName(placed, allowMissingColumns=True)
    until_now = Window.partitionBy("ip_num", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("hit", F.last("hit", ignorenulls=True).over(until_now)).where("order is not null")

    hours = events.groupBy("ip_num", "hour").agg(F.max("hit").alias("newest"))
    before = Window.partitionBy("ip_num").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("ip_num", "hour", F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    found = within.join(earlier, ["ip_num", "hour"], "left").select("order.*", F.coalesce("hit", "earlier").alias("hit"))
    return found.unionByName(orders.where(~usable).withColumn("hit", F.lit(None).cast(_HIT)))


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The page that each shop order is credited to, with the order's worth."""
    messages = parse_messages(read_table(spark, folder, "checkout_log")).where("order is not null")
    orders = messages.select("event_id", ipv4_to_number(F.try_variant_get("order", "$.ip", "string")).alias("ip_num"),
                             placed_at().alias("placed_at"), order_value().cast(MONEY).alias("revenue"))
    return last_hits(orders, located_hits(read_table(spark, folder, "access_log"))).select(
        "event_id", "hit.entry_id", F.col("hit.event_time").alias("hit_time"), "hit.page", "revenue")


ORDER_ATTRIBUTION_SQL = f"""WITH {ACCESS_HITS},
{CHECKOUT_ITEMS},
used AS (
  SELECT ip_num, timezone('UTC', {LOG_TIME}) AS t, entry_id, string_split(a.line, '|') AS p
  FROM hits JOIN access_log a USING (entry_id)
),
last_of_second AS (
  FROM used WHERE ip_num IS NOT NULL AND t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ip_num, t ORDER BY entry_id DESC) = 1
),
worth AS (SELECT event_id, sum(coalesce(price * qty, 0)) AS revenue FROM checkout_items GROUP BY 1),
shop_orders AS (
  SELECT event_id, {ipv4_number("(message->>'ip')")} AS ip_num, timezone('UTC', CASE
    WHEN regexp_full_match(message->>'placed_at', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    THEN TRY_CAST(message->>'placed_at' AS TIMESTAMPTZ) END) AS placed_at
  FROM checkout_messages WHERE message IS NOT NULL
)
SELECT o.event_id, h.entry_id, h.t AS hit_time, CASE WHEN len(h.p) >= 4 THEN string_split(h.p[3] || h.p[4], '?')[1] END AS page,
       CAST(coalesce(w.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o ASOF LEFT JOIN last_of_second h ON o.ip_num = h.ip_num AND o.placed_at >= h.t
LEFT JOIN worth w ON w.event_id = o.event_id"""
