"""Visits: web hits grouped by client address and gaps in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.functions.ipv4 import ipv4_to_number
from linesight.functions.text import split_keep_empty
from linesight.functions.times import parse_log_time
from linesight.plans.reference_sql import ACCESS_HITS
from linesight.plans.traffic import LOG_TIME
from linesight.sources.tables import read_table

LONGEST_GAP = 30 * 60  # seconds between two hits of one visit


def sessions(hits: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """One row per visit: (ip_num, visit_start, visit_end, hits, entry_page).

    ``hits`` has ip_num, event_time, entry_id and page. A longer gap than
    ``longest_gap`` seconds starts a new visit. The entry page is that of the first hit,
    the lowest entry_id if several share its time.

    One address may send a large share of all hits. Its hits are first added up
    per second, then joined to parts of visits within each day, and only these parts
    meet in one place. So what one task sees of an address depends on
    the time the log covers, not on the number of hits.
    """
    seconds = hits.groupBy("ip_num", F.col("event_time").alias("start")).agg(
        F.count(F.lit(1)).alias("hits"), F.min(F.struct("entry_id", "page")).alias("first"))
    seconds = seconds.select("ip_num", "start", F.col("start").alias("end"), "hits", F.col("first.page").alias("page"))
    parts = _joined(seconds.withColumn("day", F.floor(F.unix_seconds("start") / 86_400)), ["ip_num", "day"], longest_gap)
    visits = _joined(parts, ["ip_num"], longest_gap)
    return visits.select("ip_num", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "hits",
                         F.col("page").alias("entry_page"))


def _joined(parts: DataFrame, within: list[str], longest_gap: int) -> DataFrame:
    """Neighbouring parts of visits joined where the gap between them is short enough."""
    in_order = Window.partitionBy(*within).orderBy("start")
    gap = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_order))
    numbered = parts.withColumn("opens", (F.coalesce(gap, F.lit(longest_gap + 1)) > longest_gap).cast("int")).withColumn(
        "visit", F.sum("opens").over(in_order))
    return numbered.groupBy(*within, "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("hits").alias("hits"),
        F.min_by("page", "start").alias("page")).drop("visit")


def page_path(line: Column | str = "line") -> Column:
    """Host and path of an access-log line without its query; NULL if either is missing."""
    parts = split_keep_empty(line, "|")
    return F.substring_index(F.concat(F.get(parts, 2), F.get(parts, 3)), "?", 1)


def located_hits(log: DataFrame) -> DataFrame:
    """Every row of the access log as (entry_id, ip_num, event_time, page), each NULL where it cannot be read."""
    parts = split_keep_empty("line", "|")
    return log.select("entry_id", ipv4_to_number(F.get(parts, 1)).alias("ip_num"),
                      parse_log_time(F.get(parts, 0)).alias("event_time"), page_path().alias("page"))


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The visits of every client address, by the time of its hits; late log rows join the visit they belong to."""
    hits = located_hits(read_table(spark, folder, "access_log"))
    return sessions(hits.where("ip_num is not null and event_time is not null"))


VISIT_SESSIONS_SQL = f"""WITH {ACCESS_HITS},
used AS (
  SELECT entry_id, ip_num, timezone('UTC', {LOG_TIME}) AS t, string_split(a.line, '|') AS p
  FROM hits JOIN access_log a USING (entry_id)
),
flagged AS (
  SELECT *, coalesce(t - lag(t) OVER in_order > INTERVAL 30 MINUTE, true) AS opens
  FROM used WHERE ip_num IS NOT NULL AND t IS NOT NULL
  WINDOW in_order AS (PARTITION BY ip_num ORDER BY t, entry_id)
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY ip_num ORDER BY t, entry_id) AS visit FROM flagged
)
SELECT ip_num, min(t) AS visit_start, max(t) AS visit_end, count(*) AS hits,
       arg_min(struct_pack(page := CASE WHEN len(p) >= 4 THEN string_split(p[3] || p[4], '?')[1] END), entry_id)
         FILTER (WHERE opens).page AS entry_page
FROM numbered GROUP BY ip_num, visit"""
