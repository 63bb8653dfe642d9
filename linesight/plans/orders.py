"""Order revenue reports: from raw order lines and IP range rules to totals.

Shape of every located report: scan the order lines (only ``line`` and the
id columns are read), parse with native expressions, look the address up in
the rule intervals through a size-checked broadcast hash join, then
aggregate. Aggregates are partial on the map side, so only one small row
per group and task crosses the network, whatever the skew of users or
provinces. Money is summed as DECIMAL(18,2): exact and independent of row
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.geomean import geomean
from linesight.functions.ipv4 import ipv4_to_number
from linesight.functions.money import MONEY, money_sum
from linesight.operators.parsing import order_checks, parse_ip_rules, parse_orders
from linesight.operators.range_join import UNKNOWN, range_lookup
from linesight.operators.ranking import number_rows, top_k, top_n_per_group
from linesight.plans.reference_sql import LOCATED_ORDERS, USABLE_RULES, VALID_ORDERS, ipv4_number
from linesight.session import work_path
from linesight.sources.tables import read_table


# ---------------------------------------------------------------- inputs

def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases of the order log (repeated deliveries kept)."""
    return parse_orders(read_table(spark, folder, "order_log"))


def ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Usable IPv4 range rules."""
    return parse_ip_rules(read_table(spark, folder, "ip_rules"))


def locate_orders(orders: DataFrame, rules: DataFrame, on_miss: str = "label") -> DataFrame:
    """Orders with ip_num, rule_no, province and city ('未知' on a miss)."""
    with_ip = orders.withColumn("ip_num", ipv4_to_number("ip"))
    return range_lookup(with_ip, rules, key="ip_num", on_miss=on_miss)


def located_orders(spark: SparkSession, folder: str) -> DataFrame:
    return locate_orders(valid_orders(spark, folder), ip_rules(spark, folder))


# ---------------------------------------------------------------- frame-level reports

def revenue_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue per key combination."""
    return orders.groupBy(*keys).agg(money_sum("amount").alias("total"))


def top_cities_of(located: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue cities of each province, ties by city."""
    totals = revenue_by(located, "province", "city")
    ranked = top_n_per_group(totals, ["province"], [F.desc("total"), F.asc("city")], n)
    return ranked.select("province", "city", "total", F.col("rank_no").cast("int"))


def category_ranking(orders: DataFrame) -> DataFrame:
    totals = revenue_by(orders, "category")
    ranked = number_rows(totals, [F.desc("total"), F.asc("category")])
    return ranked.select("category", "total", F.col("position").cast("int"))


def quality_counts(checked: DataFrame) -> DataFrame:
    """Rows per first failing check; all five reasons present, zero allowed."""
    reasons = ["short_line", "bad_amount", "bad_address", "no_rule", "matched"]
    counts = checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    # The five reasons are a fixed list, so the frame of all reasons is a
    # literal of five rows; counts are joined onto it to keep zeros.
    spark = checked.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in reasons], "reason string")
    return all_reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


# ---------------------------------------------------------------- reports by folder

def range_lookup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order with its address number and the province, city and
    rule of the range rule that holds it."""
    return located_orders(spark, folder).select("msg_id", "ip_num", "rule_no", "province", "city")


def result_table(report: DataFrame, name: str) -> DataFrame:
    """Write a report once to a result table in shared storage and return what it holds."""
    path = work_path(report.sparkSession, name)
    report.write.parquet(path)
    return report.sparkSession.read.parquet(path)


def province_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per province, as stored in its result table; the flagship report."""
    return result_table(revenue_by(located_orders(spark, folder), "province"), "province_revenue")


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (province, city), every city kept."""
    return revenue_by(located_orders(spark, folder), "province", "city")


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue cities of each province, as stored in their result table."""
    return result_table(top_cities_of(located_orders(spark, folder), 3), "top_cities")


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category with its position, highest first, as stored in its result table."""
    return result_table(category_ranking(valid_orders(spark, folder)), "category_revenue")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The grand total of all valid order amounts (NULL without orders)."""
    return valid_orders(spark, folder).agg(money_sum("amount").alias("total"))


def province_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and order count per (province, category)."""
    return located_orders(spark, folder).groupBy("province", "category").agg(
        money_sum("amount").alias("total"), F.count(F.lit(1)).alias("orders")
    )


def top_users_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` users who spent the most, ties by user_id."""
    per_user = valid_orders(spark, folder).groupBy("user_id").agg(
        money_sum("amount").alias("total"), F.count(F.lit(1)).alias("orders")
    )
    best = top_k(per_user, [F.desc("total"), F.asc("user_id")], n, col="rank_no")
    return best.select("user_id", "total", "orders", F.col("rank_no").cast("int"))


def distinct_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces that received orders, '未知' included when an order misses."""
    return located_orders(spark, folder).select("province").distinct()


def geomean_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric mean of order amounts per category (partial-aggregated)."""
    return valid_orders(spark, folder).groupBy("category").agg(geomean("amount").alias("geomean"))


GEOMEAN_BY_PROVINCE_SQL = """
SELECT province, geomean_weighted(amount, copies) AS geomean
FROM (
  SELECT province, count(*) AS copies,
         CASE WHEN count(*) = 1 OR sign(amount) = 0 THEN max(amount)
              ELSE sign(amount) * exp(avg(ln(abs(amount)))) END AS amount
  FROM (SELECT province, CAST(amount AS DOUBLE) AS amount FROM located_orders) amounts
  GROUP BY province, sign(amount)
) compacted
GROUP BY province
"""


def geomean_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Per-province geometric mean through the SQL-registered aggregate.

    The statement first replaces the positive and the negative amounts of a
    province by their own geometric means with a native GROUP BY, so the
    Python aggregate sees at most three rows per province.
    """
    from linesight.functions.geomean import register_geomean

    register_geomean(spark)
    located_orders(spark, folder).select("province", "amount").createOrReplaceTempView("located_orders")
    return spark.sql(GEOMEAN_BY_PROVINCE_SQL)


def approx_distinct_users_by_province(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per province (HyperLogLog++, relative error ``rsd``).

    Each task keeps one fixed-size sketch per province, so neither a hot user
    nor a large province grows the shuffle; the order count is exact.
    """
    return located_orders(spark, folder).groupBy("province").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("orders")
    )


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per category.

    Each returned value is an actual amount whose rank is within n/accuracy
    of the exact rank; the sketch per task and category has bounded size.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_category = valid_orders(spark, folder).groupBy("category").agg(
        q.alias("q"), F.count(F.lit(1)).alias("orders")
    )
    return per_category.select(
        "category",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
        "orders",
    )


def order_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count every order line under the first check it fails."""
    checked = order_checks(read_table(spark, folder, "order_log"))
    checked = checked.withColumn("ip_num", ipv4_to_number("ip"))
    located = range_lookup(checked, ip_rules(spark, folder), key="ip_num", on_miss="label")
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("ip_num").isNull(), F.lit("bad_address"))
        .when(F.col("rule_no").isNull(), F.lit("no_rule"))
        .otherwise(F.lit("matched"))
    )
    return quality_counts(located.select(reason.alias("reason")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RANGE_LOOKUP_SQL = f"""WITH {LOCATED_ORDERS}
SELECT msg_id, ip_num, rule_no, province, city FROM located_orders"""

PROVINCE_REVENUE_SQL = f"""WITH {LOCATED_ORDERS}
SELECT province, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM located_orders GROUP BY province"""

CITY_REVENUE_SQL = f"""WITH {LOCATED_ORDERS}
SELECT province, city, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM located_orders GROUP BY province, city"""

TOP_CITIES_SQL = f"""WITH {LOCATED_ORDERS},
city_totals AS (
  SELECT province, city, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM located_orders GROUP BY 1, 2
)
SELECT province, city, total, rank_no FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY total DESC, city) AS INTEGER) AS rank_no
  FROM city_totals) t
WHERE rank_no <= 3"""

CATEGORY_REVENUE_SQL = f"""WITH {VALID_ORDERS},
totals AS (SELECT category, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM valid_orders GROUP BY 1)
SELECT category, total, CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS position
FROM totals"""

TOTAL_REVENUE_SQL = f"""WITH {VALID_ORDERS}
SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM valid_orders"""

PROVINCE_CATEGORY_REVENUE_SQL = f"""WITH {LOCATED_ORDERS}
SELECT province, category, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS orders
FROM located_orders GROUP BY province, category"""

TOP_USERS_BY_REVENUE_SQL = f"""WITH {VALID_ORDERS},
per_user AS (
  SELECT user_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS orders FROM valid_orders GROUP BY 1
)
SELECT user_id, total, orders, rank_no FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank_no FROM per_user) t
WHERE rank_no <= 10"""

DISTINCT_PROVINCES_SQL = f"""WITH {LOCATED_ORDERS}
SELECT DISTINCT province FROM located_orders"""

ORDER_QUALITY_REPORT_SQL = f"""WITH
order_pieces AS (SELECT msg_id, line, string_split(line, ' ') AS p FROM order_log),
checked AS (
  SELECT row_number() OVER () AS rid, p, coalesce(len(p), 0) AS n,
         (len(p) >= 5 AND regexp_full_match(p[5], '-?[0-9]+(\\.[0-9]{{1,2}})?')
          AND TRY_CAST(p[5] AS DECIMAL(18,2)) IS NOT NULL) AS good_amount
  FROM order_pieces
),
with_ip AS (SELECT rid, n, good_amount, {ipv4_number('p[2]')} AS ip_num FROM checked),
{USABLE_RULES},
held AS (
  SELECT DISTINCT w.rid FROM with_ip w JOIN usable_rules r ON w.ip_num BETWEEN r.start_num AND r.end_num
),
reasons AS (
  SELECT CASE WHEN n < 5 THEN 'short_line'
              WHEN NOT good_amount THEN 'bad_amount'
              WHEN ip_num IS NULL THEN 'bad_address'
              WHEN h.rid IS NULL THEN 'no_rule'
              ELSE 'matched' END AS reason
  FROM with_ip w LEFT JOIN held h ON w.rid = h.rid
),
all_reasons AS (
  SELECT * FROM (VALUES ('short_line'), ('bad_amount'), ('bad_address'), ('no_rule'), ('matched')) v(reason)
)
SELECT a.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM all_reasons a LEFT JOIN reasons r ON a.reason = r.reason GROUP BY a.reason"""

GEOMEAN_BY_CATEGORY_SQL = f"""WITH {VALID_ORDERS},
stats AS (
  SELECT category, count(amount) AS n, count(*) FILTER (WHERE amount = 0) AS zeros,
         count(*) FILTER (WHERE amount < 0) AS negatives,
         sum(CASE WHEN amount <> 0 THEN ln(abs(CAST(amount AS DOUBLE))) END) AS log_sum,
         max(CAST(amount AS DOUBLE)) AS single
  FROM valid_orders GROUP BY category
)
SELECT category,
       CASE WHEN n = 0 THEN NULL WHEN n = 1 THEN single WHEN zeros > 0 THEN 0.0
            WHEN negatives % 2 = 1 THEN CAST('NaN' AS DOUBLE) ELSE exp(log_sum / n) END AS geomean
FROM stats"""

GEOMEAN_SQL_SQL = f"""WITH {LOCATED_ORDERS},
stats AS (
  SELECT province, count(amount) AS n, count(*) FILTER (WHERE amount = 0) AS zeros,
         count(*) FILTER (WHERE amount < 0) AS negatives,
         sum(CASE WHEN amount <> 0 THEN ln(abs(CAST(amount AS DOUBLE))) END) AS log_sum,
         max(CAST(amount AS DOUBLE)) AS single
  FROM located_orders GROUP BY province
)
SELECT province,
       CASE WHEN n = 0 THEN NULL WHEN n = 1 THEN single WHEN zeros > 0 THEN 0.0
            WHEN negatives % 2 = 1 THEN CAST('NaN' AS DOUBLE) ELSE exp(log_sum / n) END AS geomean
FROM stats"""
