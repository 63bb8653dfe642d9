"""What customers do over time and over both sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.functions.money import MONEY, money_sum
from linesight.functions.times import local_date
from linesight.operators.parsing import parse_ip_rules, parse_orders
from linesight.operators.ranking import number_rows
from linesight.plans.checkout import parse_messages, sold_items
from linesight.plans.orders import locate_orders
from linesight.plans.reference_sql import CHECKOUT_ITEMS, USABLE_RULES, VALID_ORDERS, ipv4_number, located
from linesight.session import materialize, work_path
from linesight.sources.tables import read_table


def retention(orders: DataFrame) -> DataFrame:
    """Cohorts by week of the first order: (cohort_week, weeks_later, users, share).

    ``orders`` has user_id and arrived. Weeks run from Monday to Sunday at UTC+8. Orders
    are first reduced to the weeks in which each user bought, so busy users cost no more than others.
    """
    weeks = orders.select("user_id", F.trunc(local_date("arrived"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    users = weeks.withColumn("cohort_week", first).groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("users"))
    size = F.first("users").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))  # everyone buys in week 0
    return users.withColumn("share", F.col("users") / size)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who first bought in a week buy again in later weeks."""
    return retention(parse_orders(read_table(spark, folder, "order_log"), keep=("arrived",)))


def overview(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per user: orders, spending, first and last order, home province and top category.

    ``purchases`` has channel, order_id, user_id, ip, arrived, category and
    amount, one row per item bought. The home province has most of the user's
    orders, the top category the greatest sum; ties go to the first text in code point order.
    Both are counted per user and value before they meet.
    """
    purchases = purchases.where("user_id is not null")
    orders = purchases.groupBy("user_id", "channel", "order_id", "ip", "arrived").agg(F.sum("amount").alias("amount"))
    by_province = locate_orders(orders, rules).groupBy("user_id", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spent"),
        F.min("arrived").alias("first_order"), F.max("arrived").alias("last_order"))
    users = by_province.groupBy("user_id").agg(
        F.sum("orders").alias("orders"), F.sum("spent").cast(MONEY).alias("spent"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.min(F.struct((-F.col("orders")).alias("rank"), "province"))["province"].alias("home_province"))
    by_category = purchases.where("category is not null").groupBy("user_id", "category").agg(F.sum("amount").alias("spent"))
    top = by_category.groupBy("user_id").agg(
        F.min(F.struct((-F.col("spent")).alias("rank"), "category"))["category"].alias("top_category"))
    return users.join(top, "user_id", "left")


def all_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The purchases of both sales channels, each message once; items without a price or quantity are left out."""
    log = read_table(spark, folder, "order_log").dropDuplicates(["msg_id"])
    lines = parse_orders(log, keep=("msg_id", "arrived"))
    items = sold_items(parse_messages(read_table(spark, folder, "checkout_log")), keep=("arrived",))
    value = (F.col("price") * F.col("qty")).alias("amount")
    columns = ["user_id", "ip", "arrived", "category"]
    return lines.select(F.lit("line").alias("channel"), F.col("msg_id").alias("order_id"), *columns, "amount").unionByName(
        items.where("price is not null and qty is not null").select(
            F.lit("shop").alias("channel"), F.col("event_id").alias("order_id"), *columns, value))


def customer_overview(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the overview of all users to a table keyed by user_id and return what it holds."""
    path = out or work_path(spark, "customers")
    rules = parse_ip_rules(read_table(spark, folder, "ip_rules"))
    overview(all_purchases(spark, folder), rules).repartition("user_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SEGMENT_MEASURES = {"recency": "last_order", "frequency": "orders", "monetary": "spent"}


def segments(users: DataFrame) -> DataFrame:
    """Every user scored from 1 to 5 by last order, number of orders and spending.

    ``users`` has user_id, last_order, orders and spent, none of them NULL. A
    score is 1 plus the whole part of 5 * b / n, with b of all n users below this
    one's value, so equal values get equal scores. It rises where a value
    passes that of the user at one, two, three or four fifths of the order. Only
    these twelve values are looked up, and no user is compared with others.
    """
    users = materialize(users)
    n = users.count()
    places = [(fifth * n + 4) // 5 for fifth in range(1, 5)]
    scores = []
    for score, measure in SEGMENT_MEASURES.items():
        numbered = number_rows(users.select("user_id", measure), [F.col(measure), F.col("user_id")])
        cuts = numbered.where(F.col("position").isin(places)).agg(
            F.collect_list(F.struct("position", measure)).alias("cuts")).first()["cuts"]  # four rows at most
        values = {position: value for position, value in cuts}
        passed = [(F.col(measure) > F.lit(values[at])).cast("int") for at in places if at in values]
        scores.append(sum(passed, F.lit(1)).alias(score))
    return users.select("user_id", *scores)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all users over both sales channels, to choose whom to address."""
    purchases = all_purchases(spark, folder).where("user_id is not null")
    orders = purchases.groupBy("user_id", "channel", "order_id").agg(
        F.sum("amount").alias("amount"), F.max("arrived").alias("arrived"))
    return segments(orders.groupBy("user_id").agg(
        F.max("arrived").alias("last_order"), F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("spent")))


def trend(purchases: DataFrame) -> DataFrame:
    """Revenue per category and day with the running week: (category, day, revenue, week_revenue, change).

    ``purchases`` has category, arrived and amount. Days are those at UTC+8. Every category
    has a row for every day from the first to the last purchase of all. A week
    is a day and the six before it; ``change`` compares it with the week that
    ended seven days earlier, and is NULL if that one is missing or not above 0.
    Purchases are summed up per category and day before anything else.
    """
    daily = materialize(purchases.groupBy("category", local_date("arrived").alias("day")).agg(F.sum("amount").alias("revenue")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    sold = daily.where("category is not null")
    days = sold.select("category").distinct().select("category", F.explode(calendar).alias("day"))
    full = days.join(sold, ["category", "day"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    in_order = Window.partitionBy("category").orderBy("day")
    week = F.when(F.datediff("day", F.lit(first)) >= 6, F.sum("revenue").over(in_order.rowsBetween(-6, 0))).cast(MONEY)
    full = full.withColumn("week_revenue", week)
    earlier = F.lag("week_revenue", 7).over(in_order)
    change = F.when(earlier > 0, F.col("week_revenue").cast("double") / earlier.cast("double") - 1)
    return full.withColumn("change", change)


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per category over both sales channels, with the running week and its change."""
    return trend(all_purchases(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PURCHASES = f"""{VALID_ORDERS},
{CHECKOUT_ITEMS},
purchases AS (
  SELECT 'line' AS channel, msg_id AS order_id, user_id, category, amount, arrived
  FROM (FROM valid_orders QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY rid) = 1)
  JOIN (SELECT DISTINCT msg_id, arrived FROM order_log) USING (msg_id)
  UNION ALL
  SELECT 'shop', event_id, user_id, category, price * qty, arrived
  FROM checkout_items JOIN (SELECT DISTINCT event_id, arrived FROM checkout_log) USING (event_id)
  WHERE price IS NOT NULL AND qty IS NOT NULL
)"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {_PURCHASES},
users AS (
  SELECT user_id, max(arrived) AS last_order, count(DISTINCT (channel, order_id)) AS orders, sum(amount) AS spent
  FROM purchases WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT user_id, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM users"""

SALES_TREND_SQL = f"""WITH {_PURCHASES},
sold AS (SELECT category, CAST(arrived + INTERVAL 8 HOUR AS DATE) AS day, amount FROM purchases),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sold),
daily AS (
  SELECT c.category, d.day, CAST(coalesce(sum(s.amount), 0) AS DECIMAL(18,2)) AS revenue
  FROM (SELECT DISTINCT category FROM sold WHERE category IS NOT NULL) c CROSS JOIN days d
  LEFT JOIN sold s ON s.category = c.category AND s.day = d.day GROUP BY 1, 2
),
weekly AS (
  SELECT a.category, a.day, a.revenue, CASE WHEN count(*) = 7 THEN CAST(sum(b.revenue) AS DECIMAL(18,2)) END AS week_revenue
  FROM daily a JOIN daily b ON b.category = a.category AND b.day BETWEEN a.day - 6 AND a.day GROUP BY 1, 2, 3
)
SELECT a.category, a.day, a.revenue, a.week_revenue,
       CASE WHEN b.week_revenue > 0 THEN CAST(a.week_revenue AS DOUBLE) / CAST(b.week_revenue AS DOUBLE) - 1 END AS change
FROM weekly a LEFT JOIN weekly b ON b.category = a.category AND b.day = a.day - 7"""

WEEKLY_RETENTION_SQL = f"""WITH {VALID_ORDERS},
weeks AS (
  SELECT DISTINCT o.user_id, CAST(date_trunc('week', l.arrived + INTERVAL 8 HOUR) AS DATE) AS week
  FROM valid_orders o JOIN order_log l USING (msg_id)
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users, count(*) / any_value(size) AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2"""

CUSTOMER_OVERVIEW_SQL = f"""WITH {VALID_ORDERS},
{CHECKOUT_ITEMS},
{USABLE_RULES},
purchases AS (
  SELECT 'line' AS channel, msg_id AS order_id, user_id, ip, category, amount
  FROM valid_orders QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY rid) = 1
  UNION ALL
  SELECT 'shop', event_id, user_id, ip, category, price * qty FROM checkout_items WHERE price IS NOT NULL AND qty IS NOT NULL
),
arrivals AS (
  SELECT DISTINCT 'line' AS channel, msg_id AS order_id, arrived FROM order_log
  UNION ALL SELECT DISTINCT 'shop', event_id, arrived FROM checkout_log
),
user_orders AS (
  SELECT row_number() OVER () AS rid, user_id, arrived, {ipv4_number('ip')} AS ip_num, amount
  FROM (SELECT channel, order_id, user_id, ip, sum(amount) AS amount FROM purchases WHERE user_id IS NOT NULL GROUP BY ALL)
  JOIN arrivals USING (channel, order_id)
),
{located('user_orders', 'ip_num', 'located_orders')},
homes AS (
  SELECT user_id, province FROM located_orders GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, province) = 1
),
tops AS (
  SELECT user_id, category FROM purchases WHERE category IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(amount) DESC, category) = 1
)
SELECT user_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS spent, min(arrived) AS first_order, max(arrived) AS last_order,
       any_value(h.province) AS home_province, any_value(t.category) AS top_category
FROM located_orders JOIN homes h USING (user_id) LEFT JOIN tops t USING (user_id) GROUP BY user_id"""
