"""Repeatable loads into stored tables: the order warehouse and plain text drops."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.money import MONEY
from linesight.functions.times import local_date
from linesight.operators.parsing import order_checks, parse_ip_rules, parse_orders
from linesight.operators.tags import tag_purchases
from linesight.plans.orders import locate_orders
from linesight.plans.reference_sql import LOCATED_ORDERS
from linesight.session import work_path
from linesight.sources.files import scan_text
from linesight.sources.tables import read_table

ORDERS = (f"msg_id bigint, user_id string, province string, city string, category string, product string, "
          f"amount {MONEY}, tags array<string>, day date")
QUARANTINE = "msg_id bigint, line string, day date"
LEDGER = "batch_no int, lines bigint, empty_lines bigint, characters bigint"


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, without rows if nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- orders by day

def load_orders(log: DataFrame, rules: DataFrame, tags: DataFrame, table: str, quarantine: str) -> None:
    """Add the messages of an order log to the warehouse, each once.

    ``log`` has msg_id, arrived and line; messages with the same msg_id are copies of each
    other. Valid orders go to ``table`` with their place and tags, all others to
    ``quarantine`` with their line. Both are divided by the local day (UTC+8) of arrival. Only
    the days that the log touches are compared with it, and only messages that
    these do not hold yet are added. So loading a log again, or after a
    load that broke off, changes nothing that is already stored.
    """
    spark = log.sparkSession
    log = log.select("msg_id", "line", local_date("arrived").alias("day"))
    days = [row.day for row in log.select("day").distinct().collect()]  # one short row per day
    for path, schema, valid in ((quarantine, QUARANTINE, False), (table, ORDERS, True)):
        known = stored_table(spark, path, schema).where(F.col("day").isin(days)).select("msg_id", "day")
        checked = order_checks(log).where(F.col("reject_reason").isNull() == valid).select("msg_id", "line", "day")
        rows = checked.dropDuplicates(["msg_id", "day"]).join(known, ["msg_id", "day"], "left_anti")
        if valid:
            orders = locate_orders(parse_orders(rows, keep=("msg_id", "day")), rules)
            rows = tag_purchases(orders, tags)
        # Large days are written by several tasks, and small ones end up in few files.
        names = [part.split()[0] for part in schema.split(", ")]
        rows.select(*names).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def order_warehouse_load(spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Load the order log into the warehouse table and return what the table holds."""
    table = table or work_path(spark, "order-warehouse")
    log, rules, tags = (read_table(spark, folder, name) for name in ("order_log", "ip_rules", "product_tags"))
    load_orders(log, parse_ip_rules(rules), tags, table, quarantine or work_path(spark, "order-quarantine"))
    return stored_table(spark, table, ORDERS).select(
        "msg_id", "day", "user_id", "province", "city", "category", "product", "amount", "tags")


# ---------------------------------------------------------------- text drops

def ingest_drops(spark: SparkSession, folder: str, table: str, ledger: str) -> DataFrame:
    """Load the text drops of a folder that were not loaded before, and return the ledger.

    Each drop is a folder ``batch_no=N`` of UTF-8 text files. LF, CR and CR LF
    end a line. Lines are added to ``table`` as written, with their batch_no. The ledger
    lists every loaded drop once, with its lines, empty lines and characters. A drop enters it
    after its lines are stored, so a drop whose load broke off is loaded again and replaces what was left. A
    drop whose files are still empty waits for a later load.
    """
    # Only names are listed here: no file content is read for the partition column.
    drops = spark.read.format("binaryFile").load(folder).select(F.col("batch_no").cast("int")).distinct()
    new = [row.batch_no for row in drops.join(stored_table(spark, ledger, LEDGER), "batch_no", "left_anti").collect()]
    if new:
        lines = scan_text(spark, folder).where(F.col("batch_no").isin(new))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_no").parquet(table)
        loaded = stored_table(spark, table, "value string, batch_no int").where(F.col("batch_no").isin(new))
        counts = loaded.groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("value") == "").alias("empty_lines"),
            F.sum(F.length("value")).alias("characters"))
        counts.coalesce(1).write.mode("append").parquet(ledger)  # one row per drop
    return stored_table(spark, ledger, LEDGER)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_WAREHOUSE_SQL = f"""WITH {LOCATED_ORDERS},
lists AS (
  SELECT product, list(tag ORDER BY tag_id) AS tags FROM product_tags WHERE tag IS NOT NULL GROUP BY product
),
days AS (SELECT DISTINCT msg_id, CAST(arrived + INTERVAL 8 HOUR AS DATE) AS day FROM order_log),
once AS (SELECT * FROM located_orders QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY rid) = 1)
SELECT msg_id, day, user_id, province, city, category, product, amount, tags
FROM once JOIN days USING (msg_id) LEFT JOIN lists USING (product)"""
