"""Shop orders that arrive as JSON messages with a list of items each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.money import MONEY
from linesight.operators.ranking import top_n_per_group
from linesight.plans.reference_sql import CHECKOUT_ITEMS
from linesight.session import work_path
from linesight.sources.tables import read_table

_PLACED_AT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
_AS_TEXT = ("order_no string, placed_at string, user string, ip string, "
            "items array<struct<product string, category string, price string, qty string>>")


def _field(of: Column | str, name: str, kind: str) -> Column:
    return F.try_variant_get(F.col(of) if isinstance(of, str) else of, f"$.{name}", kind)


def read_orders(log: DataFrame) -> DataFrame:
    """All columns and the line's JSON object as ``order``, NULL where the line is not one complete object.

    Of a field that an object repeats, the last one counts.
    """
    # One value and nothing else: as the inside of a list it makes one element, and two with another behind it.
    complete = (F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), "line", F.lit(",0]"))) == 2)
    repeated = F.try_parse_json(F.to_json(F.from_json("line", _AS_TEXT)))  # the parser below refuses repeated fields
    parsed = log.withColumn("order", F.coalesce(F.try_parse_json("line"), F.when(F.col("line").startswith("{"), repeated)))
    is_object = F.schema_of_variant("order").startswith("OBJECT")
    return parsed.withColumn("order", F.when(complete & is_object, F.col("order")))


def parse_messages(log: DataFrame) -> DataFrame:
    """Each message once: event_id, arrived if the log has it, line and ``order`` of :func:`read_orders`."""
    kept = [c for c in ("event_id", "arrived", "line") if c in log.columns]
    return read_orders(log.dropDuplicates(["event_id"]).select(*kept))


def placed_at(order: str = "order") -> Column:
    """When the buyer ordered, as an instant; NULL for impossible dates and other text."""
    text = _field(order, "placed_at", "string")
    return F.when(text.rlike(_PLACED_AT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def order_value(order: str = "order") -> Column:
    """Price times quantity over all items of an order; items that lack either add nothing."""
    def worth(item: Column) -> Column:
        return F.coalesce(_field(item, "price", MONEY) * _field(item, "qty", "int"), F.lit(0))

    items = F.coalesce(_field(order, "items", "array<variant>"), F.array().cast("array<variant>"))
    return F.aggregate(items, F.lit(0).cast("decimal(38,2)"), lambda total, item: (total + worth(item)).cast("decimal(38,2)"))


def sold_items(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per item of each readable message, numbered from 1 in list order."""
    items = messages.select(
        "event_id", *keep, _field("order", "order_no", "bigint").alias("order_no"), placed_at().alias("placed_at"),
        _field("order", "user", "string").alias("user_id"), _field("order", "ip", "string").alias("ip"),
        F.posexplode(_field("order", "items", "array<variant>")).alias("at", "item"),
    )
    return items.select(
        "event_id", (F.col("at") + 1).alias("item_no"), "order_no", "placed_at", "user_id", "ip",
        _field("item", "product", "string").alias("product"), _field("item", "category", "string").alias("category"),
        _field("item", "price", MONEY).alias("price"), _field("item", "qty", "int").alias("qty"), *keep,
    )


def checkout_items(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every item sold in the shop; unreadable messages go to the ``quarantine`` folder."""
    messages = parse_messages(read_table(spark, folder, "checkout_log"))
    rejected = messages.where(F.col("order").isNull()).select("event_id", "line")
    rejected.write.parquet(quarantine or work_path(spark, "checkout-quarantine"))
    return sold_items(messages)


def partners(baskets: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most often bought together with each product: (product, partner, position, orders).

    ``baskets`` has ``products``, an array for each order; repeated and null
    products in it count once and not at all. Equal baskets are counted before their pairs
    are formed. Ties go to the first partner in code point order.
    """
    sets = baskets.select(F.array_sort(F.array_compact(F.array_distinct("products"))).alias("products"))
    counted = sets.where(F.size("products") > 1).groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    pairs = counted.select("orders", "products", F.explode("products").alias("product")).select(
        "orders", "product", F.explode(F.array_remove("products", F.col("product"))).alias("partner"))
    totals = pairs.groupBy("product", "partner").agg(F.sum("orders").alias("orders"))
    best = top_n_per_group(totals, ["product"], [F.desc("orders"), F.asc("partner")], n, rank_col="position")
    return best.select("product", "partner", F.col("position").cast("int"), "orders")


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product of the shop, the five products most often bought in the same order."""
    messages = parse_messages(read_table(spark, folder, "checkout_log"))
    items = _field("order", "items", "array<variant>")
    return partners(messages.select(F.transform(items, lambda item: _field(item, "product", "string")).alias("products")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BOUGHT_TOGETHER_SQL = f"""WITH {CHECKOUT_ITEMS},
bought AS (SELECT DISTINCT event_id, product FROM checkout_items WHERE product IS NOT NULL),
pairs AS (
  SELECT a.product, b.product AS partner, count(*) AS orders
  FROM bought a JOIN bought b ON a.event_id = b.event_id AND a.product <> b.product GROUP BY 1, 2
)
SELECT product, partner, CAST(row_number() OVER (PARTITION BY product ORDER BY orders DESC, partner) AS INTEGER) AS position, orders
FROM pairs QUALIFY position <= 5"""
