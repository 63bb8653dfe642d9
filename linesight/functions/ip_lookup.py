"""An address-to-place function registered for SQL.

SQL reports sometimes want ``ip2province(ip_num)`` as a plain function call. The
function is itself written in SQL: it looks up the few rule intervals near an
address by their key and picks the one that holds it. Spark turns that
into hash joins with a stored table, so nothing passes through the driver or Python,
and any number of rules will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.operators.range_join import DEFAULT_BUCKET_TARGET, UNKNOWN, lookup_table, resolve_rule_intervals
from linesight.session import materialize, work_path


def register_ip_lookup(spark: SparkSession, rules: DataFrame, name: str = "ip2province",
                       field: str = "province", unknown: str = UNKNOWN, target: int = DEFAULT_BUCKET_TARGET) -> None:
    """Register ``name(BIGINT) -> STRING`` for this session: the ``field`` of the winning rule.

    The winner is the same as in range_lookup (greatest start, then lowest
    rule number); NULL and unmatched numbers give ``unknown``. An address
    meets at most ``target`` intervals, however dense the rules are.
    """
    intervals = materialize(resolve_rule_intervals(rules).select("lo", "hi", "bucket", F.col(field).alias("label")))
    table, _, _ = lookup_table(intervals, target=target)
    path = work_path(spark, name)
    near = F.collect_list(F.struct("lo", "hi", "label")).alias("near")
    table.groupBy("_shift", "_key").agg(near).write.partitionBy("_shift").parquet(path)
    stored = spark.read.schema("_key bigint, near array<struct<lo: bigint, hi: bigint, label: string>>, _shift int").parquet(path)

    lookups = []
    for shift in sorted((row._shift for row in stored.select("_shift").distinct().collect()), reverse=True):  # three at most
        view = f"{name}_near_{shift}"
        stored.where(F.col("_shift") == shift).select("_key", "near").createOrReplaceTempView(view)
        lookups.append(f"(SELECT any_value(near) FROM `{view}` WHERE _key = shiftright(ip_num, {shift}))")
    quoted = unknown.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION `{name}_pick`(near ARRAY<STRUCT<lo: BIGINT, hi: BIGINT, label: STRING>>, ip_num BIGINT)
        RETURNS STRING
        RETURN coalesce(get(filter(near, i -> i.lo <= ip_num AND ip_num <= i.hi), 0).label, '{quoted}')""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(ip_num BIGINT) RETURNS STRING
        RETURN `{name}_pick`(coalesce({", ".join([*lookups, "NULL"])}), ip_num)""")
