"""Stock quote snapshots: positional fields of tab-separated lines, queried with SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.operators.parsing import parse_stock_quotes
from linesight.sources.tables import read_table

QUOTE_FIELDS_VIEW = "stock_quote_fields"

QUOTE_FIELDS_QUERY = f"SELECT quote_id, code, name, rise, fall, rebound FROM {QUOTE_FIELDS_VIEW}"


def quote_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Code, name and the rise, fall and rebound percent texts of every quote line.

    The positional fields are registered as a view and selected with SQL;
    the values stay text exactly as written ('3.25%', '--'), NULL where a
    short line lacks the field.
    """
    parse_stock_quotes(read_table(spark, folder, "stock_quotes")).createOrReplaceTempView(QUOTE_FIELDS_VIEW)
    return spark.sql(QUOTE_FIELDS_QUERY)


def stock_rise_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock code, the number of quotes, the largest rise and the largest fall.

    Falls carry a minus sign, so the largest is the lowest value. Texts that
    are no percent number ('--') are skipped.
    """
    quotes = parse_stock_quotes(read_table(spark, folder, "stock_quotes"))
    return quotes.groupBy("code").agg(
        F.count(F.lit(1)).alias("quotes"), F.max(_percent("rise")).alias("max_rise"), F.min(_percent("fall")).alias("max_fall"))


def _percent(text: str) -> Column:
    """The number of a text such as '3.25%' or '-2.1%', else NULL."""
    return F.regexp_extract(text, r"^(-?[0-9]+(?:\.[0-9]{1,2})?)%\z", 1).try_cast("decimal(18,2)")


# ---------------------------------------------------------------- reference SQL (DuckDB)

QUOTE_FIELDS_SQL = """WITH f AS (SELECT quote_id, string_split(line, chr(9)) AS p FROM stock_quotes)
SELECT quote_id, p[1] AS code, p[2] AS name, p[8] AS rise, p[9] AS fall, p[10] AS rebound FROM f"""

STOCK_RISE_SUMMARY_SQL = r"""WITH f AS (SELECT string_split(line, chr(9)) AS p FROM stock_quotes),
v AS (SELECT p[1] AS code,
             CASE WHEN regexp_full_match(p[8], '-?[0-9]+(\.[0-9]{1,2})?%') THEN CAST(rtrim(p[8], '%') AS DECIMAL(18,2)) END AS rise,
             CASE WHEN regexp_full_match(p[9], '-?[0-9]+(\.[0-9]{1,2})?%') THEN CAST(rtrim(p[9], '%') AS DECIMAL(18,2)) END AS fall
      FROM f)
SELECT code, count(*) AS quotes, max(rise) AS max_rise, min(fall) AS max_fall FROM v GROUP BY code"""
