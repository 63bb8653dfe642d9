"""Word counts over free text lines.

Tokens follow single-space splitting with empty tokens kept (see
:func:`linesight.functions.text.word_tokens`). Counting is a native
aggregation with map-side combining; the global position of each word is
assigned by a distributed sort, not a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.text import explode_words
from linesight.operators.heavy_hitters import frequent_items
from linesight.operators.ranking import number_rows
from linesight.session import work_path
from linesight.sources.files import write_tuple_text
from linesight.sources.tables import read_table


def words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every text line."""
    return explode_words(read_table(spark, folder, "text_lines"), "value", "word")


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    return number_rows(count_words(words(spark, folder)), [F.desc("counts"), F.asc("word")])


def word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Words with their counts, most frequent first, also written as '(word,counts)' text."""
    result = word_count_table(spark, folder)
    write_tuple_text(result, ["word", "counts"], out or work_path(spark, "word_count"), order=["position"])
    return result


def word_count_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Words with their counts, least frequent first."""
    return number_rows(count_words(words(spark, folder)), [F.asc("counts"), F.asc("word")])


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.001,
                     error: float = 0.0005) -> DataFrame:
    """Frequent words with estimated counts, without counting every word.

    Reports every word with at least ``support`` of all tokens and none
    below ``support - error``; estimates exceed true counts by at most
    ``error`` of all tokens.
    """
    found = frequent_items(words(spark, folder), "word", support, error)
    return found.select(F.col("item").alias("word"), F.col("estimate").cast("bigint").alias("counts"))


_TOKENS = r"""
tokens AS (
  SELECT unnest(CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
),
counts AS (SELECT word, count(*) AS counts FROM tokens GROUP BY word)"""

WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT word, counts, row_number() OVER (ORDER BY counts DESC, word) AS position FROM counts"""

WORD_COUNT_ASCENDING_SQL = f"""WITH {_TOKENS}
SELECT word, counts, row_number() OVER (ORDER BY counts, word) AS position FROM counts"""
