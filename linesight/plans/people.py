"""Person records: typed parsing, multi-key sorting, positional pairing, CSV scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.operators.parsing import parse_people
from linesight.operators.ranking import number_rows
from linesight.operators.zip import zip_by_position as zip_frames
from linesight.session import work_path
from linesight.sources.tables import read_table


def people(spark: SparkSession, folder: str) -> DataFrame:
    """(row_no, id, name, age, fv) of every person line."""
    return parse_people(read_table(spark, folder, "people"))


def parse_people_report(spark: SparkSession, folder: str) -> DataFrame:
    return people(spark, folder)


def people_sort(spark: SparkSession, folder: str) -> DataFrame:
    """People by score descending, then age ascending, then row_no; NULLs last."""
    order = [F.desc_nulls_last("fv"), F.asc_nulls_last("age"), F.asc("row_no")]
    return number_rows(people(spark, folder), order)


def zip_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the i-th line by ascending row_no with the i-th by descending row_no."""
    lines = read_table(spark, folder, "people").select("row_no", "line")
    paired = zip_frames(lines, lines, [F.asc("row_no")], [F.desc("row_no")])
    return paired.select("position", F.col("left_line"), F.col("right_line"))


def scan_people_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Person lines written as a headerless text file, read back as CSV strings.

    Fields after the fourth are dropped; missing or empty fields are NULL and
    quotes around a whole field are removed. The lines are parsed as text,
    since the CSV reader would skip blank ones.
    """
    target = path or work_path(spark, "people_csv")
    read_table(spark, folder, "people").select(F.col("line").alias("value")).write.mode("overwrite").text(target)
    schema = "_c0 string, _c1 string, _c2 string, _c3 string"
    rows = spark.read.text(target).select(F.from_csv("value", schema).alias("row"))
    return rows.select("row.*")


PARSE_PEOPLE_SQL = r"""WITH pieces AS (SELECT row_no, string_split(line, ',') AS p FROM people)
SELECT row_no,
       CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id,
       p[2] AS name,
       CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS age,
       CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[4] AS DOUBLE) END AS fv
FROM pieces"""

PEOPLE_SORT_SQL = f"""WITH parsed AS ({PARSE_PEOPLE_SQL})
SELECT *, row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, row_no) AS position FROM parsed"""

ZIP_BY_POSITION_SQL = """WITH l AS (SELECT line, row_number() OVER (ORDER BY row_no) AS position FROM people),
r AS (SELECT line, row_number() OVER (ORDER BY row_no DESC) AS position FROM people)
SELECT l.position, l.line AS left_line, r.line AS right_line FROM l JOIN r USING (position)"""
