"""Publishing log lines as keyless messages, to a topic or a file-stream folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.session import work_path
from linesight.sources.tables import read_table

MESSAGE_SCHEMA = "key string, value string"


def as_messages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(key, value) messages: key NULL, value the line exactly as written."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(line_col).alias("value"))


def publish_to_topic(lines: DataFrame, servers: str, topic: str, line_col: str = "line",
                     order_col: str | None = "msg_id") -> None:
    """Send every line as one keyless Kafka message (needs the Kafka connector)."""
    ordered = lines.orderBy(order_col) if order_col else lines
    (as_messages(ordered, line_col).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_to_folder(lines: DataFrame, folder: str, line_col: str = "line", order_col: str | None = "msg_id") -> None:
    """Append every line as one JSON message to a folder a file stream can read.

    Rows are range-partitioned by ``order_col``, so file order follows it.
    The NULL key is omitted from the JSON and reads back as NULL.
    """
    ordered = lines.orderBy(order_col) if order_col else lines
    as_messages(ordered, line_col).write.mode("append").json(folder)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).json(folder)


def publish_order_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the order log's lines to a file-stream folder and read the messages back."""
    out = target or work_path(spark, "order_messages")
    publish_to_folder(read_table(spark, folder, "order_log"), out)
    return read_messages(spark, out)
