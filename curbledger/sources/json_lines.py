"""Read and write feed records as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from curbledger.operators.conform import parse_records
from curbledger.schemas import SOURCE_FIELDS

_NON_BLANK_PATTERN = r"[^ \t\r\n]"


def write_json_lines(feed: DataFrame, folder: str) -> None:
    """Write non-blank payloads to a new ``folder``, one per line."""
    lines = feed.filter(col("payload").rlike(_NON_BLANK_PATTERN))
    lines.select(regexp_replace("payload", r"[\r\n]", " ")).write.text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line into one row of source fields, keeping malformed lines in ``corrupt_line``.

    Spark's JSON reader would explode an array into multiple rows and ignore trailing text, so
    the files are read as text and parsed strictly.
    """
    records = parse_records(
        spark.read.text(folder).select(col("value").alias("payload"))
    )
    corrupt_line = when(~col("is_record"), col("payload"))
    return records.select(*SOURCE_FIELDS, corrupt_line.alias("corrupt_line"))
