"""Landing files into the raw layer, and exporting tables as CSV."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.sources.storage import replace_table

NEVER_IN_TEXT = "\u0000"
ORDER_FILE_COLUMNS = [c for c in schemas.RAW_ORDER_COLUMNS if c not in ("source_file", "loaded_at")]


def read_landed(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Landed rows under a fixed schema: never inferred, nothing parsed or trimmed.

    CSV files must have a header matching the schema; an empty field is null and a
    quoted empty field ("") is empty text. Large CSV files are read by several tasks; only
    files whose fields contain line breaks need multi_line, which takes one task per file.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # An unquoted empty field is null; with the default null marker (empty text) a
        # quoted empty field would become null too, so the marker is a character that
        # never occurs in delivered text, and "" stays empty text.
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", NEVER_IN_TEXT)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .csv(path)
        )
    raise ValueError(f"unsupported landing format: {fmt}")


def read_landed_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order files as delivered (business columns only), with source_file and loaded_at.

    source_file is the name of the file a row came in; loaded_at is when the file
    landed (its modification time), so all rows of a file share it.
    """
    business = StructType([schemas.RAW_ORDERS[c] for c in ORDER_FILE_COLUMNS])
    df = read_landed(spark, path, business, "csv")
    return df.select(
        *ORDER_FILE_COLUMNS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    fmt: str = "parquet",
    load_log: str | None = None,
) -> tuple[DataFrame, int]:
    """Load landed files into a raw table, replacing its old contents.

    Returns the raw table as written and the number of rows read; with load_log, that
    count is also recorded there with the source, target and time of the load, one
    entry folder per load so that concurrent loads never share an output folder (read
    the log as load_log/*). Running again on the same files gives the same table,
    never a second copy.
    """
    replace_table(read_landed(spark, source, schema, fmt), target)
    written = spark.read.schema(schema).parquet(target)
    rows = written.count()
    if load_log is not None:
        spark.range(1).select(
            F.lit(source).alias("source"),
            F.lit(target).alias("target"),
            F.lit(rows).cast("long").alias("rows_read"),
            F.current_timestamp().alias("loaded_at"),
        ).write.parquet(os.path.join(load_log, f"entry-{uuid.uuid4().hex}"))
    return written, rows


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headed CSV in a fixed column order; null is an empty field, text with a comma or
    quote is quoted with quotes doubled, empty text is a quoted empty field, and white space
    stays. Read back with read_landed, multi_line if text may hold line breaks."""
    writer = df.select(*columns).write.mode("overwrite").option("header", True).option("nullValue", "").option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def orders_as_text(staged: DataFrame) -> DataFrame:
    """Staged orders as export text: dates yyyy-MM-dd, amounts with two decimals."""
    return staged.select(
        "order_id",
        "customer_id",
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        "status",
        F.col("total_amount").cast("decimal(18,2)").cast("string").alias("total_amount"),
        "currency",
        F.date_format("updated_at", "yyyy-MM-dd").alias("updated_at"),
    )


EXPORT_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "currency", "updated_at"]
