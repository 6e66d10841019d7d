"""Reading the landed raw tables under fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark import schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet file or folder; with a schema, columns are read under exactly that schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_orders"), schemas.RAW_ORDERS)


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_customers"), schemas.RAW_CUSTOMERS)


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_products"), schemas.RAW_PRODUCTS)


def raw_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_order_lines"), schemas.RAW_ORDER_LINES)


def raw_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_customer_changes"), schemas.RAW_CUSTOMER_CHANGES)
