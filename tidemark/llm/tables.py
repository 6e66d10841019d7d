"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.storage import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """df written to the session's shared checkpoint folder and read back.

    Later steps then start from the files: nothing is computed twice, and a lost
    executor costs only its own running tasks.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_column_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator take a first argument with any column names.

    Names with dots or backticks can't be used in many places. The operator sees such columns
    under plain names, and its result has the given ones again.
    """

    @functools.wraps(operator)
    def with_plain_names(rows: DataFrame, *args: object, **options: object) -> DataFrame:
        plain = {f"__column_{i}": name for i, name in enumerate(rows.columns) if not re.fullmatch(r"\w+", name)}
        if not plain:
            return operator(rows, *args, **options)
        own = {name: new for new, name in plain.items()}
        result = operator(rows.toDF(*(own.get(name, name) for name in rows.columns)), *args, **options)
        return result.toDF(*(plain.get(name, name) for name in result.columns))

    return with_plain_names
