"""Operators that keep their input's columns keep them whatever their names are."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.compression_rules import judge_quality
from tidemark.llm.licenses import find_licences
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.ngram_join import one_of_each_group
from tidemark.llm.quality import grade_documents, train_quality_model
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.toxicity import Grammar, score_toxicity

ODD_NAMES = ["meta.url", "a`b", "with space", "Score"]


def graded(df):
    return grade_documents(df, train_quality_model(df, df.select("doc_id", F.lit(1).alias("rating"))))


@pytest.mark.parametrize(
    "operator",
    [
        graded, judge_quality, find_licences, one_of_each_group, remove_repeated_passages,
        lambda df: score_toxicity(df, Grammar({"idiot": 5.0})),
        lambda df: extract_main_text(df.withColumnRenamed("text", "html").withColumnRenamed("doc_id", "page_id")),
    ],
    ids=["quality", "rules", "licences", "groups", "passages", "toxicity", "pages"],
)
def test_odd_column_names(spark, operator):
    df = spark.createDataFrame([(1, "some text", "x", "y", "z", "s"), (2, None, None, None, None, None)], ["doc_id", "text", *ODD_NAMES])
    result = operator(df)
    assert {"meta.url", "a`b", "with space"} <= set(result.columns)
    assert sorted((r["meta.url"] or "") for r in result.collect()) == ["", "x"]
