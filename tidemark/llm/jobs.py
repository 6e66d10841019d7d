"""Ready-to-run jobs over a folder of text tables, one per operator.

The folder holds documents (doc_id, text, lang, source), pages (page_id, url, html),
labels (doc_id, quality, toxic) and benchmark (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.compression_rules import judge_quality
from tidemark.llm.fingerprints import fingerprints_with_edits
from tidemark.llm.lexical_search import search_documents
from tidemark.llm.licenses import find_licences
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.mixing import mixture_sizes
from tidemark.llm.ngram_join import ngram_join
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import grade_documents, train_quality_model
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.tables import table
from tidemark.llm.toxicity import learn_grammar, score_toxicity

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").select("doc_id", F.col("quality").alias("rating"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is kept."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(documents, quality_ratings(spark, folder))
    return grade_documents(documents, model).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources by weight."""
    return mixture_sizes(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, keep_text=False).drop("text", "kept_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return ngram_join(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in as few training sequences as possible."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it passes the quality rules."""
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents is held out from learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(documents, learn_grammar(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints_with_edits(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with their places."""
    return find_licences(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
