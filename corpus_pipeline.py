"""Preparing a document corpus for training, stage by stage.

Each stage takes (spark, documents so far, data folder) and returns a
DataFrame, which is written as Parquet and read again for the next one. All
but the last return the columns of ``documents``. Null and empty texts pass
through all stages; empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbooks.llm import bpe, decontamination, near_duplicates, pseudonyms, toxicity
from crewbooks.llm.queries import TOXIC, pseudonym_key, read
from crewbooks.llm.stored import stored

#: A benchmark item of so many words is no chance find in a text.
TELLING_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train(docs, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(f"toxicity < {TOXIC}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the lowest id."""
    gone = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of :data:`TELLING_WORDS` or more.
    Shorter ones, such as "Yes", stand in many texts that never saw a benchmark."""
    items = read(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(r"\S+")) >= TELLING_WORDS)
    found = decontamination.find_benchmark_items(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymise_documents(docs, pseudonym_key()).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the text ``decoded`` from them."""
    return bpe.encode_documents(docs, bpe.tokenizer_file(), decode=True, keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_items),
    ("personal_data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared
    work folder and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
