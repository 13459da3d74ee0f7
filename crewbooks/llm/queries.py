"""The text operators applied to the tables of a data folder.

Each function takes (spark, data_folder) and returns one row per document
(or match), with digests in place of long outputs.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbooks.llm import (
    bpe,
    decontamination,
    language_id,
    near_duplicates,
    pseudonyms,
    quality_rules,
    repeats,
    source_terms,
    text_scores,
    token_files,
    toxicity,
    whitening,
)
from crewbooks.session import work_dir
from crewbooks.sources.tables import table_path

#: From this score on a document counts as toxic.
TOXIC = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A text table with the columns it has."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, from which nothing is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text they decode to."""
    out = bpe.encode_documents(read(spark, data_dir, "documents"), bpe.tokenizer_file(), decode=True, keep=["doc_id"])
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more from earlier on,
    and a digest of what is left."""
    out = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared work folder and report
    each document's place and checksum as read back from them."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, bpe.tokenizer_file())
    return token_files.read_token_files(spark, path, with_ids=False)


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    return pseudonyms.pseudonymise_documents(read(spark, data_dir, "documents"), pseudonym_key(), keep=["doc_id", "text"])


def pseudonym_key() -> str:
    """The secret that pseudonyms depend on: PSEUDONYM_KEY, which links equal
    values across runs, or else a new random one, known to nobody, which links
    them within this run."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs.where(~held_out()), read(spark, data_dir, "labels").where(~held_out()))
    out = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return out.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt outside the held-out third."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    out = language_id.identify_languages(docs, language_id.train(docs.where(~held_out())), keep=["doc_id"])
    return out.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs by language."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's values on the leading components, scaled to unit variance."""
    out = whitening.whiten(read(spark, data_dir, "embeddings"))
    return out.withColumn("deviation", F.col("deviation").cast("long"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each language's sources differ."""
    return source_terms.audit_sources(read(spark, data_dir, "documents"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by models learnt outside a held-out seventh."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = text_scores.train(docs.where(~apart))
    out = text_scores.score_texts(docs, model, learnt=~apart)
    return out.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
