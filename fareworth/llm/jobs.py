"""Runnable text jobs over the tables of a data folder.

Every job takes (spark, data_dir) and returns a DataFrame. Jobs that need a
vocabulary read it from the folder named by TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.llm import (
    bpe, languages, lexical, line_rules, mixing, neighbours, personal_data, secrets, similar_texts, suffix_tree, token_files,
)
from fareworth.llm.common import count_kind, joined_spans, table
from fareworth.session import shared_path

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mixture in which large sources weigh less than their size: documents repeated and shuffled."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = vocabulary(RANKS)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode_texts(docs, ranks), ranks)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is for testing."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.train_model(docs.where(~held_out))
    labels = languages.label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return labels.select("doc_id", "held_out", "lang_pred", "score", F.size("lang_spans").alias("n_spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of known formats and of revealing words."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.FORMATS))
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.FORMATS),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether quality rules keep it."""
    return line_rules.apply_line_rules(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their word triples."""
    return similar_texts.link_texts(table(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and report each as read back from them."""
    path = shared_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), vocabulary(TOKENIZER), path, END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of known formats and of random-looking strings."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.FORMATS))
    return found.select("doc_id", *(count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in secrets.FORMATS),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find evaluation texts in the corpus."""
    return lexical.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by word sequences learned from nine tenths of them; the rest is for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = suffix_tree.score_texts(table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
