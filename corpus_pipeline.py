"""From raw documents to training tokens, in five stages.

``STAGES`` lists name and function of each stage; a function takes
(spark, docs, sf_dir) and returns what the next one gets. Every stage's result
is written before the next begins, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.llm import bpe, languages, mixing, secrets, similar_texts
from fareworth.llm.common import table, written
from fareworth.llm.jobs import RANKS, vocabulary

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 4_000_000


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time, from now on in this session.

    Spark's default is 64 MB. Executor and worker each hold a batch several
    times over, and keep much of that memory for the stages that follow.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in the language where it is missing and can be learned."""
    small_batches(spark)
    labelled = languages.label_languages(docs, languages.train_model(docs))
    known = F.col("lang_pred") != languages.UNKNOWN
    return (labelled.where(known | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(*COLUMNS))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least 80 % of their runs of five words, keep the one of smallest id."""
    small_batches(spark)
    classes = similar_texts.link_texts(docs, n=5, percent=80)
    others = classes.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and other secrets in the texts by their kind."""
    small_batches(spark)
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that sources reach their target weights."""
    return mixing.mix_sources(docs).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, lang, source and token_ids."""
    small_batches(spark)
    return bpe.encode_texts(docs, vocabulary(RANKS)).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_similar),
    ("secret scans", remove_secrets),
    ("mixing sources", mix),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
