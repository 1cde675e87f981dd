"""Single stages of the corpus pipeline on small tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_copy_with_a_fifth_of_new_text_is_dropped(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [text, text + "".join(f" new{i}" for i in range(20)), " ".join(f"x{i}" for i in range(100))])
    assert {r["doc_id"] for r in corpus_pipeline.drop_similar(spark, docs, "").collect()} == {0, 2}


def test_texts_stay_when_no_language_can_be_learned(spark):
    docs = documents(spark, ["some clean text", None, "", "12 + 34", "\u4f60\u597d"])
    assert {(r["doc_id"], r["lang"]) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {
        (0, None), (4, None)}


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_language, corpus_pipeline.drop_similar,
                                   corpus_pipeline.remove_secrets, corpus_pipeline.tokenise])
def test_python_gets_a_few_megabytes_at_a_time(spark, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, documents(spark, ["some clean text"]), "")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
