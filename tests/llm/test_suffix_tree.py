"""Suffix-tree scores against a plain calculation, and on held-out documents."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareworth.llm import suffix_tree


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w] + ["</>"]


def plain_scores(docs, depth=2):
    """Base score and tree score of each (text, learn)."""
    texts = [(words_of(text), learn) for text, learn in docs]
    n = sum(len(w) for w, learn in texts if learn)
    counts = [Counter(tuple(w[i - d:i + 1]) for w, learn in texts if learn for i in range(d, len(w))) for d in range(depth + 1)]
    often = [{c for c, k in counts[d].items() if k >= max(2, n / suffix_tree.CONTEXTS)} for d in range(depth)]
    kinds = [Counter(c[:-1] for c in counts[d + 1]) for d in range(depth)]
    base = lambda w: (counts[0][w,] + 0.1) / (n + 0.1 * (len(counts[0]) + 1))

    def chain(words, i):
        p = [base(words[i])]
        for d in range(1, depth + 1):
            context = tuple(words[i - d:i])
            if i < d or context not in often[d - 1]:
                break
            t = kinds[d - 1][context]
            p.append((counts[d][(*context, words[i])] + t * p[-1]) / (counts[d - 1][context] + t))
        return p

    gain = Counter()
    for words, learn in texts:
        for i in range(len(words) if learn else 0):
            p = chain(words, i)
            for d in range(1, len(p)):
                context = tuple(words[i - d:i])
                k = counts[d][(*context, words[i])]
                t = kinds[d - 1][context] - (k == 1)
                gain[context] += math.log((k - 1 + t * p[d - 1]) / (counts[d - 1][context] - 1 + t) / p[d - 1])
    kept = {c for c, g in gain.items() if g >= suffix_tree.LEAST_GAIN * counts[len(c) - 1][c]}
    out = []
    for words, _ in texts:
        score = 0
        for i in range(len(words)):
            p = chain(words, i)
            score += math.log10(next(p[d] for d in reversed(range(len(p))) if not d or tuple(words[i - d:i]) in kept))
        out.append((sum(math.log10(base(w)) for w in words), score))
    return out, len(kept)


@pytest.mark.parametrize("chars, bucket", [(12_000_000, 1_000_000), (300, 100)])
def test_scores_equal_a_plain_calculation(spark, monkeypatch, chars, bucket):
    pick = random.Random(8)
    phrases = ["the cat sat on", "THE dog ran", "a b c d e", "日本 é", "x"]
    docs = [(" \t".join(pick.choices(phrases, k=pick.randrange(9))), pick.random() < 0.8) for _ in range(120)]
    docs += [(None, True), ("", False), ("\n\x0b ", True), ("unheard words", False), ("\x1cno space\xa0here", True),
             ("the cat " * 8_000, True), (docs[0][0], None)]
    monkeypatch.setattr(suffix_tree, "SLICE_CHARS", chars)
    monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", bucket)
    rows = spark.createDataFrame([(i, t, learn, 1.5) for i, (t, learn) in enumerate(docs)],
                                 "doc_id long, text string, learn boolean, score double").repartition(3)
    got = {r["doc_id"]: r for r in suffix_tree.score_texts(rows).collect()}
    want, kept = plain_scores(docs)
    assert kept > 10
    for i, (base, score) in enumerate(want):
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert got[i]["score"] == pytest.approx(score, rel=1e-9)
        assert got[i]["n_tokens"] == len(words_of(docs[i][0]))
    assert got[123]["n_known"] == 1 and got[121]["n_known"] == 1


def test_contexts_help_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).withColumn("learn", F.crc32(
        F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
    held_out = suffix_tree.score_texts(docs).where("not learn").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held_out[0] > held_out[1] + 0.1 * held_out[2]


def test_tables_without_rows_or_without_learning(spark):
    rows = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    assert suffix_tree.score_texts(rows.limit(0)).count() == 0
    only = suffix_tree.score_texts(rows).first()
    assert (only["n_tokens"], only["n_known"], only["train_tokens"], only["score"]) == (3, 0, 0, 0.0)
