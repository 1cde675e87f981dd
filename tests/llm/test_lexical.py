"""Ranked lexical search against a plain calculation."""

import math
import random
import re

import pytest

from fareworth.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_search(docs, items, k):
    counts = [(doc, TERM.findall(lowered(text))) for doc, text in docs]
    counts = [(doc, terms) for doc, terms in counts if terms]
    total, length = len(counts), sum(len(t) for _, t in counts)
    want = []
    for item, text in items:
        found = []
        terms = TERM.findall(lowered(text))
        df = {t: sum(t in words for _, words in counts) for t in set(terms)}
        for doc, words in counts:
            m, score = 75 + 25 * len(words) * total // length, 0
            for t in terms:
                if tf := words.count(t):
                    w = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                found.append((-score, doc))
        want += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(found)[:k])]
    return want


@pytest.mark.parametrize("leaf, shard, block", [(128, 1_000_000, 100_000), (2, 400, 12)])
def test_search_equals_a_plain_calculation(spark, monkeypatch, leaf, shard, block):
    monkeypatch.setattr(lexical, "LEAF", leaf)
    monkeypatch.setattr(lexical, "WAVE", 3 if leaf == 2 else 256)
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    pick = random.Random(4)
    words = ["The", "the", "a1", "Élan", "élan", "x_y", "日本", "b-c", "rare", "of", "İs", "K"] + [f"w{i}" for i in range(40)]
    say = lambda n: pick.choice([" ", "\n", ", "]).join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, say(pick.randrange(1, 60))) for i in range(300)]
    docs += [(i, "the rare élan of w7") for i in range(400, 440)]  # equal scores
    docs += [(500, None), (501, ""), (502, "-- !!"), (503, "w3 " * 20_000)]
    items = [(i, say(12)) for i in range(8)] + [(20, None), (21, "unheard"), (22, "the rare élan of w7"), (23, "!"), (24, "the " * 500)]
    pick.shuffle(docs)
    rows = spark.createDataFrame([(i, t, 5, 6) for i, t in docs], "doc_id long, text string, score int, n int").repartition(5)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = lexical.search(rows, asked, k=10).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == plain_search(docs, items, 10)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
