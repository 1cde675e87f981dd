"""Languages, mixing, chat formatting and nearest neighbours."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareworth.llm import chat, components, languages, mixing, neighbours


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.train_model(docs.where(~held_out))
    labelled = languages.label_languages(docs.where(held_out), model)
    assert labelled.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_spans_of_mixed_text_and_odd_rows(spark):
    # Made up for the test: two "languages" with letters of their own, and one in another script.
    pick = random.Random(3)
    speak = {"xa": "abcd", "xb": "efgh", "xc": "абвг"}

    def say(lang, n):
        return " ".join("".join(pick.choices(speak[lang], k=6)) for _ in range(n))

    train = spark.createDataFrame([(say(lang, 40), lang) for lang in speak for _ in range(20)] + [(None, "xa"), ("abc", None)],
                                  "text string, lang string")
    model = languages.train_model(train)
    assert model.languages == ("xa", "xb", "xc")
    first, second = say("xa", 12), say("xb", 8)
    texts = [f"{first}. {second}!", say("xc", 3), None, "", "123 ... !!", "x" * 50_000, "日本語"]
    rows = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in languages.label_languages(rows, model).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[0]["lang_spans"]] == [
        ("xa", 0, len(first)), ("xb", len(first) + 2, len(first) + 2 + len(second))]
    assert got[0]["lang_pred"] == "xa" and got[0]["score"] == pytest.approx(0.6)
    assert got[1]["lang_pred"] == "xc"
    assert [got[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3
    assert got[5]["lang_pred"] in model.languages and got[6]["lang_pred"] in model.languages
    nothing = languages.train_model(train.limit(0))
    assert {r["lang_pred"] for r in languages.label_languages(rows, nothing).collect()} == {"und"}


def test_best_path_equals_all_paths():
    scores = np.random.default_rng(5).normal(0, 3, (13, 3))
    sizes = np.array([6, 1, 6])
    path = languages.best_path(scores, np.array([0, 6, 7]), sizes, penalty=2.0)
    for first, size in zip((0, 6, 7), sizes):
        def total(p):
            return sum(scores[first + i, k] for i, k in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(total(p) for p in itertools.product(range(3), repeat=int(size)))
        assert total(path[first:first + size].tolist()) == pytest.approx(best)


def test_mixture_meets_target_weights(spark):
    rows = [(i, "w" * 10, "big" if i % 10 else "small", 7) for i in range(20_000)]
    rows += [(None, None, None, 7), (1, "", "empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixing.mix_sources(docs, weights={"big": 0.5, "small": 0.5})
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert all(abs(n - 10_000) < 400 for n in counts.values())
    # Repetitions of the small source (mean 5) follow the Poisson distribution.
    times = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    times += [0] * (2_000 - len(times))
    assert np.mean(times) == pytest.approx(5, abs=0.2) and np.var(times) == pytest.approx(5, abs=0.6)
    order = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, weights={}).count() == 0


def fold(events):
    """The meaning of the events, one after another."""
    turns = {}
    for turn, kind, role, text in events:
        if kind == "message":
            turns[turn] = [role, text or ""]
        elif kind == "regenerate":
            turns = {t: m for t, m in turns.items() if t < turn} | {turn: [role, text or ""]}
        elif turn in turns:
            turns[turn][1] = (turns[turn][1] if kind == "delta" else "") + (text or "")
    return [tuple(turns[t]) for t in sorted(turns)]


def test_events_fold_render_and_read_back(spark):
    # Made up for the test: texts with control strings, escapes and line ends.
    pick = random.Random(11)
    pieces = ["</s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>", "&lt;", "&amp;lt;s>", "<", "[", "&", "ok é\n", "",
              None, "&#10;", "\\", "$1"]
    logs = {}
    for conv in range(40):
        events = []
        for turn in range(pick.randrange(1, 5)):
            role = ("user", "assistant")[turn % 2]
            events.append((turn, "message", role, pick.choice(pieces)))
            for _ in range(pick.randrange(4)):
                at = pick.randrange(turn + 1)
                events.append((at, pick.choice(["delta", "delta", "edit", "regenerate"]), ("user", "assistant")[at % 2],
                               pick.choice(pieces)))
        logs[conv] = events
    rows = [(conv, seq, *event) for conv, events in logs.items() for seq, event in enumerate(events)]
    rows.append((99, 0, 0, "delta", "user", "no message yet"))
    pick.shuffle(rows)
    log = spark.createDataFrame(rows, "conv_id long, seq long, turn long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(log))
    got = {r["conv_id"]: r for r in chat.read_back(rendered).collect()}
    assert set(got) == set(logs)
    for conv, events in logs.items():
        want = fold(events)
        assert [tuple(t) for t in got[conv]["turns"]] == want, events
        assert got[conv]["loss_text"] == "".join(text for role, text in want if role == "assistant")
    assert chat.render(chat.fold_events(log.limit(0))).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 130), (7, 7), (500, 400)]
    got = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 10 for i in range(10, 41))
    assert all(got[i] == 100 for i in range(100, 130))
    assert got[7] == got[130] == 7 and got[500] == got[400] == 400


def test_neighbours_reach_most_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 128)
    make = np.random.default_rng(2)
    vectors = make.normal(size=(900, 16)) * make.uniform(0.5, 2, (900, 1))
    vectors[600:700] = vectors[600]  # one common vector
    rows = [(i, [float(np.float32(x)) for x in v], "a") for i, v in enumerate(vectors)]
    rows += [(1000, None, "a"), (1005, [0.0] * 16, "a"), (1010, [float("nan")] * 16, "a"), (1015, [None] * 16, "a"),
             (1020, [1.0], "a"), (1025, [], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in neighbours.nearest(table, F.col("id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(np.float32).astype(float)
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for query, found in got.items():
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)).tolist() if i != query][:10]
        assert len(found) == 10 and query not in found
        hits += len(set(best) & set(found))
    assert hits >= 0.9 * 10 * len(got)
    few = {r["query_id"] for r in neighbours.nearest(table.where("vec_id in (0, 3)"), F.col("id") % 20 == 0).collect()}
    assert few == {0}
    assert neighbours.nearest(table.limit(0), F.col("id") % 20 == 0).count() == 0


def recall(spark, vectors, k=20):
    """Share of the true nearest rows that are found, over every twentieth row as a query."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("id") % 20 == 0, k=k).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for query in range(0, len(vectors), 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(got[query] & set(np.argsort(-scores)[:k].tolist()))
    return hits / (k * len(got))


def test_search_goes_on_until_no_node_is_new(spark):
    # On a ring, each step of the search gets only a little further.
    n = 400
    angle = 2 * np.pi * np.arange(n) / n
    ring = np.column_stack([np.cos(angle), np.sin(angle), np.ones(n), np.full(n, -np.inf)]).astype(np.float16)
    codes = [v.tobytes() for v in ring]
    graph = spark.createDataFrame(
        [(i, bytearray(codes[i]), [(i - 1) % n, (i + 1) % n], [1.0, 1.0], bytearray(codes[i - 1] + codes[(i + 1) % n]), [])
         for i in range(n)], neighbours.LISTS)
    found = neighbours.walk(graph.where("id = 200").select("id"), graph, 4, beam=15).collect()
    assert len(found) == 1 and set(found[0]["near"]) == set(range(193, 208))


def test_neighbours_of_slightly_more_rows_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 512)
    vectors = np.random.default_rng(3).normal(size=(640, 32)).astype(np.float32)
    assert recall(spark, vectors) >= 0.95


def test_short_near_copies_find_longer_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 256)
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(1500, 32)) * pick.uniform(0.2, 5, size=(1500, 1))
    # A group of 200 that are nearly equal and too short to be each other's largest inner products.
    vectors[::7][:200] = 0.01 * (vectors[0] / np.linalg.norm(vectors[0]) + 0.001 * pick.normal(size=(200, 32)))
    assert recall(spark, vectors.astype(np.float32)) >= 0.95


def test_one_longer_vector_does_not_displace_the_others(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(5, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("id") >= 4, k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(4, 3), (4, 2), (4, 1)]
