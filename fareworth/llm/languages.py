"""Language identification of mixed-language text.

Every word gets a log-likelihood under each language from its letter triples.
The script of a word rules out the languages that aren't written in it. A
Viterbi pass over the words of a text, with a penalty for each change of
language, then labels spans; the language with the most letters labels the text.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareworth.llm.common import SPAN_ARROW, SPAN_TYPE, text_slices
from fareworth.session import ship_package

UNKNOWN = "und"
SEED = 17
# About so many labelled documents are read for training.
TRAIN_DOCS = 20_000
TRIPLES = 1 << 16
# Bytes of text worked on at once: each takes some fifty bytes of memory.
SLICE_CHARS = 2_000_000
SWITCH_PENALTY = 12.0
RULED_OUT = -50.0
# A language is written in a script if the script has this share of its letters.
LEAST_SHARE = 0.001

# First code point of each range and the script of its letters; 0 has any other letters.
SCRIPTS = ("other", "latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "georgian",
           "hangul", "kana", "han")
RANGES = ((0x0000, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
          (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
          (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
          (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"),
          (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
          (0xFB00, "latin"), (0xFB07, "other"), (0x20000, "han"), (0x32000, "other"))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log-likelihoods of letter triples by language, and scripts by language."""

    languages: tuple[str, ...]
    scores: np.ndarray
    written_in: np.ndarray


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: 1 + the number of its script if it is a letter, else 0; and its lower case."""
    points = range(0x110000)
    alpha = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
    starts = np.array([start for start, _ in RANGES])
    scripts = np.array([SCRIPTS.index(name) for _, name in RANGES])
    script = scripts[np.searchsorted(starts, np.arange(len(points)), "right") - 1] + 1
    lower = np.arange(len(points), dtype=np.uint32)
    for c in np.flatnonzero(alpha).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return np.where(alpha, script, 0).astype(np.uint8), lower


@dataclass
class Words:
    """The words of several texts: their text, start, end and script, and the triples of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    triples: np.ndarray
    first_triple: np.ndarray


def find_words(texts: Sequence[str]) -> Words:
    """Runs of letters, and the hashed letter triples in each, with the word's edges as letters."""
    script_of, lower = _letters()
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    script = script_of[codes]
    letter = script > 0
    low = np.where(letter, lower[codes], 0)
    before = np.concatenate([[False], letter[:-1]])
    begins, ends = np.flatnonzero(letter & ~before), np.flatnonzero(before & ~letter)
    one = np.concatenate([[0], low[:-1]]).astype(np.uint32)
    two = np.where(one > 0, np.concatenate([[0, 0], low[:-2]])[:len(low)], 0).astype(np.uint32)
    at = np.flatnonzero(letter | before)
    mixed = (low[at] * np.uint32(2654435761)) ^ (one[at] * np.uint32(2246822519)) ^ (two[at] * np.uint32(3266489917))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(668265263)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.cumsum(sizes) - sizes
    text = np.searchsorted(first, begins, "right") - 1
    return Words(text, begins - first[text], ends - first[text], script[begins] - 1,
                 mixed >> np.uint32(16), np.searchsorted(at, begins))


def train_model(labelled: DataFrame, max_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Count letter triples by language over about ``max_docs`` rows with text and lang.

    Rows are sampled by a hash of their text; rows without text or lang are
    skipped. Without any row, the model knows no language.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, max_docs / max(1, labelled.select("lang").where("lang is not null").count()))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(SEED), "text"), F.lit(1_000_000)) < round(share * 1_000_000))

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_CHARS):
                langs = np.array(part.column("lang").to_pylist())
                words = find_words(part.column("text").to_pylist())
                sizes = np.diff(np.append(words.first_triple, len(words.triples)))
                for lang in np.unique(langs):
                    mine = (langs == lang)[words.text]
                    n = np.bincount(np.concatenate([words.triples[np.repeat(mine, sizes)],
                                                    TRIPLES + words.script[mine].astype(np.uint32)]))
                    at = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(lang)] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())],
                        names=["lang", "slot", "n"])

    # One row per language and slot: the size depends on the number of languages only.
    counts = (sample.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot")
              .agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((TRIPLES + len(SCRIPTS), len(languages)))
    table[counts["slot"].to_numpy(int), [languages.index(x) for x in counts["lang"]]] = counts["n"].to_numpy(float)
    triples, scripts = table[:TRIPLES] + 0.5, table[TRIPLES:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         scripts >= LEAST_SHARE * np.maximum(scripts.sum(axis=0), 1))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word under each language, relative to the best one."""
    scores = np.add.reduceat(model.scores[words.triples], words.first_triple, axis=0)
    candidates = model.written_in[words.script]
    # Nothing is known about a script without languages: all stay equal.
    scores[~candidates.any(axis=1)] = 0
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(candidates | ~candidates.any(axis=1, keepdims=True), np.maximum(scores, RULED_OUT), 2 * RULED_OUT)


def best_path(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for many texts at once.

    ``first`` and ``sizes`` give the place and the number of the words of each
    text. The texts are worked on side by side, one word of each in a step.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = scores[first]
    for step in range(1, longest):
        at = first[:active[step]] + step
        now = total[:active[step]]
        best = now.argmax(axis=1)
        moved = now[np.arange(len(now)), best][:, None] - penalty
        switch = moved > now
        came[at] = np.where(switch, best[:, None], own)
        total[:active[step]] = np.where(switch, moved, now) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        at = first[:active[step]] + step
        path[at] = state[:active[step]]
        state[:active[step]] = came[at, state[:active[step]]]
    return path


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add lang_pred, score and lang_spans to documents with a ``text`` column.

    ``lang_pred`` has the most letters, ``score`` is its share of them, and
    ``lang_spans`` lists runs of words of one language. A text that is null or
    has no letter gets ``und`` with score 0 and no spans, as do all if the
    model knows no language. Input columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    new = T._parse_datatype_string(f"lang_pred string, score double, lang_spans {SPAN_TYPE}").fields
    docs = docs.select(*(c for c in docs.columns if c not in {f.name for f in new}))

    def label(batches):
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_CHARS):
                labels = _label([t or "" for t in part.column("text").to_pylist()], model, penalty)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(labels[0], pa.string()), pa.array(labels[1], pa.float64()),
                     pa.array(labels[2], SPAN_ARROW)], names=[*part.schema.names, *(f.name for f in new)])

    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, *new]))


def _label(texts: list[str], model: LanguageModel, penalty: float) -> tuple[list, list, list]:
    names, shares, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    words = find_words(texts)
    if not len(words.text) or not model.languages:
        return names, shares, spans
    found, first, sizes = np.unique(words.text, return_index=True, return_counts=True)
    path = best_path(word_scores(words, model), first, sizes, penalty)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (words.text, path), words.end - words.start)
    best = letters.argmax(axis=1)
    for i in found.tolist():
        names[i], shares[i] = model.languages[best[i]], float(letters[i, best[i]] / letters[i].sum())
    starts = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(path, prepend=-1))
    ends = np.append(starts[1:], len(path)) - 1
    for i, k, a, b in zip(words.text[starts].tolist(), path[starts].tolist(), words.start[starts].tolist(),
                          words.end[ends].tolist()):
        spans[i].append({"kind": model.languages[k], "start": a, "end": b})
    return names, shares, spans
