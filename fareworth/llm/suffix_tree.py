"""Scores of texts under a probabilistic suffix tree over words.

The next word depends on the longest kept context: none, the last word, or the
last two. A context is kept if its next words differ from those of its shorter
suffix, by the likelihood of each occurrence under all others. Its distribution
is smoothed with that of its suffix.

Documents are handled in slices of some megabytes. A slice sends each distinct
word sequence once, with its count, to the task that adds up that sequence,
and gets the total back. So a word costs a slice one row, however frequent.
Contexts are at least one in ``CONTEXTS`` words, which bounds their number;
the sequences counted after them grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareworth.llm.common import lowered_words, mixed, text_slices, word_hashes, written
from fareworth.session import ship_package

DEPTH = 2
CONTEXTS = 1 << 17
# Least mean gain in log-likelihood, per occurrence, of a context that is kept.
LEAST_GAIN = 0.02
# What an unknown word counts.
UNSEEN = 0.1

SLICE_CHARS = 6_000_000
BUCKET_TOKENS = 1_000_000

SPACES = bytes([32, *range(9, 14)])
END = np.uint64(0x9E3779B97F4A7C15)

SLICES = ("slice long, ids array<long>, learn array<boolean>, ends array<long>, n_words long, words binary, codes binary, "
          "n_learn long")
_ASKED = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()),
                    ("counts", pa.binary())])
_TOTALS = pa.schema([("slice", pa.int64()), ("bucket", pa.int32()), ("known", pa.int64()), ("size", pa.int64()),
                     ("keys", pa.binary()), ("totals", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def packed(values: np.ndarray) -> bytes:
    """An integer array in few bytes: first bytes of all values together, then the second ones, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` values of a ``packed`` array."""
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(kind).ravel()


@dataclass
class Contexts:
    """Frequent contexts of one length: sorted keys, occurrences, distinct next words, and which are kept."""

    keys: np.ndarray
    seen: np.ndarray
    followers: np.ndarray | None = None
    kept: np.ndarray | None = None


class Slice:
    """Some documents as codes of their words, each ended by a word of its own."""

    def __init__(self, row: dict):
        self.ids, self.learn, self.ends = row["ids"], np.array(row["learn"], bool), np.array(row["ends"], np.int64)
        self.words = unpacked(row["words"], row["n_words"], np.uint64)
        self.codes = unpacked(row["codes"], row["ends"][-1], np.int32)
        self.sizes = np.diff(self.ends, prepend=0)
        self.learned = np.repeat(self.learn, self.sizes)
        self.totals = [np.concatenate([np.zeros(0, np.int64), *(unpacked(t["totals"], t["size"], np.int64) for t in
                                                                row["answers"] if t["depth"] == d)])
                       for d in range(DEPTH + 1)] if "answers" in row else []

    def sequences(self, contexts: list[Contexts]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each context length: places of tokens after a frequent context, that context, and the distinct
        sequences of context and token as sorted keys, with the place of every token's own among them."""
        order = np.argsort(self.words)
        keys, own = self.words[order], np.empty(len(order), np.int64)
        own[order] = np.arange(len(order))
        own = own[self.codes]
        at = np.arange(len(self.codes))
        yield at, None, keys, own
        place = at - np.repeat(self.ends - self.sizes, self.sizes)
        for depth, known in enumerate(contexts, 1):
            # A context is the sequence found one place before; the suffix of a frequent one is frequent, too.
            context = np.searchsorted(known.keys, keys)
            context[context == len(known.keys)] = 0
            context = np.append(np.where(known.keys[context] == keys, context, -1) if len(known.keys) else
                                np.full(len(keys), -1), -1)
            after = np.empty(len(own), np.int64)
            after[1:] = context[own[:-1]]
            after[place < depth] = -1
            at = np.flatnonzero(after >= 0)
            longer = mixed(keys[own[at - 1]] * np.uint64(0xD6E8FEB86659FD93) + self.words[self.codes[at]])
            keys, found = np.unique(longer, return_inverse=True)
            own = np.full(len(own), len(keys))
            own[at] = found
            yield at, after[at], keys, found

    def probabilities(self, contexts: list[Contexts], tokens: int, distinct: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each context length: places, contexts, totals, and probability of every token, smoothed."""
        p = None
        for depth, (at, context, _, place) in enumerate(self.sequences(contexts)):
            count = self.totals[depth][place]
            if not depth:
                p = (count + UNSEEN) / (tokens + UNSEEN * (distinct + 1))
            elif contexts[depth - 1].followers is not None:
                known = contexts[depth - 1]
                kinds = known.followers[context]
                p = p.copy()
                p[at] = (count + kinds * p[at]) / (known.seen[context] + kinds)
            yield at, context, count, p


def cut_slices(docs: DataFrame) -> DataFrame:
    """Documents (id, text, learn) as slices of coded words."""
    def code(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_CHARS):
                sizes, codes, words = lowered_words(part.column("text"), SPACES)
                ends = np.cumsum(sizes + 1)
                tokens = np.full(len(codes) + len(sizes), len(words), np.int32)
                inside = np.ones(len(tokens), bool)
                inside[ends - 1] = False
                tokens[inside] = codes
                learn = part.column("learn").to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"slice": number, "ids": part.column("id").to_pylist(), "learn": learn, "ends": ends.tolist(),
                      "n_words": len(words) + 1, "words": packed(np.append(word_hashes(words).view(np.uint64), END)),
                      "codes": packed(tokens),
                      "n_learn": int((sizes + 1)[np.array(learn, bool)].sum())}], schema=schema)
                number += 1

    schema = pa.schema([("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                        ("ends", pa.list_(pa.int64())), ("n_words", pa.int64()), ("words", pa.binary()), ("codes", pa.binary()), ("n_learn", pa.int64())])
    return docs.mapInArrow(code, SLICES)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Slice]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row["slice"], Slice(row)


def count_sequences(slices: DataFrame, contexts: list[Contexts], buckets: int, least: float) -> DataFrame:
    """Totals over the learned documents of all sequences that follow the longest ``contexts``.

    A row with the totals of each slice and bucket, in order of the slice's
    keys; and for each bucket, with a null slice, the number of sequences known
    and those that occur ``least`` times or more.
    """
    def ask(batches):
        for number, part in _slices(batches):
            *_, (at, _, keys, place) = part.sequences(contexts)
            counts = np.bincount(place, part.learned[at], len(keys)).astype(np.int64)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            filled, starts = np.unique(bucket, return_index=True)
            for b, start, end in zip(filled.tolist(), starts, np.append(starts[1:], len(keys))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([number]), pa.array([end - start], pa.int64()),
                     pa.array([packed(keys[start:end])], pa.binary()),
                     pa.array([packed(counts[start:end])], pa.binary())], schema=_ASKED)

    def add(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        asked, counts = (np.concatenate([unpacked(x, n, kind) for x, n in zip(table.column(c).to_pylist(), sizes)])
                         for c, kind in (("keys", np.uint64), ("counts", np.int64)))
        keys, place = np.unique(asked, return_inverse=True)
        totals = np.bincount(place, counts, len(keys)).astype(np.int64)
        often = totals >= least
        answers = [packed(totals[part]) for part in np.split(place, np.cumsum(sizes)[:-1])]
        n = len(answers) + 1
        return pa.table([pa.array([*table.column("slice").to_pylist(), None], pa.int64()),
                         pa.array([table.column("bucket")[0].as_py()] * n, pa.int32()),
                         pa.array([0] * (n - 1) + [int((totals > 0).sum())], pa.int64()),
                         pa.array([*sizes, int(often.sum())], pa.int64()),
                         pa.array([None] * (n - 1) + [packed(keys[often])], pa.binary()),
                         pa.array([*answers, packed(totals[often])], pa.binary())], schema=_TOTALS)

    return (slices.mapInArrow(ask, "bucket int, slice long, size long, keys binary, counts binary").groupBy("bucket")
            .applyInArrow(add, "slice long, bucket int, known long, size long, keys binary, totals binary"))


def _per_context(slices: DataFrame, contexts: list[Contexts], measure) -> list[np.ndarray]:
    """Sums over all learned tokens of ``measure``, for each context of each length."""
    def collect(batches):
        sums = [np.zeros(len(c.keys)) for c in contexts]
        for _, part in _slices(batches):
            for depth, context, values in measure(part):
                sums[depth - 1] += np.bincount(context, values, len(sums[depth - 1]))
        for depth, values in enumerate(sums):
            some = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), depth, np.int32)), pa.array(some),
                                              pa.array(values[some])], names=["depth", "context", "value"])

    rows = (slices.mapInArrow(collect, "depth int, context long, value double")
            .groupBy("depth", "context").agg(F.sum("value").alias("value")).toArrow())
    depth, context, value = (rows.column(c).to_numpy() for c in ("depth", "context", "value"))
    sums = [np.zeros(len(c.keys)) for c in contexts]
    for d, total in enumerate(sums):
        total[context[depth == d]] = value[depth == d]
    return sums


def score_texts(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """Log10 probability of every document (doc_id, text), learned from those where the column ``learn`` is true.

    Tokens are the words between ASCII white space, with A-Z made lower-case,
    and one end for each document, so a null or empty text has one token.
    Columns: doc_id, learn, n_tokens, n_known (tokens seen in learning),
    train_tokens, base_score (by single words) and score (by the tree).
    Repeated rows get a result each. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    slices = written(cut_slices(docs.select(F.col("doc_id").cast("long").alias("id"), "text",
                                            F.coalesce(learn, F.lit(False)).alias("learn"))), "slices")
    tokens, everything = slices.agg(F.coalesce(F.sum("n_learn"), F.lit(0)), F.coalesce(
        F.sum(F.element_at("ends", -1)), F.lit(0))).first()
    buckets, least = max(1, math.ceil(everything / BUCKET_TOKENS)), max(2.0, tokens / CONTEXTS)
    contexts, answers, distinct = [], None, 0
    for depth in range(DEPTH + 1):
        totals = written(count_sequences(slices, contexts, buckets, least), "sequence-totals")
        answer = totals.where("slice is not null").select("slice", F.lit(depth).alias("depth"), "bucket", "size", "totals")
        answers = answer if answers is None else answers.unionByName(answer)
        # At most CONTEXTS sequences are so frequent.
        found = totals.where("slice is null").select("known", "size", "keys", "totals").collect()
        distinct = distinct or sum(r["known"] for r in found)
        keys, seen = (np.concatenate([np.zeros(0, kind), *(unpacked(r[c], r["size"], kind) for r in found)])
                      for c, kind in (("keys", np.uint64), ("totals", np.int64)))
        order = np.argsort(keys)
        contexts.append(Contexts(keys[order], seen[order]))
    contexts.pop()
    counted = written(slices.join(answers.groupBy("slice").agg(F.array_sort(F.collect_list(
        F.struct("depth", "bucket", "size", "totals"))).alias("answers")), "slice"), "counted-slices")

    def followers(part: Slice) -> Iterator[tuple]:
        for depth, (at, context, count, _) in enumerate(part.probabilities(contexts, tokens, distinct)):
            if depth:
                learned = part.learned[at]
                yield depth, context[learned], 1 / count[learned]

    def gains(part: Slice) -> Iterator[tuple]:
        shorter = None
        for depth, (at, context, count, p) in enumerate(part.probabilities(contexts, tokens, distinct)):
            if depth:
                learned = part.learned[at]
                at, context, count = at[learned], context[learned], count[learned]
                known = contexts[depth - 1]
                kinds = known.followers[context] - (count == 1)
                others = (count - 1 + kinds * shorter[at]) / (known.seen[context] - 1 + kinds)
                yield depth, context, np.log(others / shorter[at])
            shorter = p

    for known, kinds in zip(contexts, _per_context(counted, contexts, followers)):
        known.followers = np.rint(kinds)
    for known, gain in zip(contexts, _per_context(counted, contexts, gains)):
        known.kept = gain >= LEAST_GAIN * known.seen

    def score(batches):
        for _, part in _slices(batches):
            for depth, (at, context, count, p) in enumerate(part.probabilities(contexts, tokens, distinct)):
                if not depth:
                    base, best, seen = np.log10(p), p.copy(), count > 0
                else:
                    at = at[contexts[depth - 1].kept[context]]
                    best[at] = p[at]
            starts = part.ends - part.sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.ids, pa.int64()), pa.array(part.learn), pa.array(part.sizes),
                 pa.array(np.add.reduceat(seen, starts, dtype=np.int64)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(np.log10(best), starts))], schema=_SCORES)

    return (counted.mapInArrow(score, "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
