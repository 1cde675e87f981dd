"""Ranked lexical search over sparse tables of range maxima.

Documents are dealt into shards of bounded size. In a shard, every term has a
posting list with a sparse table that gives the document of largest impact in
any range at once. For an item, the sum of its terms' maxima bounds the score
of all documents in an interval. The most promising intervals are split at
their document of largest impact, until no interval left can reach the best
scores found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareworth.llm.common import lowered_words, marked, membership_bits, text_slices, word_hashes, written
from fareworth.session import ship_package

# ASCII characters other than letters and digits end a term.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())

SHARD_POSTINGS = 1_000_000
BLOCK_TERMS = 100_000
# Intervals of up to this many documents are scored whole.
LEAF = 128
# Intervals that are split at once, most promising first.
WAVE = 256

_COUNTS = "id long, n long, terms array<long>, counts array<long>"
_ARROW_COUNTS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int64())),
                           ("counts", pa.list_(pa.int64()))])
_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def term_counts(rows: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """For rows of (id, text): number of terms, and hash and count of each distinct one.

    With ``marks``, a bitmap of ``membership_bits``, only terms marked there are
    listed; ``n`` counts all.
    """
    def count(batches):
        for batch in batches:
            for part in text_slices(batch):
                sizes, codes, words = lowered_words(part.column("text"), SEPARATORS)
                hashes = word_hashes(words)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                if marks is not None:
                    wanted = marked(hashes, marks)[codes]
                    owner, codes = owner[wanted], codes[wanted]
                pairs, counts = np.unique(owner * max(1, len(words)) + codes, return_counts=True)
                owner, codes = np.divmod(pairs, max(1, len(words)))
                ends = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(hashes[codes])),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], schema=_ARROW_COUNTS)
    return rows.mapInArrow(count, _COUNTS)


class Shard:
    """Posting lists of some documents, one after another, with a sparse table of range maxima."""

    def __init__(self, docs: pa.Table, total_docs: int, total_terms: int):
        terms, counts = (docs.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = np.diff(terms.offsets.to_numpy())
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        ids, lengths = docs.column("id").to_numpy(), docs.column("n").to_numpy()
        # Neighbours share their smallest term, so intervals hold documents of one language or topic.
        smallest = np.minimum.reduceat(terms, np.cumsum(sizes) - sizes)
        order = np.lexsort((ids, lengths, smallest))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        self.terms, codes = np.unique(terms, return_inverse=True)
        keys = codes * len(ids) + np.repeat(place, sizes)
        order = np.argsort(keys)
        self.keys, counts = keys[order], counts[order]
        self.docs = self.keys % len(ids)
        self.starts = np.searchsorted(self.keys, np.arange(len(self.terms) + 1) * len(ids))
        norm = 75 + 25 * lengths * total_docs // total_terms
        self.impact = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, sizes)[order])
        self.peaks = self._sparse_table()

    def _sparse_table(self) -> np.ndarray:
        """Row j, column i: place of the largest impact among the 2**j postings from i on."""
        n = len(self.keys)
        longest = int(np.diff(self.starts).max())
        table = np.empty((longest.bit_length(), n), np.int32)
        table[0] = np.arange(n)
        for j in range(1, len(table)):
            half = 1 << (j - 1)
            table[j] = table[j - 1]
            a, b = table[j - 1, :n - half], table[j - 1, half:]
            table[j, :n - half] = np.where(self.impact[b] > self.impact[a], b, a)
        return table

    def bounds(self, left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval the sum of the terms' maxima, and the document with the largest of them."""
        size = right - left
        level = np.frexp(np.maximum(size, 1))[1] - 1
        a = self.peaks[level, np.minimum(left, len(self.keys) - 1)]
        b = self.peaks[level, np.maximum(right - (1 << level), 0)]
        best = np.where(self.impact[b] > self.impact[a], b, a)
        value = np.where(size > 0, self.impact[best] * weights, 0)
        return value.sum(axis=1), self.docs[best[np.arange(len(best)), value.argmax(axis=1)]]

    def scores(self, left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of whole intervals that don't overlap."""
        size = (right - left).ravel()
        at = np.arange(size.sum()) + np.repeat(left.ravel() - np.cumsum(size) + size, size)
        value = self.impact[at] * np.repeat(np.broadcast_to(weights, left.shape).ravel(), size)
        docs, place = np.unique(self.docs[at], return_inverse=True)
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, place, value)
        return docs, total

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for weighted terms; equal scores go to smaller ids."""
        code = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = (self.terms[code] == terms) & (weights > 0)
        code, weights = code[known], weights[known]
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        if not len(code):
            return ids, scores
        low, high = np.array([0]), np.array([len(self.ids)])
        left, right = self.starts[code][None], self.starts[code + 1][None]
        bound, peak = self.bounds(left, right, weights)
        while True:
            # An interval that only equals the least score may still hold a smaller id.
            hope = np.flatnonzero(bound >= least)
            if not len(hope):
                return ids, scores
            if len(hope) > WAVE:
                hope = hope[np.argsort(-bound[hope], kind="stable")]
            now, later = hope[:WAVE], hope[WAVE:]
            small = high[now] - low[now] <= LEAF
            leaf, wide = now[small], now[~small]
            if len(leaf):
                docs, total = self.scores(left[leaf], right[leaf], weights)
                ids, scores = np.append(ids, self.ids[docs]), np.append(scores, total)
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
                if len(ids) == k:
                    least = max(1, scores[-1])
            at = peak[wide]
            key = code * len(self.ids) + at[:, None]
            a = np.searchsorted(self.keys, key)
            b = a + (self.keys[np.minimum(a, len(self.keys) - 1)] == key)
            new_left, new_right = np.concatenate([left[wide], a, b]), np.concatenate([a, b, right[wide]])
            new_bound, new_peak = self.bounds(new_left, new_right, weights)
            low = np.concatenate([low[later], low[wide], at, at + 1])
            high = np.concatenate([high[later], at, at + 1, high[wide]])
            left, right = np.concatenate([left[later], new_left]), np.concatenate([right[later], new_right])
            bound, peak = np.concatenate([bound[later], new_bound]), np.concatenate([peak[later], new_peak])


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Scores are BM25 in whole numbers, summed over the item's terms with repeats.
    Ranks start at 1; equal scores go to the smaller doc_id, and only scores
    above 0 count. Null and empty texts have no terms. Equal items count once,
    and several texts of one item_id are one item. Repeated documents are
    documents of their own. Terms are known by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    asked = written(term_counts(items.select(F.col("item_id").cast("long").alias("id"), "text").distinct())
                    .select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                    .groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("repeats")), "item-terms")
    marks = membership_bits(asked, "term")
    found = written(term_counts(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), marks), "term-counts")
    total_docs, total_terms, postings = found.agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    spread = F.log((2 * total_docs + 2) / (2 * F.col("df") + 1))
    weighted = (asked.join(found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")), "term")
                .select("id", F.struct("term", (F.floor(1000 * spread) * F.col("repeats")).alias("weight")).alias("t")))
    shards, blocks = math.ceil(postings / SHARD_POSTINGS), math.ceil(asked.count() / BLOCK_TERMS)

    def rank(docs_of_shard: pa.Table, items_of_block: pa.Table) -> pa.Table:
        parts = []
        if docs_of_shard.num_rows:
            shard = Shard(docs_of_shard, total_docs, total_terms)
            terms, weights = (items_of_block.column("t").combine_chunks().flatten().field(i).to_numpy() for i in (0, 1))
            ends = np.append(0, np.cumsum(items_of_block.column("size").to_numpy()))
            for item, a, b in zip(items_of_block.column("id").to_pylist(), ends[:-1], ends[1:]):
                ids, scores = shard.best(terms[a:b], weights[a:b], k)
                parts.append(pa.table([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                      schema=_FOUND))
        return pa.concat_tables(parts) if parts else _FOUND.empty_table()

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    dealt = (found.where(F.size("terms") > 0)
             .withColumn("shard", F.pmod(F.xxhash64("id", "n"), F.lit(max(shards, 1))).cast("int"))
             .withColumn("block", every(blocks)))
    listed = (weighted.groupBy("id").agg(F.collect_list("t").alias("t")).withColumn("size", F.size("t"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int"))
              .withColumn("shard", every(shards)))
    best = (dealt.groupBy("shard", "block").cogroup(listed.groupBy("shard", "block"))
            .applyInArrow(rank, "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
