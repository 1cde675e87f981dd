"""Similarity join of texts by the Jaccard index of their word n-grams.

Two sets can only be similar enough if their first tokens, a tenth of them at
90 %, meet under every global order of the tokens. The first order puts rare
tokens first and gives the candidates, so common passages make none; others
follow the token hashes and have to agree before two sets are compared whole.

Groups of near copies would give very many pairs. Texts with equal sets count
as one, bit sketches rule out pairs that differ too much where they meet, and
pairs inside a component that is known already are not compared again.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareworth.llm.common import marked, membership_bits, written
from fareworth.llm.components import connected_components
from fareworth.llm.neighbours import _grouped
from fareworth.session import ship_package

NGRAM = 3
PERCENT = 90
# Share of the tokens, those of smallest hash, whose frequency is counted.
COUNTED = 0.25
SKETCH_BITS = 1024
# Documents of one posting list that a task compares at once.
LIST_ROWS = 4096
# Words that a task remembers between batches, of some hundred and fifty bytes each.
MAX_WORDS = 100_000
# Multipliers of the hash orders that check the candidates.
ORDERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_code(word: bytes) -> int:
    """64 bits of two checksums: the same in every process."""
    return zlib.crc32(word) << 32 | zlib.adler32(word)


def shingles(text: str | None, codes: dict[bytes, int], n: int = NGRAM) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text; a shorter text is one n-gram.

    ``codes`` remembers words between texts.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    for word in set(words).difference(codes):
        codes[word] = word_code(word)
    values = _mixed(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
    count = max(1, len(words) - n + 1)
    mixed = np.full(count, min(n, len(words)), np.uint64)
    for i in range(min(n, len(words))):
        mixed = _mixed(mixed * _MIX + values[i:i + count])
    return np.unique(mixed)


def prefix_size(size: int, percent: int = PERCENT) -> int:
    """Tokens of a set of which one must be shared by any similar enough set."""
    return size - -(-percent * size // 100) + 1


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets meet under all hash orders and are similar enough."""
    for order in ORDERS:
        first = [np.sort(x * np.uint64(order))[:prefix_size(len(x), percent)] for x in (a, b)]
        if not np.isin(*first, assume_unique=True).any():
            return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def sketch(tokens: np.ndarray) -> bytes:
    """Bits that tell how often tokens fall on them, odd or even; two sets differ by at least their distance."""
    return np.packbits(np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
                       .astype(np.uint8) & 1).tobytes()


def text_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, digest and sketch of each document's set, and its counted tokens.

    ``spare`` is the size of the prefix without the tokens that are given.
    """
    def collect(batches):
        codes: dict[bytes, int] = {}
        limit = np.uint64(int(COUNTED * 2**64))
        for batch in batches:
            rows = []
            if len(codes) > MAX_WORDS:
                codes.clear()
            for text in batch.column("text").to_pylist():
                tokens = shingles(text, codes, n)
                first = prefix_size(len(tokens), percent) if len(tokens) else 0
                given = tokens[:max(first, int(np.searchsorted(tokens, limit)))]
                rows.append((len(tokens), hashlib.blake2b(tokens, digest_size=16).digest(), sketch(tokens),
                             first - len(given), given.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int64()))))],
                names=["doc_id", "size", "digest", "sketch", "spare", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        collect, "doc_id long, size long, digest binary, sketch binary, spare int, tokens array<long>")


def posting_lists(sets: DataFrame) -> DataFrame:
    """Prefix tokens under the order by frequency that other sets have too: token, doc_id.

    Tokens of small hash come first, by ascending frequency; the others follow
    by hash. Tokens of a single set can't lead to another.
    """
    tokens = sets.select("doc_id", "spare", F.explode("tokens").alias("token"))
    shared = written(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-tokens")
    found = tokens.join(shared, "token")
    # Unsigned order: shifted, the smallest hash is the smallest number.
    limit = int(COUNTED * 2**64)
    late = (F.col("token") < 0) | (F.col("token") >= limit) if limit < 2**63 else F.lit(False)
    rank = F.struct(late.alias("late"), F.when(~late, F.col("sets")).alias("sets"),
                    (F.col("token") < 0).alias("high"), "token")
    kept = found.groupBy("doc_id").agg(F.first("spare").alias("spare"), F.collect_list(rank).alias("ranks"))
    return (kept.withColumn("keep", F.col("spare") + F.size("ranks")).where("keep > 0")
            .select("doc_id", F.explode(F.slice(F.sort_array("ranks"), F.lit(1), F.col("keep"))).alias("at"))
            .select("doc_id", F.col("at.token").alias("token")))


def candidates(lists: DataFrame, percent: int, nearest_only: bool) -> DataFrame:
    """Pairs a, b of documents of one list that may be similar and are in different components.

    With ``nearest_only``, each document is paired with the one of nearest sketch.
    """
    def compare(table):
        ids = table.column("doc_id").to_numpy()
        if len(ids) < 2:
            return
        size, component = table.column("size").to_numpy(), table.column("component").to_numpy()
        if (component == component[0]).all():
            return
        order = np.argsort(size, kind="stable")
        ids, size, component = ids[order], size[order], component[order]
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)[order]
        for start in range(0, len(ids), 64):
            rows = slice(start, start + 64)
            # Sizes ascend, so partners stand in one stretch.
            stop = int(np.searchsorted(size, 100 * size[rows][-1] // percent, "right"))
            begin = int(np.searchsorted(size, -(-percent * size[start] // 100))) if nearest_only else start
            distance = np.zeros((len(ids[rows]), stop - begin), np.int64)
            for word in range(bits.shape[1]):
                distance += np.bitwise_count(bits[rows, None, word] ^ bits[None, begin:stop, word])
            most = (100 - percent) * (size[rows, None] + size[None, begin:stop]) // (100 + percent)
            fits = (distance <= most) & (component[rows, None] != component[None, begin:stop])
            if nearest_only:
                distance[~fits] = np.iinfo(np.int64).max
                i = np.flatnonzero(fits.any(axis=1))
                j = distance[i].argmin(axis=1)
            else:
                i, j = np.nonzero(fits)
            if len(i):
                x, y = ids[rows][i], ids[begin:stop][j]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return _grouped(lists, "list", compare, "a long, b long").distinct()


def _split_lists(postings: DataFrame) -> DataFrame:
    """Name the lists that tasks compare; a very long list becomes pairs of blocks."""
    same = Window.partitionBy("token")
    block = F.floor((F.row_number().over(same.orderBy("doc_id")) - 1) / LIST_ROWS)
    rows = postings.withColumn("block", block).withColumn("n", F.count("*").over(same)).where("n > 1")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / LIST_ROWS)))
    return (rows.withColumn("other", other)
            .select("doc_id", F.xxhash64("token", F.least("block", "other"), F.greatest("block", "other")).alias("list")))


def verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs whose whole sets are similar; only texts of paired documents are read again."""
    pairs = written(pairs, "text-pairs")
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    marks = membership_bits(needed, "doc_id")

    def collect(batches):
        codes: dict[bytes, int] = {}
        for batch in batches:
            if len(codes) > MAX_WORDS:
                codes.clear()
            batch = batch.filter(pa.array(marked(batch.column("doc_id").to_numpy(), marks)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingles(t, codes, n).tobytes() for t in
                                                   batch.column("text").to_pylist()], pa.binary())],
                names=["doc_id", "tokens"])

    sets = written(docs.mapInArrow(collect, "doc_id long, tokens binary").join(needed, "doc_id", "left_semi"), "text-sets")

    def check(batches):
        for batch in batches:
            keep = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def link_texts(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Classes of similar documents: doc_id, n_shingles, component_id.

    ``docs`` has doc_id and text. Documents are linked if the Jaccard index of
    their sets is at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id that links lead to. A text without words has an empty set and is
    linked with nothing. Rows with a null id are left out; repeated ids are
    taken for one document, which has the sets of all its rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sets = written(text_sets(docs, n, percent), "text-classes")
    # Of equal sets, the one of smallest id stands for all.
    classes = written(sets.where("size > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "size", "spare", "sketch", "tokens")).alias("set")).select("digest", "set.*"), "text-classes")
    lists = written(_split_lists(posting_lists(classes))
                    .join(classes.select("doc_id", "size", "sketch"), "doc_id"), "posting-lists")
    links = None
    component = F.col("doc_id")
    for nearest_only in (True, False):
        if links is not None:
            found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
            lists = lists.join(found, "doc_id", "left")
            component = F.coalesce("component", "doc_id")
        pairs = candidates(lists.withColumn("component", component), percent, nearest_only)
        more = verified(pairs, docs, n, percent)
        links = written(more if links is None else links.union(more), "text-links")
    copies = sets.join(classes.select("digest", F.col("doc_id").alias("first")), "digest", "left").select(
        "doc_id", "size", F.coalesce("first", "doc_id").alias("first"))
    reached = connected_components(links).select(F.col("node").alias("first"), "component")
    return copies.join(reached, "first", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
