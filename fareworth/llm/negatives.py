"""Hard negatives for contrastive training, mined by rotated one-bit codes.

A vector's code keeps one sign per component after a random rotation. Stored
beside it are how far the vector goes along its code, and how long the rest
is. Counting common bits of the code with an anchor gives an estimate of the
inner product; the Cauchy-Schwarz inequality for the rests gives an interval
that surely holds the true value. Only vectors whose interval can still matter
are scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareworth.llm.common import written
from fareworth.session import ship_package

# Rows and anchors that one task compares at once.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
# Bits of an anchor's rotated components.
ANCHOR_BITS = 6
# Best estimates that are scored first, to know what the others must reach.
SEEDS = 32

_POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
_NEGATIVES = pa.schema([*_POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def usable_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Columns id, label and vector, in whole numbers, of the rows that take part.

    Left out are rows with a null id, label or vector, and vectors with a null
    or non-finite component. Inner products need one length: the most frequent
    one counts, of equally frequent ones the largest.
    """
    v = F.col("vector")
    rows = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .where("id is not null and label is not null and vector is not null")
            .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = next((r["size"] for r in sizes.take(1)), None)
    return (rows.where(F.size("vector") == F.lit(size))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale))))


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes:
    """One-bit codes of vectors, with their alignment and the length of the rest."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.turn, size = turn, vectors.shape[1]
        turned = vectors @ turn
        self.code = _packed(turned > 0)
        self.ones = np.bitwise_count(self.code).sum(axis=1, dtype=np.int64)
        self.length = np.sqrt((turned ** 2).sum(axis=1))
        self.along = np.abs(turned).sum(axis=1) / math.sqrt(size)
        self.rest = np.sqrt(np.maximum(self.length ** 2 - self.along ** 2, 0))

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimates of the inner products with an anchor, and how far the true values may lie off."""
        turned = anchor @ self.turn
        low = turned.min()
        step = max((turned.max() - low) / (2 ** ANCHOR_BITS - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * levels
        common = np.zeros(len(self.code), np.int64)
        for bit, plane in enumerate(_packed((levels >> np.arange(ANCHOR_BITS)[:, None]) & 1)):
            common += np.bitwise_count(self.code & plane).sum(axis=1, dtype=np.int64) << bit
        # The inner product of the rounded anchor with the code, of which each component is +-1 / sqrt(size).
        size = len(anchor)
        along = (low * (2 * self.ones - size) + step * (2 * common - levels.sum())) / math.sqrt(size)
        rest = np.sqrt(np.maximum(rounded @ rounded - along ** 2, 0))
        off = self.rest * rest + self.length * math.sqrt(((turned - rounded) ** 2).sum())
        # Room for the rounding of floating-point numbers.
        return self.along * along, off + 1e-9 * self.length * (1 + np.abs(anchor).sum())


class Block:
    """Rows that are compared with anchors, and their codes."""

    def __init__(self, rows: pa.Table, turn: np.ndarray):
        # Of equal scores the smaller id comes first.
        rows = rows.sort_by("id")
        self.ids, self.labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = _matrix(rows)
        self.codes = Codes(self.vectors, turn)

    def first(self, anchor: np.ndarray, estimate: np.ndarray, off: np.ndarray, among: np.ndarray, k: int,
              least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows of highest score from ``least`` to ``most``, of those whose places are in ``among``."""
        among = among[(estimate[among] + off[among] >= least) & (estimate[among] - off[among] <= most)]
        if len(among) > SEEDS:
            order = np.argpartition(-np.minimum(estimate[among], most), SEEDS)
            seeds, others = among[order[:SEEDS]], among[order[SEEDS:]]
            scores = self.vectors[seeds] @ anchor
            scores = np.sort(scores[(scores >= least) & (scores <= most)])
            reach = scores[-k] if len(scores) >= k else least
            among = np.sort(np.append(seeds, others[estimate[others] + off[others] >= reach]))
        scores = self.vectors[among] @ anchor
        inside = (scores >= least) & (scores <= most)
        among, scores = among[inside], scores[inside]
        best = np.argsort(-scores, kind="stable")[:k]
        return among[best], scores[best]


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _compare(rows: DataFrame, anchors: DataFrame, work, schema: pa.Schema, ddl: str) -> DataFrame:
    """Hand every block of rows, with every block of anchors, to ``work(block, anchors)``."""
    n, m = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def run(rows_of_block: pa.Table, anchors_of_block: pa.Table) -> pa.Table:
        if not rows_of_block.num_rows or not anchors_of_block.num_rows:
            return schema.empty_table()
        found = [np.column_stack(x) for x in work(rows_of_block, anchors_of_block)]
        found = np.concatenate(found) if found else np.zeros((0, len(schema)), np.int64)
        return pa.table([pa.array(c) for c in found.T.copy()], schema=schema)

    return (rows.withColumn("rows", part(n)).withColumn("anchors", every(m)).groupBy("rows", "anchors")
            .cogroup(anchors.withColumn("rows", every(n)).withColumn("anchors", part(m)).groupBy("rows", "anchors"))
            .applyInArrow(run, ddl))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as one of its positives.

    Anchors are the rows for which ``is_anchor`` holds over a column ``id``. A
    row's score is its inner product with the anchor, after every component x
    became floor(scale * x). An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each, the ``negatives`` rows
    of other labels with the highest scores from ``least_percent`` to
    ``most_percent`` of the positive's are returned: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score. Equal scores go to the
    smaller id. An empty table gives no rows. Repeated rows are rows of their
    own, except that a row never meets its own id. Scores must fit in 64 bits.
    """
    ship_package(rows.sparkSession)
    vectors = written(usable_vectors(rows, scale, id_col, vector_col, label_col)
                      .withColumn("label", F.xxhash64("label")), "whole-vectors")
    anchors = written(vectors.where(is_anchor).dropDuplicates(["id"]), "anchors")
    turn = rotation(vectors.select(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])

    def near(rows_of_block: pa.Table, asked: pa.Table) -> Iterator[tuple]:
        block = Block(rows_of_block, turn)
        for anchor, label, vector in zip(asked.column("id").to_numpy(), asked.column("label").to_numpy(), _matrix(asked)):
            same = np.flatnonzero((block.labels == label) & (block.ids != anchor))
            at, scores = block.first(vector, *block.codes.intervals(vector), same, positives)
            yield np.full(len(at), anchor), block.ids[at], scores

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _compare(vectors, anchors, near, _POSITIVES, "anchor_id long, positive_id long, positive_score long")
    pairs = written(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).drop("n"), "positives")
    asked = anchors.join(pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("pairs")), "id")

    def far(rows_of_block: pa.Table, asked: pa.Table) -> Iterator[tuple]:
        block = Block(rows_of_block, turn)
        for anchor, label, vector, pairs in zip(asked.column("id").to_numpy(), asked.column("label").to_numpy(),
                                                _matrix(asked), asked.column("pairs").to_pylist()):
            other = np.flatnonzero(block.labels != label)
            estimate, off = block.codes.intervals(vector)
            for pair in pairs:
                score = pair["positive_score"]
                at, scores = block.first(vector, estimate, off, other, negatives, -(-least_percent * score // 100),
                                         most_percent * score // 100)
                yield (np.full(len(at), anchor), np.full(len(at), pair["positive_id"]), np.full(len(at), score),
                       block.ids[at], scores)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _compare(vectors, asked, far, _NEGATIVES, "anchor_id long, positive_id long, positive_score long, "
                                                      "negative_id long, negative_score long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
