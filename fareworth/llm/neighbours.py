"""Approximate nearest neighbours by inner product, over a neighbour graph.

The graph is built by NN-descent: rows start with neighbours from random
blocks, and are then compared with the neighbours of their neighbours, which
Spark brings together, until a round finds hardly any new one. Neighbours are
those of largest inner product, so edges lead from short vectors to long ones.
A query walks the graph greedily: the nodes nearest to it so far are expanded
until none is new.
Equal vectors are one node, so a very common vector costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareworth.llm.common import written
from fareworth.session import ship_package

DEGREE = 24
START_ROUNDS = 12
BLOCK_ROWS = 2048
# The graph is settled when a round replaces a smaller share of all neighbours.
SETTLED = 0.02
# Nearest nodes that a query keeps and expands.
BEAM = 160
# Proposals that one comparison makes to a node.
PROPOSALS = 8

# Nodes from which every search starts, besides its own: longest vectors, and as many random ones.
ENTRIES = 32

# A node, or neighbours proposed to it (then code is null). A code holds a vector's direction, its length
# relative to the longest, and the score that a new neighbour must exceed, as 16-bit floats; codes has one
# for each neighbour.
LISTS = "id long, code binary, near array<long>, score array<float>, codes binary, fresh array<long>"
_ARROW_LISTS = pa.schema([("id", pa.int64()), ("code", pa.binary()), ("near", pa.list_(pa.int64())),
                          ("score", pa.list_(pa.float32())), ("codes", pa.binary()), ("fresh", pa.list_(pa.int64()))])


def valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id, vector and hash of the rows that can be compared.

    Vectors that are null, all zero, or hold a null or a non-finite component
    take no part. Inner products need vectors of one length: the most frequent
    one counts, of equally frequent ones the largest, and rows of any other
    length are left out, as queries and as results.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .where("id is not null and vector is not null").where(finite & F.exists(v, lambda x: x != 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = next((r["size"] for r in sizes.take(1)), None)
    return rows.where(F.size("vector") == F.lit(size)).withColumn("hash", F.xxhash64("vector"))


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal keys of sorted batches, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _grouped(df: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    """Bring the rows of each key together and hand them to ``work`` one key at a time."""
    def run(batches):
        for table in _groups(batches, key):
            yield from work(table)
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of some ``rows`` rows from batches sorted by ``key``; all rows of a key are in one."""
    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if n >= rows:
            # The last key of what is held may go on in this batch.
            cut = int(np.searchsorted(keys, held[-1].column(key)[-1].as_py(), side="right"))
            if cut < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, n, batch = [], 0, batch.slice(cut)
        held.append(batch)
        n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each list of a column, and all their values."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()


def _matrix(codes: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Codes as rows of 16-bit floats; a value may hold many codes, or be null."""
    data = b"".join(x for x in codes.to_pylist() if x)
    return np.frombuffer(data, np.float16).reshape(-1, width)


def _scores(codes: np.ndarray) -> np.ndarray:
    """Inner product of each code's direction with every whole vector; none with itself."""
    m = codes.astype(np.float32)
    scores = (m[:, :-2] @ m[:, :-2].T) * m[:, -2]
    np.fill_diagonal(scores, -np.inf)
    return scores


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    n = min(n, scores.shape[1] - 1)
    return np.argpartition(-scores, n - 1, axis=1)[:, :n] if n > 0 else np.zeros((len(scores), 0), int)


def best_lists(owner: np.ndarray, near: np.ndarray, score: np.ndarray, degree: int,
               listed: np.ndarray | None = None) -> np.ndarray:
    """Places of the best ``degree`` distinct neighbours of each owner, by owner and then best first.

    Of repeated neighbours, one that is already ``listed`` stays.
    """
    order = np.lexsort((near, owner) if listed is None else (~listed, near, owner))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(owner[order]) != 0) | (np.diff(near[order]) != 0)
    order = order[first]
    order = order[np.lexsort((near[order], -score[order], owner[order]))]
    starts = np.flatnonzero(np.diff(owner[order], prepend=owner[order][:1] - 1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < degree]


def _rows(ids: np.ndarray, owner: np.ndarray, near: np.ndarray, score: np.ndarray, codes: np.ndarray,
          own: np.ndarray | None = None, fresh: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each of the sorted ``ids`` from neighbours that are sorted by owner."""
    ends = np.append(0, np.searchsorted(owner, ids, side="right"))
    lists = pa.array(ends, pa.int32())
    data = np.ascontiguousarray(codes)
    width = data.shape[1] * data.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((ends * width).astype(np.int32)),
                                                           pa.py_buffer(data.tobytes())])
    new = np.zeros(len(near), bool) if fresh is None else fresh
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()),
         pa.nulls(len(ids), pa.binary()) if own is None else pa.array([c.tobytes() for c in own], pa.binary()),
         pa.ListArray.from_arrays(lists, pa.array(near, pa.int64())),
         pa.ListArray.from_arrays(lists, pa.array(score, pa.float32())), packed,
         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(new))[ends], pa.int32()),
                                  pa.array(near[new], pa.int64()))], schema=_ARROW_LISTS)


def merge_lists(lists: DataFrame, degree: int, width: int) -> DataFrame:
    """The best ``degree`` neighbours of each id over its own row and the lists proposed to it.

    The own row has a ``code``, whose last value becomes the score that a new
    neighbour must exceed. ``fresh`` are the neighbours that it did not list.
    """
    def merge(batches):
        for table in whole_keys(batches, "id"):
            ids = table.column("id").to_numpy()
            mine = table.column("code").is_valid().to_numpy()
            sizes, near = _flat(table.column("near"))
            score = _flat(table.column("score"))[1]
            codes = _matrix(table.column("codes"), width)
            codes = codes if len(codes) else np.zeros((len(near), 0), np.float16)
            owner, listed = np.repeat(ids, sizes), np.repeat(mine, sizes)
            keep = best_lists(owner, near, score, degree, listed)
            nodes, own = ids[mine], _matrix(table.column("code"), width).copy()
            last = np.searchsorted(owner[keep], nodes, side="right")
            full = last - np.searchsorted(owner[keep], nodes) >= degree
            own[:, -1] = -np.inf
            own[full, -1] = score[keep][last[full] - 1]
            yield _rows(nodes, owner[keep], near[keep], score[keep], codes[keep], own, ~listed[keep])
    return lists.repartition("id").sortWithinPartitions("id").mapInArrow(merge, LISTS)


def own_rows(points: DataFrame) -> DataFrame:
    """Rows of nodes that list no neighbour yet."""
    return points.select("id", "code", F.array().cast("array<long>").alias("near"),
                         F.array().cast("array<float>").alias("score"), F.lit(b"").alias("codes"),
                         F.array().cast("array<long>").alias("fresh"))


def first_lists(points: DataFrame, rows: int, width: int, degree: int, seed: int) -> DataFrame:
    """Neighbours within blocks of vectors that lie on the same sides of random planes.

    Each vector is in one block of every set of planes; all are dealt in one
    shuffle. Up to BLOCK_ROWS vectors are a single block.
    """
    block, together = BLOCK_ROWS, rows <= BLOCK_ROWS
    turns = 1 if together else START_ROUNDS
    # Blocks that differ from turn to turn need not fill a list each.
    degree = degree if together else -(-degree // 2)
    bits = max(0, round(np.log2(max(1, rows / block))))
    planes = np.random.default_rng(seed).normal(size=(turns, width - 2, bits + 1)).astype(np.float32)

    def place(batches):
        for batch in batches:
            directions = _matrix(batch.column("code"), width)[:, :-2].astype(np.float32)
            for turn in range(turns):
                sides = directions @ planes[turn]
                cell = (sides[:, :-1] > 0) @ (2.0 ** np.arange(bits)) + 0.5 + np.arctan(sides[:, -1]) / np.pi
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("code"), pa.array(np.full(len(cell), turn, np.int32)), pa.array(cell)],
                    names=["id", "code", "turn", "place"])

    def compare(batches):
        for table in whole_keys(batches, "turn", block):
            for turn in np.unique(table.column("turn").to_numpy()):
                part = table.filter(pa.array(table.column("turn").to_numpy() == turn))
                for start in range(0, part.num_rows, block):
                    yield one(part.slice(start, block))

    def one(table):
        ids, codes = table.column("id").to_numpy(), _matrix(table.column("code"), width)
        scores = _scores(codes)
        best = _top(scores, degree)
        order = np.argsort(ids)
        owner, best, score = np.repeat(ids[order], best.shape[1]), best[order].ravel(), np.take_along_axis(
            scores, best, axis=1)[order].ravel()
        return _rows(ids[order], owner, ids[best], score, codes[best])

    placed = points.select("id", "code").mapInArrow(place, "id long, code binary, turn int, place double")
    dealt = placed.coalesce(1) if together else placed.repartitionByRange("turn", "place")
    return dealt.sortWithinPartitions("turn", "place").mapInArrow(compare, LISTS)


def descend(graph: DataFrame, degree: int, proposals: int, width: int, seed: int = 0) -> DataFrame:
    """One round: the neighbours of each node, both ways, are compared with each other.

    A node's row holds the codes of those it lists; those that list it send theirs.
    """
    nothing = F.lit(None)
    own = graph.select(F.col("id").alias("center"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("turn"),
                       "id", "code", "near", "codes")
    back = graph.select(F.explode("near").alias("center"), F.lit(1).alias("kind"), F.xxhash64("id", F.lit(seed)).alias("turn"),
                        "id", "code", nothing.cast("array<long>").alias("near"), nothing.cast("binary").alias("codes"))
    # A node that very many others list is met by a random part of them in each round.
    met = (own.unionByName(back)
           .withColumn("n", F.row_number().over(Window.partitionBy("center").orderBy("kind", "turn")))
           .where(F.col("n") <= degree + 1))

    def compare(batches):
        for table in whole_keys(batches, "center", 5_000):
            centers = table.column("center").to_numpy()
            starts = np.flatnonzero(np.diff(centers, prepend=centers[0] - 1))
            ids, codes = table.column("id").to_numpy(), _matrix(table.column("code"), width)
            own = table.take(pa.array(starts))
            sizes, near = _flat(own.column("near"))
            near_codes = _matrix(own.column("codes"), width)
            ends, found = np.append(0, np.cumsum(sizes)), []
            for i, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(ids)))):
                members, first = np.unique(np.concatenate([ids[a + 1:b], near[ends[i]:ends[i + 1]]]), return_index=True)
                if len(members) < 2:
                    continue
                m = np.concatenate([codes[a + 1:b], near_codes[ends[i]:ends[i + 1]]])[first]
                scores = _scores(m)
                best = _top(scores, proposals)
                score = np.take_along_axis(scores, best, axis=1)
                who, at = np.nonzero(score > m[:, -1:].astype(np.float32))
                found.append((members[who], members[best[who, at]], score[who, at], m[best[who, at]]))
            if found:
                owner, other, score, m = (np.concatenate(x) for x in zip(*found))
                keep = best_lists(owner, other, score, degree)
                yield _rows(np.unique(owner), owner[keep], other[keep], score[keep], m[keep])

    proposed = met.drop("n", "kind", "turn").mapInArrow(compare, LISTS)
    return merge_lists(graph.unionByName(proposed), degree, width)


def build_graph(points: DataFrame, rows: int, width: int, degree: int = DEGREE, seed: int = 0) -> DataFrame:
    """The neighbour graph of ``points`` (id, code): near and score, best first, with codes."""
    starts = first_lists(points, rows, width, degree, seed)
    graph = written(merge_lists(own_rows(points).unionByName(starts), degree, width), "neighbour-graph")
    changed = 1.0
    while changed > SETTLED:
        seed += 1
        graph = written(descend(graph, degree, PROPOSALS, width, seed), "neighbour-graph")
        changed = graph.agg(F.sum(F.size("fresh")) / F.sum(F.size("near"))).first()[0] or 0.0
    return graph


def walk(queries: DataFrame, graph: DataFrame, width: int, entries: list[tuple[int, bytes]] = (),
         beam: int = BEAM) -> DataFrame:
    """Greedy search for each query, which is a node: id, near, best first.

    It starts from the query's own neighbours and from ``entries``, nodes (id,
    code) elsewhere in the graph. Every hop expands those of the ``beam``
    nearest nodes that are new. A query is finished when it has none.
    """
    entry_ids = np.array([i for i, _ in entries], np.int64)
    entry_codes = np.frombuffer(b"".join(bytes(c) for _, c in entries), np.float16).reshape(-1, width)

    def look(batches):
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                sizes, near = _flat(batch.column("near"))
                yield seen(batch.column("query").to_numpy(), _matrix(batch.column("code"), width), sizes, near,
                           _matrix(batch.column("codes"), width))

    def seen(queries, asked, sizes, near, codes):
        at = np.repeat(np.arange(len(queries)), sizes)
        # Row by row, so that a pair always gets the same score.
        score = (asked[at, :-2].astype(np.float32) * codes[:, :-2]).sum(axis=1) * codes[:, -2]
        owner = queries[at]
        keep = best_lists(owner, near, score, beam)
        return _rows(np.unique(owner), owner[keep], near[keep], score[keep], np.zeros((len(keep), 0), np.float16))

    def enter(batches):
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                n = batch.num_rows
                yield seen(batch.column("id").to_numpy(), _matrix(batch.column("code"), width),
                           np.full(n, len(entry_ids)), np.tile(entry_ids, n), np.tile(entry_codes, (n, 1)))

    def step(state, found):
        return written(merge_lists(state.unionByName(found), beam, width), "walk")

    nodes = graph.select("id", "near", "codes")
    start = written(graph.join(queries.select("id").distinct(), "id", "left_semi"), "walk")
    # A query's own node is among the nearest to it, and its neighbours are known.
    itself = own_rows(start).withColumn("near", F.array("id")).withColumn("score", F.array(F.lit(float("inf")).cast("float")))
    found = start.select(F.col("id").alias("query"), "code", "near", "codes").mapInArrow(look, LISTS)
    if len(entry_ids):
        found = found.unionByName(start.select("id", "code").mapInArrow(enter, LISTS))
    state = step(itself, found)
    finished = state.where(F.size("fresh") == 0).select("id", "near")
    while not (state := state.where(F.size("fresh") > 0)).isEmpty():
        ask = state.select(F.col("id").alias("query"), "code", F.explode("fresh").alias("id"))
        state = step(state, ask.join(nodes, "id").select("query", "code", "near", "codes").mapInArrow(look, LISTS))
        finished = finished.unionByName(state.where(F.size("fresh") == 0).select("id", "near"))
    return finished


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product with each query: query_id, rank, vec_id, score.

    Queries are the rows for which ``is_query`` holds over a column ``id``; they
    don't find themselves. Scores are computed on the original vectors in double
    precision; equal ones go to the smaller id. An empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = valid_vectors(rows, id_col, vector_col)
    # Of equal vectors only the smallest ids can be among the nearest.
    same = Window.partitionBy("hash", "vector").orderBy("id")
    nodes = written(vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                    .groupBy("hash", "vector").agg(F.sort_array(F.collect_set("id")).alias("members"))
                    .withColumn("id", F.col("members")[0]), "vector-nodes")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    count, largest, size = nodes.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()

    def encode(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            m = values.reshape(batch.num_rows, -1)
            length = np.sqrt((m * m).sum(axis=1))
            share = length / np.sqrt(largest)
            m = np.column_stack([m / length[:, None], share, np.full(len(m), -np.inf)]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in m], pa.binary()),
                                              pa.array(share)], names=["id", "code", "length"])

    points = written(nodes.select("id", "vector").mapInArrow(encode, "id long, code binary, length double"), "vector-codes")
    entries = {r["id"]: r["code"] for order in (F.desc("length"), F.xxhash64("id"))
               for r in points.orderBy(order, "id").select("id", "code").take(ENTRIES)}
    asked = written(vectors.where(is_query).select(F.col("id").alias("query_id"), "hash", "vector")
                    .join(nodes.select("hash", "vector", F.col("id").alias("query")), ["hash", "vector"])
                    .select("query_id", "query"), "vector-queries")
    width = (size or 0) + 2
    graph = build_graph(points, count, width)
    found = walk(asked.select(F.col("query").alias("id")), graph, width, list(entries.items()))
    exact = F.aggregate(F.zip_with("vector", "other", lambda a, b: a.cast("double") * b.cast("double")),
                        F.lit(0.0), lambda a, x: a + x)
    vector = nodes.select(F.col("id").alias("query"), "vector")
    scored = (found.select(F.col("id").alias("query"), F.explode("near").alias("id"))
              .join(nodes.select("id", F.col("vector").alias("other"), "members"), "id")
              .join(vector, "query").select("query", exact.alias("score"), F.explode("members").alias("vec_id")))
    # One more than needed, as a query doesn't count itself.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    scored = scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(scored, "query").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
