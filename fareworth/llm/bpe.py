"""Byte-level BPE encoding and decoding of documents of any length.

Long texts are cut into overlapping chunks that different tasks split into
pre-tokens. Neighbouring chunks are stitched at the first pre-token boundary
that both find in their overlap; from there on both split the text alike. The
pieces between such boundaries are encoded apart and put together in order.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareworth.llm.common import text_slices
from fareworth.llm.words import SPLIT_PATTERN, rank_encoder, token_bytes
from fareworth.session import ship_package

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
# The split pattern looks at most this far past a boundary.
LOOKAHEAD = 3


def read_ranks(path: str) -> bytes:
    """Content of a vocabulary file of the driver; it is about a megabyte and goes to every task."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``token_ids``, an array of ids, to documents with a ``text`` column.

    The ids equal those of the whole text encoded at once without special
    tokens. A null or empty text has no ids. Repeated rows stay apart, and an
    input column named token_ids is replaced.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c != "token_ids"]
    rows = docs.select(F.struct(*columns).alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    whole = F.length("body") <= chunk_chars + overlap_chars
    short = _encode(rows.where(whole), "body", ranks).select("doc.*", "token_ids")
    pieces = _pieces(rows.where(~whole), chunk_chars, overlap_chars)
    long = (_encode(pieces, "piece", ranks).groupBy("key")
            .agg(F.first("doc", ignorenulls=True).alias("doc"),
                 F.sort_array(F.collect_list(F.struct("part", "token_ids"))).alias("parts"))
            .select("doc.*", F.flatten("parts.token_ids").alias("token_ids")))
    return short.unionByName(long)


def _encode(rows: DataFrame, column: str, ranks: bytes) -> DataFrame:
    def encode(batches):
        encoder = rank_encoder(ranks)
        for batch in batches:
            for part in text_slices(batch, column):
                at = part.schema.get_field_index(column)
                offsets, ids = encoder.encode(part.column(at))
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(c for i, c in enumerate(part.columns) if i != at), ids],
                    names=[*(n for i, n in enumerate(part.schema.names) if i != at), "token_ids"])

    fields = [f for f in rows.schema.fields if f.name != column]
    return rows.mapInArrow(encode, T.StructType([*fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def _pieces(rows: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cut long texts where the pre-tokens of overlapping chunks agree.

    One row per piece: key of the document, number and text of the piece, and
    the document itself on its first one. Where a pre-token is longer than the
    overlap, nothing tells where the next chunk agrees, and the rest of the
    document stays in one piece.
    """
    windows = F.transform(F.sequence(F.lit(0), F.floor((F.length("body") - 1) / chunk).cast("int")),
                          lambda k: F.substring("body", k * chunk + 1, chunk + overlap + LOOKAHEAD))
    chunks = (rows.withColumn("key", F.monotonically_increasing_id())
              .select("key", "doc", F.posexplode(windows).alias("k", "window"))
              .withColumn("doc", F.when(F.col("k") == 0, F.col("doc")))
              .repartition("key", "k"))

    def boundaries(batches):
        import regex

        pattern = regex.compile(SPLIT_PATTERN)
        kind = pa.list_(pa.int32())
        for batch in batches:
            head, tail = [], []
            for text in batch.column("window").to_pylist():
                # Versions of Unicode may class rare characters differently; ASCII is safe.
                ends = [e for e in (m.end() for m in pattern.finditer(text))
                        if (e < overlap or chunk <= e < chunk + overlap) and e <= len(text) - LOOKAHEAD
                        and text[e - 1] < "\x7f" and text[e] < "\x7f"]
                head.append([e for e in ends if e < overlap])
                tail.append([e - chunk for e in ends if e >= chunk])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, kind), pa.array(tail, kind)],
                                             names=[*batch.schema.names, "head", "tail"])

    ends = T.ArrayType(T.IntegerType())
    chunks = chunks.mapInArrow(boundaries, T.StructType(
        [*chunks.schema.fields, T.StructField("head", ends), T.StructField("tail", ends)]))
    order = Window.partitionBy("key").orderBy("k")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    joined = chunks.withColumn("common", F.when(F.col("k") == 0, 0).otherwise(common))
    joined = joined.withColumn("agreed", F.min(F.col("common").isNotNull()).over(order))
    joined = joined.withColumn("start", F.when(F.col("agreed"), F.col("common")))
    after = F.lead("start").over(order)
    until = F.when(F.lead("k").over(order).isNull(), F.length("window")).otherwise(chunk + F.coalesce(after, F.lit(0)))
    begin = F.coalesce("start", F.lit(0))
    cut = joined.select("key", "doc", "k", F.count("start").over(order).alias("part"),
                        F.substring(F.col("window"), begin + 1, until - begin).alias("piece"))
    return (cut.groupBy("key", "part")
            .agg(F.first("doc", ignorenulls=True).alias("doc"),
                 F.sort_array(F.collect_list(F.struct("k", "piece"))).alias("texts"))
            .select("key", "part", "doc", F.array_join("texts.piece", "").alias("piece")))


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``token_ids`` stand for; null ids give no bytes."""
    ship_package(encoded.sparkSession)
    encoded = encoded.select(*(c for c in encoded.columns if c != "decoded"))

    def decode(batches):
        tokens = token_bytes(ranks)
        for batch in batches:
            texts = [b"".join([tokens[i] for i in ids]) for ids in _lists(batch.column("token_ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def _lists(column: pa.Array):
    """The lists of an Arrow column, one after another, as Python lists."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    return (values[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:]))


def token_digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the bytes decoded from them.

    ``ids_sha256`` is taken of the ids as little-endian unsigned 32-bit integers.
    The decoded bytes are digested where they arise and aren't handed on.
    """
    ship_package(encoded.sparkSession)

    def digest(batches):
        tokens = token_bytes(ranks)
        for batch in batches:
            rows = []
            for ids in _lists(batch.column("token_ids")):
                decoded = b"".join([tokens[i] for i in ids])
                rows.append((len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
