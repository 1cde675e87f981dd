"""Token ids in bit-packed files with random access.

Every id takes the fewest bits that hold the vocabulary. Documents are kept in
order of doc_id in blocks of about ``BLOCK_TOKENS`` ids; a block has the offset
of each document, so one document can be unpacked without the rest. Blocks are
rows of Parquet files, which Spark commits safely to any store; the part and
block numbers follow the order of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.llm.common import text_slices
from fareworth.llm.words import tokenizer_encoder
from fareworth.session import ship_package

BLOCK_TOKENS = 1 << 18

BLOCK_SCHEMA = ("part int, block int, first_token long, bits int, doc_ids array<long>, "
                "offsets array<long>, packed binary")


def bits_for(largest: int) -> int:
    """Bits that hold every id from 0 to ``largest``."""
    return max(1, int(largest).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another with ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):  # whole bytes: the same layout without unfolding bits
        return ids.astype(f"<u{bits // 8}").tobytes()
    unfolded = (ids.astype(np.uint64)[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(unfolded.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids number ``start`` to ``stop`` (exclusive) of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype(np.uint32)
    first, last = start * bits // 8, -(-stop * bits // 8)
    unfolded = np.unpackbits(np.frombuffer(packed, np.uint8, last - first, first), bitorder="little")
    skip = start * bits - first * 8
    unfolded = unfolded[skip:skip + (stop - start) * bits].reshape(-1, bits).astype(np.uint32)
    return unfolded @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def write_token_files(docs: DataFrame, tokenizer: bytes, path: str, end_id: int | None = None) -> None:
    """Encode all texts and write their ids to a new folder, in order of doc_id.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file.
    ``end_id`` is appended to every document. A null text is empty; documents
    with equal or null ids keep a row each, null ids first. An empty table
    gives a folder without blocks.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        encoder = tokenizer_encoder(tokenizer)
        bits = bits_for(max(len(encoder.widths) - 1, end_id or 0))
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, held = [], [], []

        def flush():
            nonlocal block, first
            ids, ends = np.concatenate(held), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            row = pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_token": first, "bits": bits, "doc_ids": list(doc_ids),
                "offsets": ends.tolist(), "packed": pack_ids(ids, bits)}], schema=arrow_schema)
            block, first = block + 1, first + len(ids)
            doc_ids.clear(), counts.clear(), held.clear()
            return row

        for batch in batches:
            for rows in text_slices(batch):
                offsets, ids = encoder.encode(rows.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                names = rows.column("doc_id").to_pylist()
                start = 0
                while start < len(names):  # at least one document to a block
                    stop = int(np.searchsorted(offsets, offsets[start] + BLOCK_TOKENS))
                    stop = min(max(stop, start + 1), len(names))
                    doc_ids.extend(names[start:stop])
                    counts.append(np.diff(offsets[start:stop + 1]))
                    held.append(ids[offsets[start]:offsets[stop]])
                    start = stop
                    if sum(map(len, held)) >= BLOCK_TOKENS:
                        yield flush()
        if doc_ids:
            yield flush()

    arrow_schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                              ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                              ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files.

    Columns: doc_id, start (ids of all documents before it), n_tokens, and ids,
    as bytes of little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One number for each part of the folder.
    sizes = {row["part"]: row["n"] for row in blocks.groupBy("part").agg(
        F.sum(F.element_at("offsets", -1)).alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["bits"], 0, row["offsets"][-1])
                ends, base = row["offsets"], before[row["part"]] + row["first_token"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([base + a for a in ends[:-1]], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
