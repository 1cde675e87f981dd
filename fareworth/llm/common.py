"""Helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.session import shared_path

# Characters of text that one step of a Python task works on at once.
SLICE_CHARS = 4_000_000

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage, survives lost executors and gives the planner the
    table's true size when it chooses a join.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, text: str = "text",
                limit: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.diff(np.frombuffer(column.buffers()[1], _offset_type(column.type),
                                  len(column) + 1, column.offset * _offset_type(column.type)().itemsize))
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _offset_type(kind: pa.DataType):
    return np.int64 if pa.types.is_large_string(kind) else np.int32


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, in the given order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind; overlapping spans are one."""
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def membership_bits(keys: DataFrame, column: str, bits: int = 1 << 23) -> np.ndarray:
    """A bitmap of fixed size that marks the hashes of all values of an integer column.

    It serves to skip rows early: a value whose bit is unset is surely absent.
    Its size does not depend on the data, so it can go to every task.
    """
    slot = F.pmod(F.col(column), F.lit(bits))
    rows = (keys.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    width = 8 * 4096
    marks = np.zeros(math.ceil(bits / width + 1) * 4096, dtype=np.uint8)
    for row in rows:
        # Spark numbers the buckets of non-positive values from 0 and those of positive ones from 1.
        marks[row["bucket"] * 4096:(row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks


def marked(values: np.ndarray, marks: np.ndarray, bits: int = 1 << 23) -> np.ndarray:
    """Which int64 values have their bit set in a bitmap of ``membership_bits``."""
    slot = np.mod(values, bits)
    width = 8 * 4096
    bucket = np.where(slot > 0, 1 + (slot - 1) // width, 0)
    at = np.where(slot > 0, (slot - 1) % width, 0)
    return (marks[bucket * 4096 + at // 8] >> (at % 8).astype(np.uint8)) & 1 == 1


def lowered_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of words in each text, codes of all words in order, and the distinct words.

    Words end at the given ASCII characters; of letters, only A-Z are made
    lower-case. Null is the empty text.
    """
    texts = pc.fill_null(texts, "")
    kind = _offset_type(texts.type)
    ends = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    change = np.arange(256, dtype=np.uint8)
    change[65:91] += 32
    change[list(separators)] = 32
    data = texts.buffers()[2]
    data = change[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]] if data else np.zeros(0, np.uint8)
    ends -= ends[0]
    inside = data != 32
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    border = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < ends[1:])]
    begins[border] = inside[border]
    stops[border - 1] = inside[border - 1]
    at = np.flatnonzero(begins)
    offsets = np.append(0, np.cumsum(np.flatnonzero(stops) + 1 - at))
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    coded = words.dictionary_encode()
    return np.diff(np.searchsorted(at, ends)), coded.indices.to_numpy(), coded.dictionary


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers with all bits mixed, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: pa.LargeStringArray) -> np.ndarray:
    """64-bit hashes of words that aren't empty: sums of random numbers for each byte at its place."""
    if not len(words):
        return np.zeros(0, np.int64)
    ends = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2], np.uint8)[ends[0]:ends[-1]].astype(np.uint64)
    starts = ends[:-1] - ends[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(ends))
    return mixed(np.add.reduceat(mixed(data + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1 << 60)), starts)).view(np.int64)
