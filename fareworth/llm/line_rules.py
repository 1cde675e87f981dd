"""Quality rules with cross-document line frequency.

Lines are normalised and hashed. For every host (``source``) the number of
distinct documents with a line is counted; lines above the limit are taken
for boilerplate and removed, and documents that lose too much are rejected.
Rules on a single document (length, symbols, repetition) come first.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareworth.llm.common import written
from fareworth.session import ship_package

# A line in more distinct documents of a host than this is boilerplate.
MAX_DOCS = 20
# A document is depleted if removal leaves it a smaller share of its words.
LEAST_LEFT = 0.2
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

_SYMBOLS, _SPACES = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
_DIGITS = re.compile(r"\d+")

STATS = ("doc_id long, source string, row long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         "n_repeat_words long, copy_of long, lines array<struct<line:long,words:int>>")


def _hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` words that occur twice or more."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        mixed = (mixed ^ codes[i:len(codes) - window + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.sort(mixed)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(mixed, twice))
    edges[starts] += 1
    np.subtract.at(edges, starts + window, 1)
    return int((np.cumsum(edges) > 0).sum())


def text_stats(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - len(data) + len(data.translate(None, _SPACES)),
            len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def line_stats(docs: DataFrame) -> DataFrame:
    """Measures of every document, and hash and length of each of its distinct normalised lines.

    ``copy_of`` is a digest of the whole text, by which only exact copies of a
    page count as one document.
    """
    ship_package(docs.sparkSession)

    def measure(batches):
        for batch in batches:
            rows = []
            for doc_id, source, row, text in zip(*(batch.column(c).to_pylist() for c in
                                                   ("doc_id", "source", "row", "text"))):
                lines = {}
                for line in (text or "").lower().split("\n"):
                    if words := _DIGITS.sub("0", line).split():
                        key = _hash(" ".join(words).encode("utf-8", "surrogatepass"))
                        lines[key] = lines.get(key, 0) + len(words)
                rows.append((doc_id, source, row, *text_stats(text or ""), _hash((text or "").encode("utf-8", "surrogatepass")),
                             [{"line": k, "words": n} for k, n in lines.items()]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], names=schema.names)

    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("row", pa.int64()),
                        *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                    "n_repeat_words", "copy_of")),
                        ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32())])))])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                        F.monotonically_increasing_id().alias("row"), "text").mapInArrow(measure, STATS))


def apply_line_rules(docs: DataFrame, max_docs: int = MAX_DOCS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures and verdict for every document with doc_id, source and text.

    ``base_failed``: too short or too repetitive by itself. ``n_common_words``:
    words in boilerplate lines, which are to be removed. ``kept``: neither
    failed nor depleted. Null and empty texts have no words and fail. A null
    source is a host of its own. Repeated rows keep a result each.
    """
    stats = written(line_stats(docs), "line-stats")
    lines = stats.select("row", F.coalesce("source", F.lit("")).alias("host"), F.col("source").isNull().alias("no_host"),
                         "copy_of", F.explode("lines").alias("at")).select("row", "host", "no_host", "copy_of", "at.*")
    # Two steps, so that a very common line is counted by many tasks.
    common = written(lines.select("host", "no_host", "line", "copy_of").distinct()
                     .groupBy("host", "no_host", "line").count().where(F.col("count") > max_docs)
                     .drop("count"), "common-lines")
    removed = lines.join(common, ["host", "no_host", "line"], "left_semi").groupBy("row").agg(
        F.sum("words").alias("n_common_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (stats.drop("lines", "copy_of").join(removed, "row", "left").drop("row", "source")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= least_left * F.col("n_words"))))
