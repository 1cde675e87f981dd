"""Personal data: known formats, and words that give protected values away.

Values with a known format (mail and network addresses, card and phone
numbers) are protected. Removing them is not enough if a word of the same text
tells which value stood there. Co-occurrence over the corpus estimates how much:
``-log2 p(value | word)`` is what remains uncertain about the value once the
word is known. Words that leave almost nothing uncertain are removed, words
that leave little are generalised.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareworth.llm.common import SPAN_ARROW, SPAN_TYPE, marked, membership_bits, redacted, written
from fareworth.session import ship_package

FORMATS = ("email", "ip", "card", "phone")
REMOVED, GENERALISED = "removed", "generalised"

# Bits left uncertain about a value, up to which a word is removed or generalised.
REMOVE_BITS, GENERALISE_BITS = 0.25, 1.0
# Distinct texts in which a word must stand together with the same value.
MIN_TEXTS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIM = ".,;:!?()[]{}<>\"'|*#$%&"
# Stands for the characters of protected values; no valid text has it.
_HIDDEN = "\ud800"


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, last, at = [], 0, -1, text.find("@")
    while at >= 0:
        before = text[max(end, last + 1):at]
        start = len(before.rstrip(_LOCAL)) + at - len(before)
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, m.end()))
            end = m.end()
        last, at = at, text.find("@", max(at + 1, end))
    return found


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def format_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all values with a known format, by kind and then by start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def plain_word(word: str) -> str:
    """A word in lower case without the punctuation around it; empty if it is part of a protected value."""
    return "" if _HIDDEN in word else word.strip(_TRIM).lower()


def _hidden(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with protected values covered, at its full length."""
    chars = list(text)
    for _, start, end in spans:
        chars[start:end] = _HIDDEN * (end - start)
    return "".join(chars)


def _values(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """Hashes of the distinct protected values of a text."""
    values = {f"{kind}:{''.join(text[start:end].lower().split())}" for kind, start, end in spans}
    return [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True) for v in values]


def _words(text: str, spans: list[tuple[str, int, int]]) -> list[str]:
    """The distinct words of a text outside its protected values."""
    return list({plain_word(w) for w in set(_hidden(text, spans).split())} - {""})


def find_personal_data(docs: DataFrame, remove_bits: float = REMOVE_BITS, generalise_bits: float = GENERALISE_BITS,
                       min_texts: int = MIN_TEXTS) -> DataFrame:
    """Spans of personal data in every document: doc_id, mark, spans.

    Spans of known formats come first, by kind and start; those of revealing
    words follow. ``mark`` is a digest of the text: repeated ids with different
    texts have results of their own, and equal texts count once in the
    statistics. A null or empty text has no spans.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("text").alias("mark"))

    def scan(batches):
        for batch in batches:
            bodies = batch.column("text").to_pylist()
            spans = [format_spans(t) for t in bodies]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"),
                 pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], SPAN_ARROW),
                 pa.array([_values(t, s) for t, s in zip(bodies, spans)], pa.list_(pa.int64())),
                 pa.array([_words(t, s) if s else [] for t, s in zip(bodies, spans)], pa.list_(pa.string()))],
                names=["doc_id", "mark", "found", "values", "words"])

    found = written(texts.mapInArrow(
        scan, f"doc_id long, mark long, found {SPAN_TYPE}, values array<long>, words array<string>"),
        "personal-data")
    values = found.select("mark", F.explode("values").alias("value")).distinct()
    often = values.groupBy("value").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts)
    values = written(values.join(often, "value"), "repeated-values")
    most = values.agg(F.max("texts")).first()[0] or 0
    # A word in more texts with values than this is common, one in fewer than min_texts too rare.
    least = 2.0 ** -generalise_bits
    words = found.select("mark", F.explode("words").alias("word")).distinct()
    around = written(words.groupBy("word").agg(F.count("*").alias("around"))
                     .where((F.col("around") >= min_texts) & (least * F.col("around") <= most)), "words-with-values")
    together = (words.join(around, "word").join(values, "mark").where(least * F.col("around") <= F.col("texts"))
                .groupBy("value", "word", "around").agg(F.count("*").alias("together")))
    suspects = written(
        together.where((F.col("together") >= min_texts) & (F.col("together") >= least * F.col("around")))
        .groupBy("word").agg(F.max("together").alias("together"))
        .select("word", "together", F.crc32(F.encode("word", "utf-8")).alias("code")), "revealing-words")
    revealing = _occurrences(texts, suspects, remove_bits, generalise_bits)
    return (found.select("doc_id", "mark", "found").join(revealing, ["doc_id", "mark"], "left")
            .select("doc_id", "mark", F.concat("found", F.coalesce(
                "more", F.array().cast(SPAN_TYPE))).alias("spans")))


def _occurrences(texts: DataFrame, suspects: DataFrame, remove_bits: float, generalise_bits: float) -> DataFrame:
    """Spans of revealing words by document, with their frequency counted over all texts."""
    marks = membership_bits(suspects, "code")

    def search(batches):
        for batch in batches:
            rows = []
            for doc_id, mark, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "mark", "text"))):
                raw = list(set(text.split()))
                plain = [plain_word(w) for w in raw]
                codes = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in plain), np.int64, len(raw))
                hits = {raw[i]: plain[i] for i in np.flatnonzero(marked(codes, marks)) if plain[i]}
                if hits:
                    either = "|".join(re.escape(w) for w in sorted(hits, key=len, reverse=True))
                    for m in re.finditer(rf"(?<!\S)(?:{either})(?!\S)", _hidden(text, format_spans(text))):
                        start = m.start() + len(m[0]) - len(m[0].lstrip(_TRIM))
                        rows.append((doc_id, mark, hits[m[0]], start, start + len(m[0].strip(_TRIM))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], names=schema.names)

    schema = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("word", pa.string()), ("start", pa.int32()),
                        ("end", pa.int32())])
    places = written(texts.mapInArrow(search, "doc_id long, mark long, word string, start int, end int"), "word-places")
    texts_with = places.select("word", "mark").distinct().groupBy("word").agg(F.count("*").alias("texts"))
    left = -F.log2(F.col("together") / F.greatest("texts", "together"))
    revealing = written(suspects.join(texts_with, "word").withColumn("left", left).where(F.col("left") <= generalise_bits)
                        .select("word", F.when(F.col("left") <= remove_bits, REMOVED).otherwise(GENERALISED).alias("kind")),
                        "revealing-kinds")
    return (places.join(revealing, "word").groupBy("doc_id", "mark")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("at"))
            .select("doc_id", "mark", F.transform("at", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("more")))


def sanitise(docs: DataFrame, **limits) -> DataFrame:
    """Documents with personal data in ``text`` replaced by its kind in angle brackets.

    ``limits`` are those of ``find_personal_data``.
    """
    spans = (find_personal_data(docs, **limits).where(F.size("spans") > 0)
             .groupBy("doc_id", "mark").agg(F.first("spans").alias("_spans")))
    key = [F.col("_id").eqNullSafe(F.col("doc_id")), F.col("_mark") == F.col("mark")]
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").cast("long").alias("_id"),
                       F.xxhash64("text").alias("_mark")).join(spans, key, "left").select("_doc.*", "_spans")

    def clean(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [redacted(t, sorted(((s["kind"], s["start"], s["end"]) for s in found or []), key=lambda s: s[1:]))
                     for t, found in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist())]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.drop_columns(["_spans"])

    return rows.mapInArrow(clean, T.StructType(rows.schema.fields[:-1]))
