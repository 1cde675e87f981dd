"""Secret scans: known key formats, and strings that look random.

Candidate strings are searched by a window that slides over them. The Shannon
entropy inside the window, over the characters of one class, is kept up to
date by the count of the character that enters and of the one that leaves.
Strings of an allow-list, such as identifiers and sample keys, are not
reported for their entropy.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fareworth.llm.common import SPAN_ARROW, SPAN_TYPE, redacted
from fareworth.session import ship_package

# The kinds with a fixed format, in the order in which equal starts are listed.
FORMATS = ("assign", "access", "hex")

_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Strings long enough for the window, in the characters of encoded keys.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}")

# Character classes, smallest alphabet first: pattern of the whole string, window,
# least entropy in bits per character. A window has fewer bits than its alphabet
# allows. Of random base32, single-case and mixed-case strings as long as the
# window, one in a hundred stays below the limit. Strings with separators, such
# as paths, have to reach more.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 20, 3.0), (re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 20, 3.35),
           (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 20, 3.4), (re.compile(r"[A-Za-z0-9]+"), 20, 3.6),
           (re.compile(r"[A-Za-z0-9+/=_-]+"), 20, 3.9))

# Never reported for entropy: UUIDs, sample keys, one character again and again.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(example|sample|dummy|xxxx).*", r"(.)\1+")


def window_entropy(text: str, window: int) -> float:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row."""
    counts: dict[str, int] = {}
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    total = least = 0.0
    for i, char in enumerate(text):
        if i >= window:
            old = text[i - window]
            total += weight[counts[old] - 1] - weight[counts[old]]
            counts[old] -= 1
        have = counts.get(char, 0)
        total += weight[have + 1] - weight[have]
        counts[char] = have + 1
        if i == window - 1 or i >= window and total < least:
            least = total
    return math.log2(window) - least / window if len(text) >= window else 0.0


def secret_spans(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in a text, by start and then by kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    for m in _CANDIDATE.finditer(text):
        found += [(m.start() + x.start(), 2, m.start() + x.end()) for x in _HEX.finditer(m[0])]
        word = m[0].strip("=-_/+")
        if any(c.isdigit() for c in word) and any(c.isalpha() for c in word) and not any(
                p.fullmatch(word) for p in allowed):
            _, window, least = next(c for c in CLASSES if c[0].fullmatch(word))
            if window_entropy(word, window) >= least:
                start = m.start() + m[0].index(word)
                if not any(s <= start and start + len(word) <= e for s, _, e in found):
                    found.append((start, 3, start + len(word)))
    return [((*FORMATS, "entropy")[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, allow: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``secrets``: kind, start and end (in characters) of every secret in ``text``.

    Kinds are those of ``FORMATS`` and ``entropy``. A null or empty text has
    none. ``allow`` lists patterns of whole strings that aren't reported for
    entropy. An input column named secrets is replaced.
    """
    return _scan(docs, allow, redact=False)


def redact_secrets(docs: DataFrame, allow: Sequence[str] = ALLOWED) -> DataFrame:
    """Replace every secret in ``text`` by its kind in angle brackets; overlapping ones by the first."""
    return _scan(docs, allow, redact=True)


def _scan(docs: DataFrame, allow: Sequence[str], redact: bool) -> DataFrame:
    ship_package(docs.sparkSession)
    rows = docs if redact else docs.select(*(c for c in docs.columns if c != "secrets"))

    def scan(batches):
        allowed = [re.compile(p) for p in allow]
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [secret_spans(t, allowed) if t else [] for t in texts]
            if redact:
                at = batch.schema.get_field_index("text")
                clean = pa.array([redacted(t, s) for t, s in zip(texts, spans)], batch.schema.field(at).type)
                yield batch.set_column(at, batch.schema.field(at), clean)
            else:
                found = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, SPAN_ARROW)],
                                                 names=[*batch.schema.names, "secrets"])

    schema = rows.schema if redact else T.StructType(
        [*rows.schema.fields, T.StructField("secrets", T._parse_datatype_string(SPAN_TYPE))])
    return rows.mapInArrow(scan, schema)
