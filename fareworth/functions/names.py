"""Similarity from 0 to 100 of two person names, as a Spark column.

Names are compared as lower-case letters, with their vowel signs, and digits of
any script; accents on letters that Latin, Greek and Cyrillic build from a base
letter don't count. The score is the best of
three views, each a share of what agrees:

- edit distance of the names with their words in alphabetical order, which
  forgives swapped names and typing errors;
- edit distance of the names without blanks, which forgives glued names;
- letters of shared words among those of the shorter name, at nine tenths,
  which forgives a missing first or last name.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_SCALE = 0.9

# Lower-case letters of these blocks that are a base letter with accents, and their base letters.
_BLOCKS = (range(0xC0, 0x250), range(0x370, 0x530), range(0x1E00, 0x2000))
_FOLDED = {chr(c): base for block in _BLOCKS for c in block
           if (base := unicodedata.normalize("NFD", chr(c))[0]) != chr(c) and base.isalpha()}
# Letters that stand for others without being composed of them.
_FOLDED |= {"ø": "o", "ł": "l", "đ": "d", "ı": "i", "ð": "d"}
_SPELLED = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}


def folded(name: Column) -> Column:
    """The name in lower case without accents."""
    name = F.translate(F.lower(name), "".join(_FOLDED), "".join(_FOLDED.values()))
    for letter, spelled in _SPELLED.items():
        name = F.replace(name, F.lit(letter), F.lit(spelled))
    return F.regexp_replace(name, "[\\u0300-\\u036f]", "")


def _words(name: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.regexp_replace(folded(name), r"[^\p{L}\p{M}\p{N}]+", " "), " "), lambda w: w != ""))


def _closeness(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest > 0, 1 - F.levenshtein(a, b) / longest).otherwise(0.0)


def name_score(name: Column, other: Column) -> Column:
    """0-100 similarity of two name columns; null when either is null, 0 when either is empty."""
    a, b = _words(name), _words(other)
    letters = [F.array_join(w, "") for w in (a, b)]
    ordered = _closeness(F.array_join(F.array_sort(a), " "), F.array_join(F.array_sort(b), " "))
    glued = F.greatest(_closeness(*letters), _closeness(letters[0], F.array_join(F.reverse(b), "")),
                       _closeness(F.array_join(F.reverse(a), ""), letters[1]))
    shorter = F.least(*(F.length(x) for x in letters))
    part = F.length(F.array_join(F.array_intersect(a, b), "")) / F.greatest(shorter, F.lit(1)) * PART_SCALE
    score = F.when(shorter == 0, 0).otherwise(F.round(100 * F.greatest(ordered, glued, part)))
    return F.when(name.isNotNull() & other.isNotNull(), score).cast("int")
