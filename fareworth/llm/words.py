"""Encoding of whole batches of texts word by word, with each distinct word encoded once.

Byte-level BPE vocabularies that split texts by the usual pattern (letters,
digits or symbols with one leading space; white space) never join what stands
before a space to what follows it, unless white space stands on both sides.
Nor do they join a letter to a symbol after it. So texts are cut at such places,
distinct pieces are encoded together, and the ids are put in place by array
operations.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareworth.llm.common import word_hashes

# How the rank files split a text before encoding.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A space with white space on both sides, or at the end after white space.
_WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TANGLED = f"{_WHITE} (?:{_WHITE}|$)"

# Pieces without a space before them, or that white space joins to their neighbours.
_ALONE = f"^[^ ]|^$|^ {_WHITE}|{_WHITE}$"

# ASCII letters, and ASCII symbols and digits.
_LETTER, _SYMBOL = "[A-Za-z]", r"[!-@\[-`{-~]"
_IS_LETTER, _IS_SYMBOL = (np.array([bool(re.match(kind, chr(i))) for i in range(256)]) for kind in (_LETTER, _SYMBOL))

# Remembered words take some hundred bytes each in every Python worker.
MAX_WORDS = 200_000
TOKENIZER_WORDS = 1_500_000
JOINED_WORDS = 20_000


class WordEncoder:
    """Encodes Arrow string arrays; remembers about ``most`` pieces of words between batches.

    ``encode_all`` encodes a list of strings; ``tokens`` gives the characters
    or bytes of every token by its id, one character for each byte.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[Sequence[int]]], tokens: dict[int, str],
                 most: int = MAX_WORDS):
        self.encode_all, self.most = encode_all, most
        self.widths = np.zeros(max(tokens) + 1, np.int64)
        self.widths[list(tokens)] = [len(t) for t in tokens.values()]
        # If no token crosses from a letter to a symbol, the two sides have the same ids apart.
        self.cuts = not any(map(re.compile(_LETTER + _SYMBOL).search, tokens.values()))
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.counts = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.int32)
        self.hashes = np.zeros(0, np.int64)  # of all pieces, in order
        self.places = np.zeros(0, np.int32)  # where the piece of each hash is

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than texts) and ids of all texts; null is the empty text."""
        texts = pc.fill_null(texts, "")
        tangled = pc.match_substring_regex(texts, _TANGLED).to_numpy(zero_copy_only=False)
        plain_counts, plain_ids = self._plain(texts.filter(pa.array(~tangled)))
        if not tangled.any():
            return np.concatenate([[0], np.cumsum(plain_counts)]), plain_ids
        whole = self._each(texts.filter(pa.array(tangled)))
        counts = np.zeros(len(texts), np.int64)
        counts[~tangled], counts[tangled] = plain_counts, whole[0]
        ids = np.empty(counts.sum(), np.int32)
        ids[np.repeat(~tangled, counts)], ids[np.repeat(tangled, counts)] = plain_ids, whole[1]
        return np.concatenate([[0], np.cumsum(counts)]), ids

    def _each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and ids of texts that are encoded one by one."""
        found = self.encode_all(texts.to_pylist())
        counts = np.fromiter(map(len, found), np.int32, len(found))
        return counts, np.fromiter(itertools.chain.from_iterable(found), np.int32, counts.sum())

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        words = split.flatten()
        coded = words.dictionary_encode()
        slots = coded.indices.to_numpy().copy()
        # The first word of a text has no space before it, so it is encoded anew.
        slots[first] = len(coded.dictionary) + np.arange(len(first))
        learned = [self._distinct(coded.dictionary), self._each(words.take(pa.array(first)))]
        counts, ids = _picked(*map(np.concatenate, zip(*learned)), slots)
        return np.add.reduceat(counts, first, dtype=np.int64), ids

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and ids of distinct words, each with a space before it."""
        pieces = pc.binary_join_element_wise("", words, " ")
        if self.cuts:  # many words differ only in the symbols after them
            pieces = _cut(pieces)
        coded = pieces.dictionary_encode()
        slots = self._slots(coded.dictionary)[coded.indices.to_numpy()]
        counts, ids = _picked(self.counts, self.pool, slots)
        return counts.reshape(len(words), -1).sum(axis=1, dtype=np.int32), ids

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Places of distinct pieces in the memory; new ones are added."""
        if len(self.pieces) > self.most:
            self._forget()
        # Looking up hashes takes time by the number of pieces given, not of those remembered.
        hashes = word_hashes(pc.binary_join_element_wise("", pieces, " ").cast(pa.large_string()))
        slots = self._remembered(pieces, hashes)
        new = np.flatnonzero(slots < 0)
        alone = pc.match_substring_regex(pieces.take(pa.array(new)), _ALONE).to_numpy(zero_copy_only=False)
        joint, single = new[~alone], new[alone]
        new = np.concatenate([joint, single])
        slots[new] = len(self.pieces) + np.arange(len(new))
        learned = [self._joint(pieces.take(pa.array(joint))), self._each(pieces.take(pa.array(single)))]
        self.pieces = pa.concat_arrays([self.pieces, pieces.take(pa.array(new))])
        self.counts = np.concatenate([self.counts, *(x[0] for x in learned)])
        self.pool = np.concatenate([self.pool, *(x[1] for x in learned)])
        new = new[np.argsort(hashes[new])]
        at = np.searchsorted(self.hashes, hashes[new])
        self.hashes, self.places = np.insert(self.hashes, at, hashes[new]), np.insert(self.places, at, slots[new])
        return slots

    def _remembered(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Places of pieces in the memory, -1 for those that aren't there or share their hash with another."""
        slots = np.full(len(pieces), -1)
        if not len(self.pieces):
            return slots
        order = np.argsort(hashes)  # searches in order are faster
        at = np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[order]
        order, places = order[hit], self.places[at[hit]]
        same = pc.equal(self.pieces.take(pa.array(places)), pieces.take(pa.array(order))).to_numpy(zero_copy_only=False)
        slots[order[same]] = places[same]
        return slots

    def _joint(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many pieces as few long texts and cut the ids where the bytes of each piece end."""
        cuts = np.append(np.arange(0, len(pieces), JOINED_WORDS), len(pieces)).astype(np.int32)
        ids = self._each(pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), pieces), ""))[1]
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64)
        token_ends = np.cumsum(self.widths[ids])
        last = np.searchsorted(token_ends, ends)
        if not np.array_equal(token_ends[last], ends):
            raise ValueError("the vocabulary joins text across a space; words can't be encoded one by one")
        return np.diff(last + 1, prepend=0).astype(np.int32), ids


def _cut(words: pa.StringArray) -> pa.StringArray:
    """Two pieces of every word, cut at the first symbol after a letter; the second may be empty."""
    offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4)
    data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
    places = np.append(np.flatnonzero(_IS_LETTER[data[:-1]] & _IS_SYMBOL[data[1:]]) + 1, len(data))
    both = np.empty(2 * len(words) + 1, np.int32)
    both[::2] = offsets
    both[1::2] = np.minimum(places[np.searchsorted(places, offsets[:-1], "right")], offsets[1:])
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(both), words.buffers()[2])


def _picked(counts: np.ndarray, pool: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts and ids of the entries at ``slots``; the pool has the ids of all entries in a row."""
    starts = np.cumsum(counts, dtype=np.int64) - counts
    counts = counts[slots]
    at = np.repeat(starts[slots] - np.cumsum(counts, dtype=np.int64) + counts, counts)
    at += np.arange(len(at))
    return counts, pool[at]


def rank_tokens(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@functools.lru_cache(maxsize=1)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """The bytes of every token id of a rank file."""
    return {i: token for token, i in rank_tokens(ranks).items()}


@functools.lru_cache(maxsize=1)
def rank_encoder(ranks: bytes) -> WordEncoder:
    """An encoder by the ranks of a vocabulary, given as the content of its file.

    A Python worker keeps it, and the words it knows, for later tasks.
    """
    import tiktoken

    tokens = rank_tokens(ranks)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
    return WordEncoder(lambda texts: [encoding.encode_ordinary(t) for t in texts],
                       {i: t.decode("latin-1") for t, i in tokens.items()})


@functools.lru_cache(maxsize=1)
def tokenizer_encoder(config: bytes) -> WordEncoder:
    """An encoder by a byte-level BPE tokenizer, given as the content of its JSON file.

    A Python worker keeps it, and the words it knows, for later tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(config.decode())
    tokenizer.encode_special_tokens = True
    # Each character of a token's name in the file stands for one byte.
    tokens = {i: t for t, i in json.loads(config)["model"]["vocab"].items()}
    return WordEncoder(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                       tokens, TOKENIZER_WORDS)
