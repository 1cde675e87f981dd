"""Encoding, decoding and token files against the tokenizer libraries on whole texts."""

import json
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareworth.llm import bpe, token_files
from fareworth.llm.jobs import RANKS, TOKENIZER, vocabulary
from fareworth.llm.words import SPLIT_PATTERN, rank_tokens

# Made up for the test: white space in odd places, several scripts, long runs.
TEXTS = [
    None, "", " ", "  ", "a", "a  b", "  lead and trail  ", "x \n", "def f():\n    return 1\n", "don't 'real'!!'s",
    "日本語 テスト", "naïve café　x", "\n\nfoo\n bar \n", "tab\tand\x1cother", "👩‍👩‍👧 family",
    "word " * 700, "=" * 900, "a" * 700 + " " * 400 + "b", "It's we'll " * 120, "same text", "same text",
]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary(RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_tokens(ranks), special_tokens={})


def texts_table(spark, texts=TEXTS):
    # The extra columns have the names of the outputs.
    return spark.createDataFrame([(i % 18, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, decoded string")


@pytest.mark.parametrize("chunk,overlap", [(50_000, 1_000), (64, 16), (200, 40)])
def test_chunked_encoding_equals_whole_texts_and_decodes(spark, ranks, library, chunk, overlap):
    encoded = bpe.encode_texts(texts_table(spark), ranks, chunk, overlap)
    rows = bpe.decode_tokens(encoded, ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_encoding_of_an_empty_table(spark, ranks):
    assert bpe.encode_texts(texts_table(spark).limit(0), ranks).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\tab'sé!1 界"), max_size=30), min_size=1, max_size=6))
def test_words_encode_like_whole_texts(texts):
    import pyarrow as pa

    from fareworth.llm.words import rank_encoder

    encoder = rank_encoder(vocabulary(RANKS))
    offsets, ids = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [list(x) for x in encoder.encode_all(texts)]


def fresh_encoder(given_texts):
    """A tokenizer's encoder that knows no words yet, and lists the texts that it gives to the library."""
    import pyarrow as pa

    from fareworth.llm.words import WordEncoder, tokenizer_encoder

    whole = tokenizer_encoder(vocabulary(TOKENIZER)).encode_all
    names = json.loads(vocabulary(TOKENIZER))["model"]["vocab"]
    encoder = WordEncoder(lambda texts: given_texts.extend(texts) or whole(texts), {i: t for t, i in names.items()})

    def check(texts):
        offsets, ids = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [list(x) for x in whole(texts)]

    return check


def test_a_known_word_is_not_encoded_again_for_the_symbols_after_it():
    given_texts = []
    check = fresh_encoder(given_texts)
    check(["so many harbours"])
    given_texts.clear()
    check(["so harbours, harbours. harbours's harbours-2 harbours!\nmany"])
    assert "harbours" not in "".join(given_texts)


def test_words_that_share_a_hash_stay_apart(monkeypatch):
    from fareworth.llm import words

    monkeypatch.setattr(words, "word_hashes", lambda x: np.zeros(len(x), np.int64))
    check = fresh_encoder([])
    for texts in (["one two, three", "two"], ["a three two one, four"], ["x four. three"]):
        check(texts)


@pytest.mark.parametrize("bits", [1, 7, 8, 11, 16, 17, 32])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for start, stop in ((0, 1000), (0, 0), (3, 4), (501, 777)):
        assert token_files.unpack_ids(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    config = vocabulary(TOKENIZER)
    tokenizer = Tokenizer.from_str(config.decode())
    tokenizer.encode_special_tokens = True
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(texts_table(spark), config, path, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(i % 18 for i in range(len(TEXTS)))
    want = sorted((i % 18, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]))
                  for i, t in enumerate(TEXTS))
    assert sorted((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == want
    start = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]) // 4)
        start += row["n_tokens"]
    assert zlib.crc32(bytes(rows[0]["ids"])) > 0


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "none")
    token_files.write_token_files(texts_table(spark).limit(0), vocabulary(TOKENIZER), path)
    assert token_files.read_token_files(spark, path).count() == 0
