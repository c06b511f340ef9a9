import os
import random
import sys

import numpy as np
import pytest
import tiktoken

from alertlake.llm import byte_pairs as B

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokens():
    return B.read_ranks(RANKS)


@pytest.fixture(scope="module")
def codec(tokens):
    return B.Codec(tokens)


@pytest.fixture(scope="module")
def public(tokens):
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(codec, text):
    return np.frombuffer(codec.encode(text), "<u4").tolist()


def test_every_token_has_its_own_slot(codec, tokens):
    assert sorted(codec.table.ids) == list(range(len(tokens)))
    assert all(codec.rank(t) == i for i, t in enumerate(tokens))
    assert codec.rank(b"no such token at all") is None


def test_every_character_as_the_public_library(codec, public):
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 5000):
        text = "a".join(characters[start : start + 5000])
        assert _ids(codec, text) == public.encode_ordinary(text)


def test_random_texts_as_the_public_library(codec, public):
    rng = random.Random(2)
    alphabets = ["ab", "etaoin shrdlu'", "aé日𝒳 \n\t", "0123 .,'s't're", "<|endoftext|> "]
    for _ in range(400):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 300)))
        assert _ids(codec, text) == public.encode_ordinary(text)


def test_one_very_long_word_goes_and_comes_back(codec, tokens):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(200_000))
    assert B.token_bytes(tokens, codec.encode(text)) == text.encode()


def test_rows_go_and_come_back(spark):
    texts = [None, "", "That and onesen.", "That and onesen.", "\x00 ß\r\n  end "]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    rows = B.decoded(B.encoded(docs, RANKS), RANKS).collect()
    assert {r.doc_id: bytes(r.text).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert B.encoded(docs.limit(0), RANKS).count() == 0
