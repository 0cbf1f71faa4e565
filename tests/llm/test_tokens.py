import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playstats.llm.tokens import read_encoder, with_decoded, with_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def encoder():
    return read_encoder(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


#: Pieces that are cut in special ways: contractions, white space, added tokens, new characters.
PIECES = ["a", "the", " ", "\n", " ", "'s", "'LL", "12", "٣", "é", "漢字", "=", "😀", "<|endoftext|>", "<|", "\U0003d000"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PIECES), max_size=15).map("".join)))
def test_tokens_equal_the_library(encoder, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == ids
    assert encoder.decode(ids) == text


@pytest.mark.parametrize("text", ["a" * 30_000, "ab" * 20_000, "=" * 9_999 + "x", " " * 5_000, "the cat " * 9_000])
def test_very_long_texts(encoder, library, text):
    assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_fragments_join_to_the_piece_and_no_token_spans_a_cut(encoder):
    piece = " naïveté漢字".encode()
    parts = encoder.fragments(piece)
    assert b"".join(parts) == piece and len(parts) > 1
    for left, right in zip(parts, parts[1:]):
        assert not any(left[-1:] + right[:1] in token for token in encoder.bytes_of.values())


def test_documents_with_odd_rows(spark, encoder):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (2, "hello there", 5)], "id int, text string, tokens int")
    found = with_decoded(with_tokens(docs, encoder), encoder).collect()
    assert [(len(r.tokens), r.decoded) for r in found] == [(0, ""), (0, ""), (2, "hello there")]
    both = with_tokens(docs, encoder, decoded="text_again").collect()
    assert [(r.id, len(r.tokens), r.text_again) for r in both] == [(1, 0, ""), (1, 0, ""), (2, 2, "hello there")]
    assert with_tokens(docs.limit(0), encoder).count() == 0
