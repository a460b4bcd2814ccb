"""Test that the chunk and word fast paths produce the same token IDs as the reference tokenizer on the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from patronage.llm.tokens.tokenizer import library_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    load_reference_tokenizer,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\n", "\r", "\xa0", "a", "The", "'s", ".", "Σ", "İ", "́", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoders(request):
    tokenizer = load_reference_tokenizer(request.param)
    return tokenizer, library_encoder(tokenizer.to_str())


def test_characters_in_every_word_position_match_reference(encoders):
    tokenizer, encode = encoders
    texts = EDGE_CASE_TEXTS + [
        f"{c} {c}{c} {c}x\nX{c} x{c}é\n{c}" for c in map(chr, range(0x600))
    ]
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(tokenizer, texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY | st.characters(max_codepoint=0x600)).map("".join),
        min_size=1,
    )
)
def test_arbitrary_words_and_line_breaks_match_reference(encoders, texts):
    tokenizer, encode = encoders
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize("added", ["blorf", "two words"])
def test_word_like_added_tokens_match_reference(added):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    texts = [f"a {added} un{added}ed", None]
    tokenizer.add_tokens([added])
    assert library_encoder(tokenizer.to_str())(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(tokenizer, texts)
