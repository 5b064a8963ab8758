"""Test that encoding with cached fragments produces the same token IDs as encoding full texts."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from marketmart.llm import tokenizer
from marketmart.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from marketmart.llm.tokenizer import Encoder, vocabulary_path

TEXT_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 aAsZ'.<=1é×ßΣİ̸́中📦\0",
    "'ll",
    "<|endoftext|>",
    "word",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), max_size=5)


def assert_same_ids(path: str, examples: int) -> None:
    encoder = Encoder(path)
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True

    @settings(max_examples=examples, deadline=None, database=None)
    @given(TEXTS)
    def check(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(["before", *texts])[1:], end_id=7)
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]

    check()


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_token_ids_match_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED", 100)
    assert_same_ids(vocabulary_path(vocabulary), examples=600)


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    assert_same_ids(str(tmp_path / "prefixing.json"), examples=50)
