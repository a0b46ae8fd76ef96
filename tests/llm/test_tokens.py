import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import tokens
from shelfwise.llm.tokens import WordEncoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
KNOWN = {name: (WordEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))) for name in FILES}
WORDS = ["The", "the", "Ünïcode", "ÀÉß", "it's", "don't", "a-b", "x12y", "2024", "3.14", "***", "&&&", "end.", "(see", "\"so\"", "ß", "ſ", "É", "é",
         "<|endoftext|>", "<|end", "日本", "😀", "\0", "ª²", "µ", "İ", "Σας", "_", "[x]", "\\", "^~`"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*WORDS, " ", "  ", "\n", "\n\n", "\t", " ", "\r\n"]), max_size=12).map("".join))
@example(" ".join(WORDS))
@example("\n".join(WORDS))
@example("\n\n<|endoftext|>")
def test_word_by_word_equals_the_whole_text(text):
    for fast, whole in KNOWN.values():
        ids = next(fast.encode([text]))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_words_stay_right_when_the_memory_is_renewed(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MEMORY_WORDS", 3)
    monkeypatch.setattr(tokens, "_STEP_CHARS", 10)
    texts = [f"word{i % 7} and more words {i}" for i in range(60)] + [None, ""]
    fast, whole = WordEncoder(tokenizer_file(name)), KNOWN[name][1]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in fast.encode(texts)] == [
        whole.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_pieces_shared_by_words_are_merged_once(monkeypatch):
    merged, encoder = [], WordEncoder(tokenizer_file(FILES[0]))
    merge = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda pieces: merged.extend(pieces.to_pylist()) or merge(pieces))
    for text in ("a word. a word, a word!", "a word; a word."):
        list(encoder.encode([text]))
    assert sorted(merged) == sorted({"a", " word", " a", ".", ",", "!", ";"})
