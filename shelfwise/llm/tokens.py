"""Token ids of whole texts by a byte-pair tokenizer file, with a per-process memory of words.

A byte-pair vocabulary never merges across a border from a visible character to a following blank, so the
ids of a text are those of its blank-led words, one after the other. Words repeat far more often than
texts do, and pieces of words (letters, digits, signs) more often still: each distinct piece goes through the tokenizer once,
then comes from memory. Arrow splits the texts, numbers their words and pieces and puts the ids together, so Python handles
no single word.

Most of a tokenizer's time goes into finding the pieces of a text, not into merging them. Words of plain letters, digits and
signs are therefore cut here, and their pieces go to its model without that search; all others take the whole way.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
# Longer runs of blanks, or two before the end or a special token, which a tokenizer may join, other kinds of them, and zero characters: such texts are encoded whole.
_ODD = r"[\t\v\f\r\x00\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[ \n]{3}|[ \n]{2}(<|\z)"
_MEMORY_WORDS = 1_000_000
_LONGEST_KEPT = 100
_STEP_CHARS = 8_000_000
_WORDS_A_TEXT, _TEXTS_A_CALL = 500, 10
_SEPARATOR = " \0"  # stands apart from the words beside it; words that hold a zero character are encoded alone

_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", re.escape("!\"#$%&()*+,-./:;=>?@[\\]^_`{}~")  # no quotes of short forms, no marks of special tokens
_PLAIN = rf"\A[ \n]?[{_LETTERS}0-9{_SIGNS}]+\z"
#: How two kinds of tokenizer files cut a plain word, and whether they lower its letters.
_CUTS = {
    "ByteLevel": (f"( ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|\n)", False),
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+": (f"[ \n]?([{_LETTERS}]+|[0-9]|[{_SIGNS}]+)", True),
}
# A byte-level model reads each byte as a visible character: those that are stay, the others follow from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = np.zeros(256, "<u4")
_BYTE_CHARACTERS[_VISIBLE] = _VISIBLE
_BYTE_CHARACTERS[_BYTE_CHARACTERS == 0] = np.arange(256, 512 - len(_VISIBLE))
_TOKEN_ID = attrgetter("id")
_PIECES_A_CALL = 8
_END = 0xFFFFFFFF  # no token's id


def _cut_of(tokenizer: Tokenizer) -> tuple[str, bool] | None:
    """The tokenizer's way to cut a text, if it is one of :data:`_CUTS`."""
    config = json.loads(tokenizer.to_str())
    cutter, changes = config["pre_tokenizer"] or {}, [x["type"] for x in (config["normalizer"] or {}).get("normalizers", [])]
    if cutter.get("type") == "ByteLevel":
        known = cutter["use_regex"] and not cutter["add_prefix_space"] and config["normalizer"] is None
        return _CUTS["ByteLevel"] if known else None
    steps = cutter.get("pretokenizers", [])
    if [x["type"] for x in steps] == ["Split", "ByteLevel"] and changes == ["NFC", "Replace", "Lowercase"]:
        return _CUTS.get(steps[0]["pattern"].get("Regex"))
    return None


def _border_of(tokenizer: Tokenizer) -> int | None:
    """The id of a zero character, if the tokenizer's model merges it with nothing and reads no end of a word from its place."""
    model, character = json.loads(tokenizer.to_str())["model"], chr(_BYTE_CHARACTERS[0])
    if model.get("end_of_word_suffix") or model.get("continuing_subword_prefix") or any(character in "".join(x) for x in model["merges"]):
        return None
    return tokenizer.token_to_id(character)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; without a folder, in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._separator_bytes = len(self._separator) * ID_BYTES
        self._model, self._cut = self._tokenizer.model, _cut_of(self._tokenizer)
        self._border = _border_of(self._tokenizer) if self._cut else None
        self._forget_pieces()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes, in order; a null text has none."""
        waiting: list[str] = []
        chars = 0
        for text in texts:
            waiting.append(text or "")
            chars += len(waiting[-1])
            if chars >= _STEP_CHARS:
                yield from self._finish(waiting)
                chars = 0
        if waiting:
            yield from self._finish(waiting)

    def forget(self) -> None:
        """Give back the memory of words, so that a process that goes on to other work has room for it."""
        self._forget_pieces()
        pa.default_memory_pool().release_unused()

    def _forget_pieces(self) -> None:
        self._pieces, self._ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())

    def _finish(self, texts: list[str]) -> Iterator[bytes]:
        plain = pa.array(texts, pa.large_string())
        odd = pc.match_substring_regex(plain, _ODD)
        whole = {i: texts[i] for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()}
        texts.clear()  # long steps cost less a text: what a step no longer needs goes at once
        if whole:
            plain = pc.if_else(odd, "", plain)
        for blank in (" ", "\n"):  # a blank belongs to the word after it
            plain = pc.replace_substring(plain, blank, "\0" + blank)
        words = pc.split_pattern(plain, "\0")
        borders, numbered = words.offsets, words.flatten().dictionary_encode()
        del plain, words
        ids = self._ids_of(numbered.dictionary).take(numbered.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, "<i8")[borders.to_numpy()].tolist()
        del numbered, borders
        view, found = memoryview(data) if data else b"", self._encode_whole(set(whole.values()))
        for i, (start, end) in enumerate(zip(ends, ends[1:], strict=False)):
            yield found[whole[i]] if i in whole else bytes(view[start:end])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word: those of its pieces, one after the other. A word that is not plain is one piece."""
        if self._cut:
            pattern, lower = self._cut
            cut = pc.replace_substring_regex(words, pattern, r"\1" + "\0")
            words = pc.if_else(pc.match_substring_regex(words, _PLAIN), pc.utf8_lower(cut) if lower else cut, words)
        pieces = pc.split_pattern(words, "\0")
        numbered = pieces.flatten().dictionary_encode()
        ids = self._ids_of_pieces(numbered.dictionary).take(numbered.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, "<i8")[pieces.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), data])

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces, from memory if they are there; new ones are kept."""
        at = pc.index_in(pieces, self._pieces)
        unknown = at.is_null()
        new = pieces.filter(unknown)
        ids = pa.concat_arrays([self._ids, self._encode_pieces(new)])
        places = at.fill_null(0).to_numpy().astype(np.int64)
        places[unknown.to_numpy(zero_copy_only=False)] = len(self._ids) + np.arange(len(new))
        found = ids.take(pa.array(places))
        if len(ids) > _MEMORY_WORDS:  # what is still in use stays
            self._forget_pieces()
            new, ids = pieces, pa.concat_arrays([self._ids, found])
        known = pa.concat_arrays([self._pieces, new])
        short = pc.less_equal(pc.binary_length(known), _LONGEST_KEPT)
        self._pieces, self._ids = known.filter(short), ids.filter(short)
        return found

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece: the model merges plain ones, many a call; others take the tokenizer's whole way."""
        plain = pc.match_substring_regex(pieces, _PLAIN) if self._cut else pa.array(np.zeros(len(pieces), bool))
        others = pieces.filter(pc.invert(plain)).to_pylist()
        whole = self._encode_whole(set(others))
        merged = self._merge(pieces.filter(plain))
        places = np.empty(len(pieces), np.int64)
        is_plain = plain.to_numpy(zero_copy_only=False)
        places[is_plain], places[~is_plain] = np.arange(len(merged)), len(merged) + np.arange(len(others))
        return pa.concat_arrays([merged, pa.array([whole[x] for x in others], pa.large_binary())]).take(pa.array(places))

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """The ids of plain pieces; if a border keeps them apart, the model gets several a call."""
        step = _PIECES_A_CALL if self._border is not None else 1
        groups = pa.ListArray.from_arrays([*range(0, len(pieces), step), len(pieces)], pieces.cast(pa.string()))
        _, offsets, data = pc.binary_join(groups, "\0").buffers()
        text = _BYTE_CHARACTERS[np.frombuffer(data or b"", np.uint8)].tobytes().decode("utf-32-le")
        ends = np.frombuffer(offsets, "<i4")[:len(groups) + 1].tolist()
        ids = array("I")
        for start, end in zip(ends, ends[1:], strict=False):
            ids.extend(map(_TOKEN_ID, self._model.tokenize(text[start:end])))
            ids.append(_END)
        found = np.array(ids, "<u4")
        border = found == _END
        if self._border is not None:
            border |= found == self._border
        ends = np.concatenate([[0], np.flatnonzero(border) - np.arange(len(pieces))]) * ID_BYTES
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(found[~border])])

    def _encode_whole(self, words: set[str]) -> dict[str, bytes]:
        """Words led by one blank are encoded joined, many a call, and cut apart at the separator's ids."""
        joined = [word for word in words if word[:1] in " \n" and word[1:2] not in " \n" and "\0" not in word]
        alone = list(words.difference(joined))
        parts = [joined[i:i + _WORDS_A_TEXT] for i in range(0, len(joined), _WORDS_A_TEXT)]
        out = {}
        for start in range(0, len(parts), _TEXTS_A_CALL):
            call = parts[start:start + _TEXTS_A_CALL]
            found = self._tokenizer.encode_batch_fast([_SEPARATOR.join([*part, ""]) for part in call],
                                                      add_special_tokens=False)
            for part, encoding in zip(call, found, strict=True):
                ids = np.array(encoding.ids, dtype="<u4")
                ends = (np.flatnonzero(ids == self._separator[-1]) + 1) * ID_BYTES
                data, at = ids.tobytes(), 0
                for word, end in zip(part, ends.tolist(), strict=True):
                    out[word] = data[at:end - self._separator_bytes]
                    at = end
        for start in range(0, len(alone), _WORDS_A_TEXT):
            part = alone[start:start + _WORDS_A_TEXT]
            found = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            out.update((word, _as_bytes(x.ids)) for word, x in zip(part, found, strict=True))
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder a process, as reading a tokenizer's file takes long; a task that is done makes it forget its words."""
    return WordEncoder(tokenizer_path)
