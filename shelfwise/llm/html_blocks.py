"""Web pages as sequences of text blocks, each with the elements it stands in."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np

PATH_BUCKETS = 256

# Elements whose content is no text of the page, comments, and tags; what stands between them is text.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe|template)(?=[\s/>])[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[a-z]+", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_NO_CONTENT = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of their kind starts, though no end tag says so.
_SELF_ENDING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Block:
    text: str
    elements: bytes  # one bit a bucket: whether an open element has a name that falls into it
    linked: int  # characters inside links


def _buckets(tag: str, attributes: str) -> list[int]:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    words = {"<" + tag, *(word.lower() for word in _NAME_WORDS.findall(names))}
    return [crc32(word.encode()) % PATH_BUCKETS for word in words]


def split_blocks(html: str) -> list[Block]:
    """The texts between block elements, in page order: character references decoded, white space as one blank.

    Ends of the page inside a tag, comment or script end that too. Empty texts are no blocks.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, list[int]]] = []
    opened: Counter = Counter()
    elements = np.zeros(PATH_BUCKETS, np.int32)
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, np.packbits(elements > 0).tobytes(), linked))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        while True:
            name, buckets = stack.pop()
            opened[name] -= 1
            for bucket in buckets:
                elements[bucket] -= 1
            if name == tag:
                return

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text) if "&" in text else text
        pieces.append(text)
        linked += len(text) if opened["a"] else 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        ending, tag, attributes = found.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in _INLINE:
            end_block()
        if ending:
            if opened[tag]:
                close(tag)
        elif tag not in _NO_CONTENT:
            ends = "p" if tag not in _INLINE and tag not in _SELF_ENDING else tag
            if ends in _SELF_ENDING and opened[ends]:
                above = next((name for name, _ in reversed(stack) if name not in _INLINE and (name != "p" or ends == "p")), "")
                if above == ends:
                    close(ends)
            buckets = _buckets(tag, attributes)
            stack.append((tag, buckets))
            opened[tag] += 1
            for bucket in buckets:
                elements[bucket] += 1
    add(html[at:])
    end_block()
    return blocks
