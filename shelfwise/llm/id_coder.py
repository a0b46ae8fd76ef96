"""Lossless coding of token ids: a context-mixing model drives a range coder, block by block.

A block is coded on its own: its model starts empty, and a checksum guards its ids. Three orders share the range of
each next id: order 2 holds the ids that followed the same two ids before, order 1 those that followed the same id,
order 0 all ids; within an order, an id's part grows with its count. How often an order served lately in contexts as
frequent and as varied as this one sets its share.

A block is cut into lanes that are coded side by side, one id of each a step, with array operations. The model is the
same for all lanes and learns from what they have coded at steps further and further apart. All parts of the range are
fractions of a power of two, so the coder is one of asymmetric numeral systems: its encoder goes from the last step to the
first, its decoder from the first to the last, and all lanes share one row of words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 1 << 21
MAX_ID = 65_535
_LANES, _LEAST_STEPS = 8192, 256
_PLACES = 1 << 18  # of order 0
_SHARE_BITS, _PART_BITS = 11, 20  # an order's share of the range, and an id's part of that share
_SHARES, _PART = 1 << _SHARE_BITS, (1 << _PART_BITS) - 1
_RANGE_BITS = _SHARE_BITS + _PART_BITS
_LEAST_STATE = 1 << _RANGE_BITS
_WORD_BITS = 32
_CODED_STEPS = 8  # steps whose parts are found at a time, so that they stay in the cache
#: Contexts are alike if their counts have as many bits and as many eighths of them brought a new id.
_COUNT_BITS = np.array([min(n.bit_length(), 7) for n in range(128)]) * 8


def _context(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The contexts of order 2, hashed to as many as order 1 has."""
    return (before * 40_503 + last * 25_717 >> 3) & MAX_ID


def _parts(before: np.ndarray, count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """The part of an order's share for ``count`` of ``total`` places, behind ``before`` others: its width, then its start."""
    low = np.ceil(before * float(1 << _PART_BITS) / total).astype(np.int64)
    high = np.ceil((before + count) * float(1 << _PART_BITS) / total).astype(np.int64)
    return high - low << _PART_BITS | low


class _Shares:
    """The share of each order in each context, by how the orders served before."""

    def __init__(self) -> None:
        self._served = np.full((2, 64), 1.0)
        self._asked = np.full((2, 64), 2.0)
        self._kind = np.zeros((2, MAX_ID + 1), np.int64)
        self.of = np.zeros((2, MAX_ID + 1), np.int64)

    def learn(self, contexts: tuple[np.ndarray, np.ndarray], order: np.ndarray) -> None:
        """Learn which order served the ids of these contexts."""
        for k in range(2):
            found = np.bincount((self._kind[k][contexts[k]] * 3 + order).ravel(), minlength=192).reshape(64, 3)
            self._asked[k] = self._asked[k] / 4 + found[:, k:].sum(axis=1) + 0.1
            self._served[k] = self._served[k] / 4 + found[:, k] + 0.05

    def renew(self, k: int, total: np.ndarray, distinct: np.ndarray) -> None:
        """Set the shares of an order whose contexts were followed by ``total`` ids, ``distinct`` of them different."""
        self._kind[k] = _COUNT_BITS[np.minimum(total, 127)] + (distinct * 7 / np.maximum(total, 1)).astype(np.int64)
        rate = (self._served[k] / self._asked[k] * _SHARES).astype(np.int64)
        self.of[k] = np.clip(rate, 1, _SHARES - _SHARES // 64)[self._kind[k]] * (total > 0)

    def ends(self, two: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the shares of order 2 and of order 1 end."""
        end = self.of[0][two]
        return end, end + ((_SHARES - end) * self.of[1][one] >> _SHARE_BITS)


def _widths(ids: np.ndarray) -> np.ndarray:
    """The places of each id in order 0: one, and more the more often it was met."""
    if not ids.size:
        return np.full(MAX_ID + 1, _PLACES // (MAX_ID + 1))
    counts = np.bincount(ids.ravel(), minlength=MAX_ID + 1)
    width = 1 + counts * (_PLACES - MAX_ID - 1) // ids.size
    width[0] += _PLACES - width.sum()
    return width


def _shape(total: int) -> tuple[int, int]:
    """Steps and lanes of a block of ``total`` ids."""
    steps = max(-(-total // _LANES), min(total, _LEAST_STEPS))
    return steps, -(-total // steps)


def _spans(steps: int) -> Iterator[tuple[int, int]]:
    """Steps between which the model learns: it does so often at first, then each time six times as much was coded."""
    at = 0
    while at < steps:
        end = min(6 * at + 1, steps)
        yield at, end
        at = end


class _Followers:
    """What followed each context of a block that is known whole: its pairs of context and id are numbered once."""

    def __init__(self, contexts: np.ndarray, ids: np.ndarray):
        self.contexts = contexts
        keys = (contexts << 16 | ids).ravel() << 31 | np.arange(ids.size)
        keys.sort()
        pairs = keys >> 31
        new = np.concatenate([[True], pairs[1:] != pairs[:-1]])
        self._context_of = pairs[new] >> 16
        self.number = np.empty(ids.size, np.int32)
        self.number[keys & 0x7FFFFFFF] = np.cumsum(new, dtype=np.int32) - np.int32(1)
        self.number = self.number.reshape(ids.shape)

    def learn(self, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Learn the first ``steps``; gives how many ids, and how many different ones, followed each context."""
        count = np.bincount(self.number[:steps].ravel(), minlength=len(self._context_of))
        known = np.flatnonzero(count)
        count, of = count[known], self._context_of[known]
        total = np.bincount(self.contexts[:steps].ravel(), minlength=MAX_ID + 1)
        self.parts = np.zeros(len(self._context_of), np.int64)
        self.parts[known] = _parts(np.cumsum(count) - count - (np.cumsum(total) - total)[of], count, total[of])
        return total, np.bincount(of, minlength=MAX_ID + 1)


def _ranges(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the range of each id, in the order that gives it the largest."""
    two, one, ids = _context(rows[:-2], rows[1:-1]), rows[1:-1], rows[2:]
    orders, shares = (_Followers(two, ids), _Followers(one, ids)), _Shares()
    order = np.full(ids.shape, 2, np.int8)
    starts, sizes = np.empty(ids.shape, np.int64), np.empty(ids.shape, np.int64)
    known = 0
    for begin, end in _spans(len(ids)):
        if known:
            shares.learn((two[known:begin], one[known:begin]), order[known:begin])
        if begin:
            for k in range(2):
                shares.renew(k, *orders[k].learn(begin))
        known = begin
        width = _widths(ids[:begin])
        parts = _parts(np.cumsum(width) - width, width, _PLACES)
        for first in range(begin, end, _CODED_STEPS):
            now = slice(first, min(first + _CODED_STEPS, end))
            end_two, end_one = shares.ends(two[now], one[now])
            part, share = parts[ids[now]], _SHARES - end_one
            start, size = (end_one << _PART_BITS) + share * (part & _PART), share * (part >> _PART_BITS)
            if begin:
                for k, its_start, share in ((1, end_two << _PART_BITS, end_one - end_two), (0, 0, end_two)):
                    part = orders[k].parts[orders[k].number[now]]
                    own = share * (part >> _PART_BITS)
                    better = own > size
                    np.copyto(order[now], k, where=better)
                    np.copyto(start, its_start + share * (part & _PART), where=better)
                    np.maximum(size, own, out=size)
            starts[now], sizes[now] = start, size
    return starts, sizes


def _encode_block(ids: np.ndarray) -> np.ndarray:
    steps, lanes = _shape(len(ids))
    rows = np.zeros((lanes, steps), np.int64)
    rows.reshape(-1)[:len(ids)] = ids
    starts, sizes = _ranges(np.concatenate([np.zeros((2, lanes), np.int64), rows.T]))
    state, words = np.full(lanes, _LEAST_STATE), []
    for start, size in zip(starts[::-1], sizes[::-1], strict=True):
        full = np.flatnonzero(state >> _WORD_BITS >= size)
        words.append(state[full].astype("<u4"))
        state[full] >>= _WORD_BITS
        times = (state.view(np.uint64) // size.view(np.uint64)).view(np.int64)
        state += (times << _RANGE_BITS) - times * size + start
    return np.concatenate([state.astype("<i8").view("<u2"), np.concatenate(words[::-1]).view("<u2")])


class _Places:
    """The places of all orders in one row, each with its id and the id's part of the order's share."""

    def __init__(self) -> None:
        self.shares = _Shares()
        self._renew([], np.zeros(0, np.int64))

    def _renew(self, followers: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> None:
        width = _widths(ids)
        rows, self.total, self.base, at = [], [], [], 0
        for k, (contexts, its_ids) in enumerate(followers):
            pairs = np.sort((contexts << 16 | its_ids).astype(np.uint32).ravel())
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            count, pairs = np.diff(first, append=len(pairs)), pairs[first].astype(np.int64)
            of = pairs >> 16
            total = np.bincount(contexts.ravel(), minlength=MAX_ID + 1)
            start = np.cumsum(total) - total
            self.shares.renew(k, total, np.bincount(of, minlength=MAX_ID + 1))
            rows.append(np.repeat(_parts(first - start[of], count, total[of]) << 16 | pairs & MAX_ID, count))
            self.total.append(total)
            self.base.append(start + at)
            at += contexts.size
        rows.append(np.repeat(_parts(np.cumsum(width) - width, width, _PLACES) << 16 | np.arange(MAX_ID + 1), width))
        self.total = np.concatenate([*self.total, [_PLACES]])
        self.base = np.concatenate([*self.base, [at]])
        self.row = np.concatenate(rows)

    def learn(self, rows: np.ndarray, order: np.ndarray, known: int) -> None:
        """Learn the ids of ``rows``, led by two rows of zeros, and which order served those after the first ``known``."""
        two, one = _context(rows[:-2], rows[1:-1]), rows[1:-1]
        if known:
            self.shares.learn((two[known:], one[known:]), order[known:])
        self._renew([(two, rows[2:]), (one, rows[2:])], rows[2:])


def _decode_block(coded: np.ndarray, count: int) -> np.ndarray:
    steps, lanes = _shape(count)
    if len(coded) < 4 * lanes or len(coded) % 2:
        raise ValueError("the block is cut short")
    state = np.frombuffer(coded[:4 * lanes].tobytes(), "<i8").astype(np.int64)
    words, at = np.frombuffer(coded[4 * lanes:].tobytes(), "<u4").astype(np.int64), 0
    rows, order = np.zeros((steps + 2, lanes), np.int64), np.full((steps, lanes), 2, np.int8)
    model = _Places()
    share_of = 1 / np.maximum(np.arange(_SHARES + 1), 1)
    known = 0
    for begin, end in _spans(steps):
        if begin:
            model.learn(rows[:begin + 2], order[:begin], known)
        known = begin
        for step in range(begin, end):
            place = state & (_LEAST_STATE - 1)
            if begin:
                one = rows[step + 1]
                two = _context(rows[step], one)
                end_two, end_one = model.shares.ends(two, one)
                share = place >> _PART_BITS
                not_two, not_one = share >= end_two, share >= end_one
                order[step] = not_two.view(np.int8) + not_one.view(np.int8)
                context = np.where(not_one, 2 * (MAX_ID + 1), np.where(not_two, one + (MAX_ID + 1), two))
                start = np.where(not_one, end_one, end_two * not_two)
                share = np.where(not_one, _SHARES, np.where(not_two, end_one, end_two)) - start
                place -= start << _PART_BITS
                part = ((place + 0.5) * share_of[share]).astype(np.int64)
                found = model.row[model.base[context] + (part * model.total[context] >> _PART_BITS)]
            else:
                share = _SHARES
                found = model.row[(place >> _SHARE_BITS) * _PLACES >> _PART_BITS]
            rows[step + 2] = found & MAX_ID
            state >>= _RANGE_BITS
            state *= share * (found >> 16 + _PART_BITS)
            state += place - share * (found >> 16 & _PART)
            low = np.flatnonzero(state < _LEAST_STATE)
            if at + len(low) > len(words):
                raise ValueError("the block is cut short")
            state[low] = state[low] << _WORD_BITS | words[at:at + len(low)]
            at += len(low)
    return rows[2:].T.reshape(-1)[:count].astype("<u4")


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids of at most 65,535: the words of all blocks, words per block, and checksums per block."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} cannot be coded")
    blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    coded = [_encode_block(block) for block in blocks]
    checksums = [zlib.crc32(block.astype("<u4").tobytes()) for block in blocks]
    return (np.concatenate([np.zeros(0, np.uint16), *coded]), np.array([len(x) for x in coded], np.int64),
            np.array(checksums, np.uint32))


def decode_ids(coded: np.ndarray, words: np.ndarray, checksums: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that ``encode_ids`` coded; a damaged block raises ValueError."""
    if len(words) != -(-total // BLOCK_IDS) or len(coded) != words.sum():
        raise ValueError("the segment is cut short")
    found = [np.zeros(0, "<u4")]
    for block, (end, length, checksum) in enumerate(zip(np.cumsum(words), words, checksums, strict=True)):
        ids = _decode_block(coded[end - length:end], min(total - block * BLOCK_IDS, BLOCK_IDS))
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError(f"block {block} does not match its checksum")
        found.append(ids)
    return np.concatenate(found)
