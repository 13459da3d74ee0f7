"""Lossless coding of token ids by mixed context predictions.

Ids are cut into blocks. Every block starts from an empty context model and
carries a checksum, so a damaged block harms no other. Three predictions of
the next id are mixed into one distribution, which drives a range coder:

* order 2: the id that last followed the same two ids in the block;
* order 1: the id that last followed the same id in the block;
* order 0: how often each id occurs in the whole call (stored in front).

What share of the range the first two get follows how often predictions of
the same standing came true so far in the block; order 0 has the rest.

All blocks of a call are coded in step, one array element for each, with
whole-number arithmetic only, so any machine decodes what another wrote.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024  # ids in a block
_ROWS = 512  # contexts that a block tells apart
_LEVELS = 8  # standings of a prediction: hits in a row, 0 to 7
_BITS0, _BITS = 20, 24  # bits of the order-0 sums and of the mixed range
_WHOLE = 1 << _BITS
_GOAL = np.int32(6 << 20)  # the largest share of one prediction
_NEXT = np.minimum(np.arange(_LEVELS) + 1, _LEVELS - 1).astype(np.int32)
_U = np.uint64
_TOP, _LEAST, _WORD = _U(1 << 48), _U(1 << 32), _U(16)

class _Model:
    """What blocks coded in step have seen so far, and predict from it."""

    def __init__(self, lanes: int):
        each = np.arange(2 * lanes).reshape(2, lanes)  # order 2 in front, then order 1
        self.rows, self.levels = each * _ROWS, each * _LEVELS
        self.seen = np.zeros(2 * lanes * _ROWS, np.int32)  # the id that followed, times 8, and its standing
        self.share = np.tile(np.array([1, 8, 16, 32, 48, 48, 64, 64], np.int32) << 16, 2 * lanes)
        self.context = np.zeros((2, lanes), np.uint16)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of orders 2 and 1, and where the shares of both end."""
        self.at = self.rows + (self.context >> 3 & (_ROWS - 1))
        held = self.seen.take(self.at)
        self.standing = held & (_LEVELS - 1)
        self.level = self.levels + self.standing
        self.now_share = self.share.take(self.level)
        self.guess = held >> 3
        return self.guess, self.now_share[0], self.now_share[0] + self.now_share[1]

    def learn(self, now: np.ndarray, hit: np.ndarray) -> None:
        """Take in the ids that came, and which guesses were right."""
        self.share[self.level] = self.now_share + ((hit * _GOAL - self.now_share) >> 4) + 64
        self.seen[self.at] = (now << 3) + _NEXT.take(self.standing) * hit
        one = now.astype(np.uint16) * np.uint16(40503)
        np.add(self.context[1] * np.uint16(30011), one, out=self.context[0])
        self.context[1] = one


def _narrow(low, span, unit, hit, end2, end1, start0, end0) -> np.ndarray:
    """Move ``low`` to the part of the range that the next ids have, and
    return the parts' lengths. The first right guess counts."""
    rest = _WHOLE - end1.astype(np.int64)
    start = end1 + (start0 * rest >> _BITS0)
    end = end1 + (end0 * rest >> _BITS0)
    for right, a, b in ((hit[1], end2, end1), (hit[0], 0, end2)):
        np.copyto(start, a, where=right)
        np.copyto(end, b, where=right)
    end -= start
    low += start.view(_U) * unit
    return end.view(_U) * unit


def _full(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Whether the upper 16 bits are settled or the range is too small."""
    return ((low ^ (low + span)) < _TOP) | (span < _LEAST)


def _widen(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges after their upper 16 bits have been written or read."""
    span = np.where((low ^ (low + span)) < _TOP, span, (~low + _U(1)) & (_LEAST - _U(1)))
    return low << _WORD, span << _WORD


def _order0(ids: np.ndarray) -> np.ndarray:
    """How often each id occurs, scaled to sum to 2**20, at least 1 if at all."""
    counts = np.bincount(ids, minlength=1 << 16)
    room = (1 << _BITS0) - np.count_nonzero(counts)
    scaled = counts * room // counts.sum() + (counts > 0)
    scaled[counts.argmax()] += (1 << _BITS0) - scaled.sum()
    return scaled


def _block_sizes(n: int) -> list[int]:
    """Ids in each block of ``n`` ids; only the last may be short."""
    return [min(BLOCK, n - at) for at in range(0, n, BLOCK)]


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The coded ids (order-0 table first, then the blocks end to end), the
    bytes that each block takes, and the checksum of each block's ids. A
    short last block is filled up with its last id, which costs next to nothing."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return b"", np.zeros(0, np.int32), np.zeros(0, np.int64)
    if ids.max() >= 1 << 16:
        raise ValueError("ids must be below 65536")
    often = _order0(ids)
    sums = np.concatenate(([0], np.cumsum(often)))
    lanes, steps = -(-len(ids) // BLOCK), min(BLOCK, len(ids))
    grid = np.full(lanes * BLOCK, ids[-1], np.int32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    model = _Model(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    out = np.zeros((lanes, 2 * BLOCK + 16), "<u2")
    words = out.reshape(-1)
    first = np.arange(lanes) * out.shape[1]
    to = first.copy()
    for now in grid[:steps]:
        guess, end2, end1 = model.predict()
        hit = guess == now
        span = _narrow(low, span, span >> _U(_BITS), hit, end2, end1, sums.take(now), sums.take(now + 1))
        model.learn(now, hit)
        full = np.flatnonzero(_full(low, span))
        while len(full):
            a, at = low[full], to[full]
            words[at] = a >> _U(48)
            to[full] = at + 1
            a, s = _widen(a, span[full])
            low[full], span[full] = a, s
            full = full[_full(a, s)]
    for k in range(4):
        words[to] = low >> _U(48 - 16 * k) & _U(0xFFFF)
        to += 1
    used = to - first
    checks = [zlib.crc32(ids[i * BLOCK : i * BLOCK + n]) for i, n in enumerate(_block_sizes(len(ids)))]
    present = np.flatnonzero(often)
    table = zlib.compress(np.diff(present, prepend=0).astype("<u2").tobytes() + often[present].astype("<u4").tobytes(), 1)
    blocks = b"".join([out[i, :n].tobytes() for i, n in enumerate(used.tolist())])
    return len(table).to_bytes(4, "little") + table + blocks, (used * 2).astype(np.int32), np.array(checks, np.int64)


def decode(coded: bytes, lengths: np.ndarray, checks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of :func:`encode`; a block that fails its checksum is
    an error that names it."""
    if not n:
        return np.zeros(0, "<u4")
    size = int.from_bytes(coded[:4], "little")
    table = zlib.decompress(coded[4 : 4 + size])
    kinds = len(table) // 6
    present = np.cumsum(np.frombuffer(table, "<u2", kinds).astype(np.int64))
    often = np.frombuffer(table, "<u4", kinds, 2 * kinds).astype(np.int64)
    of_sum = np.repeat(present.astype(np.uint16), often)
    sums = np.zeros((1 << 16) + 1, np.int64)
    sums[present + 1] = often
    np.cumsum(sums, out=sums)
    lanes, steps = -(-n // BLOCK), min(BLOCK, n)
    words = np.concatenate([np.frombuffer(coded, "<u2", offset=4 + size), np.zeros(8, "<u2")])
    at = np.concatenate(([0], np.cumsum(np.asarray(lengths, np.int64) // 2)[:-1]))
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _WORD | words[at]
        at += 1
    model = _Model(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    grid = np.zeros((BLOCK, lanes), "<u4")
    for k in range(steps):
        guess, end2, end1 = model.predict()
        unit = span >> _U(_BITS)
        target = np.minimum((code - low) // unit, _U(_WHOLE - 1)).astype(np.int32)
        # Both numbers are below 2**45, so the quotient's whole part is exact.
        past = (np.maximum(target - end1, 0) + 1.0) * (1 << _BITS0) - 1
        now = of_sum.take((past / (_WHOLE - end1)).astype(np.int64), mode="clip").astype(np.int32)
        np.copyto(now, guess[1], where=target < end1)
        np.copyto(now, guess[0], where=target < end2)
        hit = guess == now
        span = _narrow(low, span, unit, hit, end2, end1, sums.take(now), sums.take(now + 1))
        model.learn(now, hit)
        grid[k] = now
        full = np.flatnonzero(_full(low, span))
        while len(full):
            i = at[full]
            code[full] = code[full] << _WORD | words.take(i, mode="clip")
            at[full] = i + 1
            a, s = _widen(low[full], span[full])
            low[full], span[full] = a, s
            full = full[_full(a, s)]
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:n]
    for i, (length, check) in enumerate(zip(_block_sizes(n), np.asarray(checks).tolist(), strict=True)):
        if zlib.crc32(ids[i * BLOCK : i * BLOCK + length]) != check:
            raise ValueError(f"block {i} is damaged")
    return ids
