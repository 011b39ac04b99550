"""Range asymmetric numeral coding of token ids under one static frequency table.

A block of ids is laid out in rows of `LANES` ids. Each lane has a coder state of its
own, and all lanes of a row are coded at once; their spilled 32-bit words share one
stream. Every `ROWS` rows a checkpoint keeps the states and the place in the stream, so
that decoding can start there: `decode` runs all stretches between checkpoints side by
side and compares each with its checksum.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES, ROWS = 256, 256
STRETCH = LANES * ROWS
SCALE = 20
_LOW = np.uint64(1 << 31)
_BITS, _WORD, _ROOM = np.uint64(SCALE), np.uint64(32), np.uint64(63 - SCALE)
_MASK = np.uint64((1 << SCALE) - 1)


class Block(NamedTuple):
    """Coded ids: per checkpoint its `states`, `places` in the stream and `checksums`; and the stream of `words`."""

    n_ids: int
    states: bytes
    places: list[int]
    checksums: list[int]
    words: bytes


class Frequencies:
    """Shares of 2^`SCALE` for ids with the given counts; every id that occurs gets one at least."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        if len(ids) > 1 << SCALE:
            raise ValueError(f"{len(ids)} different ids; at most {1 << SCALE} can be coded")
        size = int(ids.max(initial=0)) + 1
        shares = np.zeros(size, np.int64)
        spare, total = (1 << SCALE) - len(ids), int(counts.sum())
        shares[ids] = [1 + int(n) * spare // total for n in counts]
        self.commonest = int(shares.argmax())
        shares[self.commonest] += (1 << SCALE) - shares.sum()
        self.shares, self.starts = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
        self.id_at = np.repeat(np.arange(size, dtype=np.uint32), shares)


def encode(ids: np.ndarray, table: Frequencies) -> Block:
    """The block that holds `ids`, all of which the table must know."""
    rows = -(-len(ids) // LANES)
    grid = np.full(rows * LANES, table.commonest, np.int64)
    grid[:len(ids)] = ids
    shares, starts = (column[grid].reshape(rows, LANES) for column in (table.shares, table.starts))
    state = np.full(LANES, _LOW)
    words, checkpoints, written = [], [], 0
    # The decoder runs backwards through what the encoder did, so rows are coded last to first.
    for row in range(rows - 1, -1, -1):
        share = shares[row]
        full = state >= share << _ROOM
        words.append(state[full].astype("<u4"))
        written += len(words[-1])
        state = np.where(full, state >> _WORD, state)
        times = state // share
        state = (times << _BITS) + (state - times * share) + starts[row]
        if row % ROWS == 0:
            checkpoints.append((state, written))
    checkpoints.reverse()
    flat = ids.astype("<u4")
    return Block(len(ids), b"".join(state.astype("<u8").tobytes() for state, _ in checkpoints), [written - w for _, w in checkpoints],
                 [zlib.crc32(flat[a:a + STRETCH].tobytes()) for a in range(0, len(ids), STRETCH)],
                 np.concatenate([np.zeros(0, "<u4"), *words[::-1]]).tobytes())


def decode(block: Block, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the stretches `first` up to `last` (by default all); an error if one differs from its checksum."""
    chosen = slice(first, last)
    state = np.frombuffer(block.states, "<u8").reshape(-1, LANES)[chosen].astype(np.uint64)
    place = np.array(block.places[chosen], np.int64)[:, None]
    words = np.append(np.frombuffer(block.words, "<u4"), np.uint32(0)).astype(np.uint64)
    rows = min(ROWS, -(-block.n_ids // LANES))
    found = np.empty((len(state), rows, LANES), "<u4")
    for row in range(rows):
        slot = state & _MASK
        ids = table.id_at[slot]
        found[:, row] = ids
        state = table.shares[ids] * (state >> _BITS) + slot - table.starts[ids]
        low = state < _LOW
        taken = np.cumsum(low, axis=1)
        # The last stretch may end before the others; what it then reads is cut off below.
        at = np.minimum(place + taken - 1, len(words) - 1)
        state[low] = state[low] << _WORD | words[at[low]]
        place = place + taken[:, -1:]
    ids = found.reshape(-1)[:block.n_ids - first * STRETCH]
    for i, checksum in enumerate(block.checksums[chosen]):
        if zlib.crc32(ids[i * STRETCH:(i + 1) * STRETCH].tobytes()) != checksum:
            raise ValueError(f"stretch {first + i} of a block of token ids differs from its checksum")
    return ids
