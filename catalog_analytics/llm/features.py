"""Hashed word n-grams of a text, computed with whole-array operations."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SLOT_BITS = 20
#: Texts are hashed in pieces of this many bytes, which bounds the memory a very long text needs.
PIECE_BYTES = 1 << 18

_SPACE, _WORD, _SYMBOL = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_REPEAT = np.uint64(0x632BE59BD9B4E019)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[128:] = _WORD
    kinds[[*b"0123456789", *range(65, 91), *range(97, 123)]] = _WORD
    kinds[: 0x21] = _SPACE
    return kinds


_KINDS = _byte_kinds()


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    powers = np.full(PIECE_BYTES + 1, _BASE, np.uint64)
    inverses = np.full(PIECE_BYTES + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverses[0] = 1
    return np.cumprod(powers), np.cumprod(inverses)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def _piece_slots(data: np.ndarray) -> np.ndarray:
    kinds = _KINDS[data]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(data)]))
    filled = kinds[starts] != _SPACE
    starts, ends = starts[filled], ends[filled]
    powers, inverses = _powers()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[: len(data)])))
    words = _mixed((sums[ends] - sums[starts]) * inverses[starts])
    marked = words.copy()
    marked[1:][words[1:] == words[:-1]] = _REPEAT
    pairs = _mixed(marked[:-1] * _PAIR + marked[1:])
    return (np.concatenate((marked, pairs)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def ngram_slots(text: str | None) -> np.ndarray:
    """Slots, below 2^SLOT_BITS, of every word and pair of neighbouring words, repeats included.

    A word is a run of letters and digits or a run of symbols. A word equal to
    the one before it counts as one common "repeat" word. A null or blank text
    has no slots.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    pieces = [_piece_slots(data[i : i + PIECE_BYTES]) for i in range(0, len(data), PIECE_BYTES)]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
