"""Words, lines and windows of Arrow text columns as flat numpy arrays.

A column is cut into blocks of whole texts (about ``BLOCK_BYTES`` each, so that
memory stays bounded for any batch). Words are found and hashed for a whole
block at once on its UTF-8 bytes; nothing runs per character in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: One fixed random 64-bit value per byte.
_BYTE_VALUES = np.random.default_rng(20260519).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits: words without punctuation.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LINE_BREAK = np.zeros(256, bool)
LINE_BREAK[0x0A] = True


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(bounds) - 1`` of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Of a block: hash, first byte and end of each word; ``bounds`` gives each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column (null: empty) into blocks of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.cumprod(np.full(max(size, BLOCK_BYTES + 1), base, np.uint64))
        if size <= 4 * BLOCK_BYTES:  # a longer table, for one very long text, is not kept
            _powers[int(base)] = table
    return table[:size]


def words(block: Block, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The runs of bytes that are not separators, within each text.

    A word's hash is a polynomial over its bytes modulo 2**64, so equal words
    have equal hashes wherever they stand.
    """
    data, bounds = block.data, block.bounds
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = ~separators[data]
    cuts = bounds[:-1][bounds[:-1] < size]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    finishes[before] = inside[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(bounds), np.int64))
    values = _BYTE_VALUES[data] * _power_table(_PRIME, size)
    values[~inside] = 0
    hashes = mix(np.add.reduceat(values, starts) * _power_table(_INVERSE, size)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word (or line, or window) belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words within a text, in text order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for place in range(width):
        rolled *= _PRIME
        rolled += hashes[place : place + count]
    ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    starts = np.flatnonzero(np.arange(count) + width <= ends)
    return mix(rolled[starts]), starts


def repeated(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its group holds it twice or more, and whether it is a repeat there.

    Which of several equal keys counts as the first is arbitrary, so use the
    second array for counting only.
    """
    marked, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys) > 1:
        joint = mix(keys + mix(groups.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(joint)
        equal = joint[order][1:] == joint[order][:-1]
        marked[order[1:]] = equal
        later[order[1:]] = equal
        marked[order[:-1]] |= equal
    return marked, later


def counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set (or what the values sum to) within each text's range."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]
