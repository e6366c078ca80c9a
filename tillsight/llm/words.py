"""Word hashes of many texts at once.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  Texts are hashed as one byte buffer with numpy
instead of word by word, which keeps the Python side of a task short; buffers
are cut into windows between words, so memory does not grow with a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bit range looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    base = np.full(n, _BASE, np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base[:1] = inverse[:1] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


_POWERS = _powers(WINDOW)


def _window_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of each word of one window that starts and ends between words."""
    power, inverse = _POWERS if len(data) <= WINDOW else _powers(len(data))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start]) if len(start) else sums[:0], start


def buffer_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start offset) of each word of a UTF-8 buffer, in order."""
    data = np.frombuffer(buffer, np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + WINDOW
        if end < len(data):
            back = np.flatnonzero(_SPACE[data[at:end]])
            while not len(back) and end < len(data):   # one word longer than the window
                back = np.flatnonzero(_SPACE[data[end:end + WINDOW]]) + (end - at)
                end += WINDOW
            end = at + int(back[-1]) + 1 if len(back) else len(data)
        h, s = _window_words(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


#: Byte tables for ``text_words``: A-Z as a-z, and the same with ASCII punctuation as blanks.
LOWER = bytes(range(256)).lower()
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)


def text_words(texts: list[str | None], fold: bytes | None = None) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn (null: none), after mapping its bytes by ``fold``."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > WINDOW:
            yield from _group_words(group, fold)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield from _group_words(group, fold)


def _group_words(group: list[bytes], fold: bytes | None) -> Iterator[np.ndarray]:
    buffer = b"\n".join(group)
    hashes, starts = buffer_words(buffer.translate(fold) if fold else buffer)
    ends = np.cumsum([len(x) + 1 for x in group])
    cuts = np.searchsorted(starts, ends)
    for a, b in zip(np.concatenate(([0], cuts[:-1])), cuts, strict=True):
        yield hashes[a:b]
