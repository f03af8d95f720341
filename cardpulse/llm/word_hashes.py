"""64-bit hashes of the words and shingles of a text, computed with numpy on its UTF-8 bytes.

Words are what stands between spaces and the control characters tab to carriage
return; A to Z count as lower case. Equal words always get equal hashes, in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes that are hashed at once, up to the next space.
SLICE_BYTES = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240229)
_WORD = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _multipliers(count: int, kept: list[np.ndarray] = [np.empty(0, dtype=np.uint64)]) -> np.ndarray:
    """An odd number for every place in a sequence; the longest row made so far is kept."""
    if len(kept[0]) < count:
        kept[0] = mix(np.arange(1, max(count, 1 << 12) + 1, dtype=np.uint64)) | np.uint64(1)
    return kept[0][:count]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _slices(raw: bytes) -> Iterator[tuple[int, bytes]]:
    """Where each slice of the bytes begins, and the slice; cut at spaces."""
    start = 0
    while len(raw) - start > SLICE_BYTES:
        end = start + SLICE_BYTES
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        yield start, raw[start:end]
        start = end
    yield start, raw[start:]


def _hash_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every word. Words are read as numbers of eight bytes each, the last one cut."""
    hashes, places = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=int)]
    for offset, part in _slices(raw.lower()):
        data = np.frombuffer(part, dtype=np.uint8)
        space = np.ones(len(data) + 2, dtype=bool)
        np.logical_or(data == 32, data - np.uint8(9) < 5, out=space[1:-1])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[0::2], edges[1::2]
        if not len(starts):
            continue
        numbers = np.ndarray(len(part), "<u8", part + bytes(8), strides=(1,))
        lengths = ends - starts
        sums = mix(numbers[starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        if len(long):
            counts = (lengths[long] - 1) // 8
            firsts = np.cumsum(counts) - counts
            nth = np.arange(1, counts.sum() + 1) - np.repeat(firsts, counts)
            left = np.repeat(lengths[long], counts) - 8 * nth
            values = mix(numbers[np.repeat(starts[long], counts) + 8 * nth] & _FIRST_BYTES[np.minimum(left, 8)])
            sums[long] += np.add.reduceat(values * _multipliers(int(counts.max()) + 1)[nth], firsts)
        hashes.append(mix(sums + lengths.astype(np.uint64)))
        places.append(starts + offset)
    return np.concatenate(hashes), np.concatenate(places)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` (at most 64) consecutive words; none if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count] * _WORD[0]
    for k in range(1, size):
        total = total + words[k : k + count] * _WORD[k]
    return mix(total)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive words, for long runs; none if there are fewer words."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    total, length = words, 1
    # Runs are polynomials of their words; two neighbouring ones make one of twice the length.
    for bit in f"{size:b}"[1:]:
        total = total[:-length] * np.uint64(pow(_BASE, length, 2**64)) + total[length:]
        length *= 2
        if bit == "1":
            total = total[:-1] * np.uint64(_BASE) + words[length:]
            length += 1
    return mix(total)


def hash_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of many texts in one row, and where each text starts; its end comes last."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    hashes, places = _hash_words(b" ".join(encoded))
    ends = np.cumsum([len(data) + 1 for data in encoded], dtype=int)
    return hashes, np.concatenate([[0], np.searchsorted(places, ends)])


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most so many rows, which bounds what is hashed at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    lengths = np.diff(starts)
    sums = np.zeros(len(lengths), dtype=np.uint64)
    if len(words):
        place = np.arange(len(words)) - np.repeat(starts[:-1], lengths)
        weighted = words * _multipliers(int(lengths.max()))[place]
        sums[lengths > 0] = np.add.reduceat(weighted, starts[:-1][lengths > 0])
    return mix(sums + lengths.astype(np.uint64))


def shingle_sets(words: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; fewer words than `size` make one shingle, no words none."""
    runs = gram_hashes(words, size)
    short = text_keys(words, starts)
    sets = []
    for i, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        if 0 < end - start < size:
            sets.append(short[i : i + 1])
        else:
            sets.append(distinct(runs[start : max(start, end - size + 1)]))
    return sets
