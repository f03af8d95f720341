"""Fill-in-the-middle training texts: the middle of some documents is moved behind the rest.

A text is made of units: a word with the space before it, or the space at the end. Two
places between units, drawn from the document's id, cut it into prefix, middle and
suffix. To find them without reading every text word by word, a rolling hash over the
last bytes cuts texts into chunks where their content says so, so that passages which
documents share give the same chunks. A task remembers what it counted for a chunk, by
its bytes: characters, word ends, and whether it begins and ends inside a word. Counts
of neighbouring chunks add up, which leads to the chunk that holds a cut.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import read_table

SEED = 42
# Per cent of the documents that are rearranged, and of these, per cent with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
MARKERS = ("<P>", "<S>", "<M>")

# A chunk ends where the top bits of the hash are zero: every 512 bytes on average.
CHUNK_BITS = 9
HASH_WINDOW = 32
SLICE_BYTES = 1 << 20
# Chunks that a task remembers, in bytes; longer ones are counted each time.
MEMORY_BYTES = 32 << 20
LONGEST_REMEMBERED = 1 << 14

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_SPACE = b" \t\n\x0b\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_WORD = re.compile(rb"[^ \t\n\x0b\f\r]+")


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end; depends on nothing but the bytes just before."""
    ends: list[int] = []
    for start in range(0, len(text), SLICE_BYTES):
        before = min(start, HASH_WINDOW - 1)
        hashes = _GEAR[np.frombuffer(text, np.uint8, min(SLICE_BYTES, len(text) - start) + before, start - before)]
        span = 1
        while span < HASH_WINDOW:
            longer = hashes.copy()
            longer[span:] += hashes[:-span] << np.uint32(span)
            hashes, span = longer, span * 2
        found = np.flatnonzero(hashes[before:] >> np.uint32(32 - CHUNK_BITS) == 0)
        ends += (found + start + 1).tolist()
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return ends


def _characters(part: bytes) -> int:
    return len(part.translate(None, _CONTINUATION))


def _summary(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Characters, words that end inside the chunk, and whether it begins and ends with a word."""
    open_end = chunk[-1] not in _SPACE
    return _characters(chunk), len(chunk.split()) - open_end, chunk[0] not in _SPACE, open_end


class UnitCounter:
    """Counts the units of texts and finds cuts between them; remembers the chunks it has seen."""

    def __init__(self) -> None:
        self._seen: dict[bytes, tuple[int, int, bool, bool]] = {}
        self._bytes = 0

    def _summary_of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        # The dictionary compares the bytes, so equal hashes of other chunks do no harm.
        summary = self._seen.get(chunk)
        if summary is None:
            summary = _summary(chunk)
            if len(chunk) <= LONGEST_REMEMBERED:
                if self._bytes > MEMORY_BYTES:
                    self._seen.clear()
                    self._bytes = 0
                self._seen[chunk] = summary
                self._bytes += len(chunk)
        return summary

    def cuts(self, text: bytes, first: int, second: int) -> tuple[int, int, int]:
        """Units of the text, and the characters before each of two cuts.

        The cuts stand after the smaller and the larger of `first` and `second`, each
        taken modulo the number of units plus one.
        """
        if not text:
            return 0, 0, 0
        starts, characters, word_ends = [0], [0], [0]
        inside = False
        for end in chunk_ends(text):
            length, closed, begins, ends_open = self._summary_of(text[starts[-1] : end])
            if inside and not begins:
                word_ends[-1] += 1  # the word before ends with its chunk
            starts.append(end)
            characters.append(characters[-1] + length)
            word_ends.append(word_ends[-1] + closed)
            inside = ends_open
        units = word_ends[-1] + 1  # the last word, or the space at the end

        def before(unit: int) -> int:
            if unit in (0, units):
                return characters[-1] if unit else 0
            chunk = bisect_left(word_ends, unit)
            start = starts[chunk - 1]
            word = next(islice(_WORD.finditer(text, start, starts[chunk]), unit - word_ends[chunk - 1] - 1, None))
            return characters[chunk - 1] + _characters(text[start : word.end()])

        return units, *map(before, sorted((first % (units + 1), second % (units + 1))))


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    counter = UnitCounter()
    for texts, first, second in batches:
        found = [counter.cuts(text.as_py(), a, b) for text, a, b in zip(texts, first.to_pylist(), second.to_pylist())]
        columns = zip(*found) if found else ([], [], [])
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first_cut", "second_cut"])


def rearrange(text: Column, form: Column, first_cut: Column, second_cut: Column) -> Column:
    """The text as it is (plain), or its three parts behind their markers; psm puts the prefix first, spm the suffix."""
    prefix_mark, suffix_mark, middle_mark = map(F.lit, MARKERS)
    prefix = F.substr(text, F.lit(1), first_cut.cast("int"))
    middle = F.substr(text, (first_cut + 1).cast("int"), (second_cut - first_cut).cast("int"))
    suffix = F.substr(text, (second_cut + 1).cast("int"))
    psm = F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
    spm = F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def restore(output: Column, form: Column) -> Column:
    """The text that `rearrange` was given."""
    parts = F.transform(F.array(F.split(output, "|".join(MARKERS), -1)), lambda p: F.when(form == "psm", F.concat(p[1], p[3], p[2])).otherwise(F.concat(p[2], p[3], p[1])))
    return F.when(form == "plain", output).otherwise(parts[0])


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """`docs`, which needs doc_id and text, plus units, form, prefix_chars, middle_chars and output.

    Columns of these names are replaced. The draw depends on the seed and doc_id alone,
    so rows that repeat a doc_id are cut alike; a null doc_id draws as an empty one. A
    null text gives an empty output. Empty texts, and texts that hold a marker, stay plain.
    """
    added = ["units", "form", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in docs.columns if c not in added]
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.transform(F.array(digest), lambda d: F.array(*[F.conv(F.substr(d, F.lit(1 + 8 * i), F.lit(8)), 16, 10).cast("long") for i in range(4)]))[0]
    # As a struct, the caller's columns cannot clash with the ones used here.
    drawn = docs.select(F.struct(*kept).alias("row"), text.alias("text"), draws.alias("draws"))
    marked = F.col("text").rlike("|".join(MARKERS))
    form = (
        F.when((F.col("text") == "") | marked | (F.get("draws", F.lit(2)) % 100 >= rearranged), "plain")
        .when(F.get("draws", F.lit(3)) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    find_cuts = F.arrow_udf(_cuts, "units long, first_cut long, second_cut long")
    cuts = find_cuts(F.col("text").cast("binary"), F.get("draws", F.lit(0)), F.get("draws", F.lit(1)))
    cut = drawn.select("row", "text", form.alias("form"), cuts.alias("cuts"))
    moved = F.col("form") != "plain"
    first, second = F.col("cuts.first_cut"), F.col("cuts.second_cut")
    return cut.select(
        "row.*",
        F.col("cuts.units").alias("units"),
        "form",
        F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second - first).alias("middle_chars"),
        rearrange(F.col("text"), F.col("form"), first, second).alias("output"),
    )


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Where every document is cut, and digests of its training text and of the text restored from it."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restore(output, form), 256).alias("restored_sha256"),
    )
