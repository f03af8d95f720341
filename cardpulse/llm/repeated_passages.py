"""Passages that documents share word for word, found by the hashes of their windows.

A window is a stretch of words of the least length. Its minimiser is the short run in it
with the smallest hash, so equal windows have equal minimisers. Windows in a row with
the same minimiser form a group, about one for every twenty words.

1. Groups whose minimiser occurs in one document only are dropped.
2. If several documents have the same group, all its windows are repeated.
3. The other groups lie where a shared passage begins or ends, or have only a few words
   in common. They are compared with all groups of the same minimiser: first by more
   words on either side of it, then window by window where these are shared. One document
   stands for all that have the same group, as its windows are known to be repeated.

Whether something is shared follows from the smallest and largest doc_id that have it.
Spark combines these before it shuffles, so a passage in very many documents is never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.joins import small_side
from cardpulse.llm.word_hashes import gram_hashes, hash_texts, in_parts, mix, window_hashes
from cardpulse.session import checkpoint_root, read_table

MIN_WORDS = 50
RUN = 10
# Documents whose groups to look into are few enough to be sent to every task.
BROADCAST_DOCUMENTS = 200_000
_NONE = np.uint64(2**64 - 1)
_PLACE_BITS = np.uint64(2**26 - 1)


def grouped_windows(words: np.ndarray, starts: np.ndarray, run: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of every window in a row of texts, the first window of every group, and where each window's minimiser is."""
    hashes = window_hashes(words, least)
    lengths = np.diff(starts)
    text_end = np.repeat(starts[1:], lengths)[: len(hashes)]
    places = np.flatnonzero(text_end - np.arange(len(hashes)) >= least)
    if not len(places):
        return places, hashes[:0], places, places
    grams = gram_hashes(words, run)
    # The low bits carry the place, so the smallest value of a window names it.
    values = (grams & ~_PLACE_BITS) | (np.arange(len(grams), dtype=np.uint64) & _PLACE_BITS)
    window = least - run + 1
    padded = np.full(-(-len(values) // window) * window + window, _NONE)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    minimiser = (np.minimum(back[places], ahead[places + window - 1]) & _PLACE_BITS).astype(int)
    first = np.flatnonzero(np.concatenate([[True], minimiser[1:] != minimiser[:-1]]))
    return places, hashes[places], first, minimiser


def core_hashes(words: np.ndarray, places: np.ndarray, minimiser: np.ndarray, run: int, least: int) -> np.ndarray:
    """For every window, the hash of its minimiser and the words on the side of it where the window has more.

    Equal windows have equal cores, and the windows of a group have two at most.
    """
    half = (least - run) // 2
    return window_hashes(words, run + half)[np.where(minimiser - places >= half, minimiser - half, minimiser)]


def _group_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for all windows of each group."""
    return mix(np.add.reduceat(hashes, first)).view("int64") if len(first) else np.empty(0, dtype="int64")


def _shared(rows: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of the columns, with the smallest and largest doc_id that has them."""
    return rows.groupBy(*columns).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))


def _answered(rows: DataFrame, column: str) -> DataFrame:
    """The values that some row asks about and that another document, or a group known to be repeated, has too."""
    uses = rows.groupBy(column).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("known").alias("all_known"), F.max("known").alias("known")
    )
    return uses.where("not all_known and (known or low != high)").select(column).checkpoint()


def repeated_passages(docs: DataFrame, least: int = MIN_WORDS, run: int = RUN) -> DataFrame:
    """One row per repeated passage: doc_id, first_word, end_word (exclusive) and words.

    A passage has at least `least` words, stands word for word in another document and
    is as long as possible; A to Z count as lower case, and words stand between spaces
    and the controls tab to carriage return. Passages of one document that touch are
    one. Documents without any, null and short texts yield no rows. Rows with a null
    doc_id take no part, and rows that repeat a doc_id count as one document.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    id_type = dict(texts.dtypes)["doc_id"]

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_parts(batches):
            words, starts = hash_texts(rows["text"].to_pylist())
            places, hashes, first, minimiser = grouped_windows(words, starts, run, least)
            text = np.searchsorted(starts, places[first], side="right") - 1
            last = np.append(first[1:], len(places))[: len(first)] - 1
            yield pa.record_batch({
                "run": gram_hashes(words, run)[minimiser[first]].view("int64"),
                "key": _group_keys(hashes, first),
                "doc_id": rows["doc_id"].take(pa.array(text)),
                "first_word": places[first] - starts[text],
                "end_word": places[last] - starts[text] + least,
            })

    def look_into(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_parts(batches):
            words, starts = hash_texts(rows["text"].to_pylist())
            places, hashes, first, minimiser = grouped_windows(words, starts, run, least)
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(places))))
            cores = core_hashes(words, places, minimiser, run, least)
            part = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (cores != np.roll(cores, 1)))
            text = np.searchsorted(starts, places[part], side="right") - 1
            wanted = [{row["key"]: row["known"] for row in keys} for keys in rows["keys"].to_pylist()]
            known = [wanted[i].get(key) for i, key in zip(text.tolist(), _group_keys(hashes, first)[group[part]].tolist(), strict=True)]
            chosen = np.array([answer is not None for answer in known], dtype=bool)
            lengths = np.diff(np.append(part, len(places)))
            ends = np.cumsum(lengths[chosen], dtype="int32")
            yield pa.record_batch({
                "core": cores[part][chosen].view("int64"),
                "doc_id": rows["doc_id"].take(pa.array(text[chosen])),
                "first_word": (places[part] - starts[text])[chosen],
                "known": np.array(known, dtype=bool)[chosen],
                "windows": pa.ListArray.from_arrays(np.append(np.int32(0), ends), hashes[np.repeat(chosen, lengths)].view("int64")),
            })

    groups = texts.mapInArrow(group, f"run long, key long, doc_id {id_type}, first_word long, end_word long").checkpoint()
    runs = _shared(groups, "run").where("low != high").select("run").checkpoint()
    groups = groups.join(small_side(runs), "run").checkpoint()
    kinds = _shared(groups, "run", "key").checkpoint()
    whole = groups.join(small_side(kinds.where("low != high").select("key").distinct().checkpoint()), "key")

    partly = kinds.where("low = high").select("run").distinct().checkpoint()
    asked = kinds.join(small_side(partly), "run").select(
        F.col("low").alias("doc_id"), F.struct("key", (F.col("low") != F.col("high")).alias("known")).alias("key")
    )
    asked = asked.groupBy("doc_id").agg(F.collect_list("key").alias("keys")).checkpoint()
    opened = texts.join(small_side(asked, BROADCAST_DOCUMENTS), "doc_id").select("doc_id", "text", "keys")
    parts = opened.mapInArrow(look_into, f"core long, doc_id {id_type}, first_word long, known boolean, windows array<long>").checkpoint()
    parts = parts.join(small_side(_answered(parts, "core")), "core").checkpoint()
    windows = parts.select("doc_id", "known", "first_word", F.posexplode("windows").alias("place", "window"))
    single = windows.where("not known").join(small_side(_answered(windows, "window")), "window")
    single = single.withColumn("first_word", F.col("first_word") + F.col("place")).withColumn("end_word", F.col("first_word") + least)
    found = whole.select("doc_id", "first_word", "end_word").unionAll(single.select("doc_id", "first_word", "end_word"))

    spans = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first_word", "end_word"))).alias("spans"))
    nothing = F.array().cast("array<struct<first_word:bigint,end_word:bigint>>")

    def merge(done, span):
        last = F.element_at(done, -1)
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        longer = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
        return F.when(touches, F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, span))

    merged = spans.select("doc_id", F.explode(F.aggregate("spans", nothing, merge)).alias("span"))
    return merged.select("doc_id", "span.first_word", "span.end_word", (F.col("span.end_word") - F.col("span.first_word")).alias("words"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 or more words that several documents share."""
    return repeated_passages(read_table(spark, root, "documents"))
