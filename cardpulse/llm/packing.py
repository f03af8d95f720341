"""Pack documents into fixed-length training sequences: best fit under conflicts.

Documents longer than a sequence are cut into full pieces and a rest. Each piece goes
into the bin with the least room that still takes it, unless that bin conflicts with
it: a bin holds at most one piece of a duplicate cluster and a few of one source.
Bins are kept by the room they have left and carry bitmaps of their sources and
clusters; the search moves on to the next larger room until a bin is compatible, and
opens a new one if none is.

Pieces are dealt at random into shards of bounded size that are packed on their own,
so no source or cluster is ever gathered in one task. A shard leaves few bins unfilled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.mixing import word_count
from cardpulse.llm.near_documents import near_duplicate_documents
from cardpulse.session import checkpoint_root, read_table

SEQUENCE_WORDS = 2048
# Pieces of one source that a sequence may hold.
PER_SOURCE = 3
SHARD_PIECES = 8192


def pack_pieces(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, per_source: int) -> np.ndarray:
    """The bin of each piece. Sources and clusters are small whole numbers; cluster -1 conflicts with nothing.

    Larger pieces go first, and equal ones in the given order.
    """
    rooms: defaultdict[int, list[int]] = defaultdict(list)
    filled = 0  # bit r is set while a bin has room r
    source_bits: list[list[int]] = []  # per bin: sources with at least 1, 2, ... pieces
    cluster_bits: list[int] = []
    result = np.empty(len(sizes), dtype="int64")
    for piece in np.lexsort((np.arange(len(sizes)), -sizes)).tolist():
        size, source = int(sizes[piece]), 1 << int(sources[piece])
        cluster = 1 << int(clusters[piece]) if clusters[piece] >= 0 else 0
        found, room = -1, size
        while found < 0 and (larger := filled >> room):
            room += (larger & -larger).bit_length() - 1
            for at, number in enumerate(rooms[room]):
                if not (cluster_bits[number] & cluster or source_bits[number][-1] & source):
                    found = number
                    rooms[room].pop(at)
                    break
            else:
                room += 1
        if found < 0:
            found, room = len(cluster_bits), capacity
            cluster_bits.append(0)
            source_bits.append([0] * per_source)
        elif not rooms[room]:
            filled &= ~(1 << room)
        result[piece] = found
        cluster_bits[found] |= cluster
        bits = source_bits[found]
        for times in range(per_source):
            if not bits[times] & source:
                bits[times] |= source
                break
        rooms[room - size].append(found)
        filled |= 1 << (room - size)
    return result


def _sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and duplicate cluster of every document; the texts are read once for all of it."""
    # Stands for a document by what it holds, as rows may repeat a doc_id or have none.
    text = F.lower("text")
    own = docs.select(F.xxhash64("doc_id", text).alias("doc_id"), text.alias("text"), F.col("doc_id").alias("id"), "source")
    found = near_duplicate_documents(own, keep=["id", "source"])
    return found.select(F.col("id").alias("doc_id"), "source", F.col("n_words").alias("size"), F.col("component_id").alias("cluster"))


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_WORDS, per_source: int = PER_SOURCE, shard: int = SHARD_PIECES, cluster: str | None = None
) -> DataFrame:
    """One row per piece: doc_id, source, piece (from 0), first_word, words, sequence and place in it.

    Needs doc_id, text and source. Words stand between spaces and the controls tab to
    carriage return. Near duplicates, in any letter case, form a duplicate cluster; a
    caller that knows the clusters can name their column (null: no duplicates). Null,
    empty and blank texts have nothing to pack and yield no row. Null sources are one
    source. Repeated rows are packed as often as they occur, in different sequences.
    """
    checkpoint_root(docs.sparkSession)
    if cluster is None:
        sized = _sized(docs)
    else:
        # A document without a cluster is one of its own.
        own = F.xxhash64("doc_id", F.lower("text"))
        known = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).otherwise(own)
        sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), known.alias("cluster"))
    sized = sized.where("size > 0")
    count = F.ceil(F.col("size") / capacity).cast("int")
    pieces = sized.select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("piece")).select(
        "doc_id", "source", "cluster", "piece",
        (F.col("piece").cast("long") * capacity).alias("first_word"),
        F.least(F.lit(capacity), F.col("size") - F.col("piece").cast("long") * capacity).cast("int").alias("words"),
    )
    pieces = pieces.checkpoint()
    shards = max(1, -(-pieces.count() // shard))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(shards)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "cluster", "piece"], kind="stable", ignore_index=True)
        sources = pd.factorize(rows["source"], use_na_sentinel=False)[0]
        # Only clusters with several pieces here can conflict.
        again = rows.duplicated("cluster", keep=False)
        clusters = np.full(len(rows), -1)
        clusters[again] = pd.factorize(rows["cluster"][again])[0]
        rows["bin"] = pack_pieces(rows["words"].to_numpy(), sources, clusters, capacity, per_source)
        rows["place"] = rows.groupby("bin").cumcount().astype("int32")
        rows["sequence"] = rows["shard"] * 2**32 + rows["bin"]
        return rows[["doc_id", "source", "piece", "first_word", "words", "sequence", "place"]]

    types = dict(pieces.dtypes)
    schema = f"doc_id {types['doc_id']}, source {types['source']}, piece int, first_word long, words int, sequence long, place int"
    return dealt.groupBy("shard").applyInPandas(pack, schema)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes."""
    return pack_documents(read_table(spark, root, "documents"))
