"""Exact top-k search by inner product: a uniform threshold in three phases.

A vector's dimensions are split into lists, and its score is the sum of its partial
scores over the lists. Queries and vectors are packed into blocks, and every query
block meets every vector block.

1. Each block names the best entries of each list; their full scores are gathered,
   and a query's k-th best of them is a safe cutoff.
2. The cutoff goes back with the query. An entry can only reach it if at least one
   of its partial scores reaches the cutoff divided by the number of lists.
3. Only those entries are resolved to full scores, and the best k stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.session import checkpoint_root, read_table

K = 20
SCALE = 64
QUERY_EVERY = 20
LISTS = 4
BLOCK = 2048
# Whole numbers up to this are exact in double precision.
EXACT = 2.0**53


def _packed(vectors: DataFrame, block: int) -> DataFrame:
    """One row per block: its vectors as one binary matrix of doubles, with their ids."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), block):
                part = rows.iloc[start : start + block].sort_values("vec_id", kind="stable")
                width = max(1, *map(len, part["v"]))
                matrix = np.zeros((len(part), width))
                for i, v in enumerate(part["v"]):
                    matrix[i, : len(v)] = v
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy("int64").tobytes()], "matrix": [matrix.tobytes()], "width": [width]})

    full_blocks = vectors.repartition(max(1, -(-vectors.count() // block)))
    packed = full_blocks.mapInPandas(pack, "ids binary, matrix binary, width long")
    return packed.select(F.monotonically_increasing_id().alias("block"), "*").checkpoint()


def _matrix(data: bytes, rows: int, width: int, to: int) -> np.ndarray:
    matrix = np.frombuffer(data).reshape(rows, width)
    return np.pad(matrix, ((0, 0), (0, to - width)))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k best scores of each row; equal scores go to the smaller column."""
    if scores.shape[1] > k:
        # The column breaks ties, so no two entries of a row are equal.
        keys = scores * scores.shape[1] - np.arange(scores.shape[1])
        order = np.sort(keys, axis=1) if keys.dtype == object else np.partition(keys, -k, axis=1)
        return np.nonzero((keys >= order[:, -k][:, None]) & (scores > -np.inf))
    return np.nonzero(scores > -np.inf)


def _partial_scores(q: np.ndarray, v: np.ndarray, lists: int) -> list[np.ndarray]:
    """Partial scores per list; in whole Python numbers where doubles would round."""
    top = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(1, q.shape[1])
    if top * 2 * max(1, len(v)) >= EXACT:
        whole = np.frompyfunc(int, 1, 1)
        q, v = whole(q), whole(v)
    cuts = np.array_split(np.arange(q.shape[1]), min(lists, max(1, q.shape[1])))
    return [q[:, c] @ v[:, c].T for c in cuts]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K, lists: int = LISTS, block: int = BLOCK) -> DataFrame:
    """query_id, rank, vec_id, score of the k best vectors for each query, itself excluded.

    Both inputs have vec_id (long) and v (array<double> of whole numbers, finite).
    Shorter vectors count as zero beyond their end, so an empty one scores 0. Ties go to the smaller vec_id;
    rows that repeat a vec_id all take part. Scores beyond a long are held at its
    limits. Null vec_ids take no part; no rows give an empty result.
    """
    checkpoint_root(queries.sparkSession)
    valid = F.col("vec_id").isNotNull() & F.col("v").isNotNull()
    query_blocks = _packed(queries.where(valid).select("vec_id", "v"), block)
    vector_blocks = _packed(vectors.where(valid).select("vec_id", "v"), block)
    others = vector_blocks.toDF("v_block", "v_ids", "v_matrix", "v_width")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                q_ids, v_ids = np.frombuffer(row.ids, "int64"), np.frombuffer(row.v_ids, "int64")
                width = max(row.width, row.v_width)
                q = _matrix(row.matrix, len(q_ids), row.width, width)
                v = _matrix(row.v_matrix, len(v_ids), row.v_width, width)
                parts = _partial_scores(q, v, lists)
                other = q_ids[:, None] != v_ids[None, :]
                chosen = np.zeros(other.shape, dtype=bool)
                if row.cutoffs is None:
                    for part in parts:
                        chosen[_best(np.where(other, part, -np.inf), -(-k // len(parts)))] = True
                else:
                    least = np.asarray(row.cutoffs, dtype=float) / len(parts)
                    for part in parts:
                        chosen |= (part >= least[:, None]).astype(bool)
                scores = np.where(chosen & other, sum(parts[1:], parts[0]), -np.inf)
                i, j = _best(scores, k)
                found = scores[i, j]
                if found.dtype == object:
                    found = np.array([max(-(2**63), min(2**63 - 1, int(s))) for s in found], dtype="int64")
                yield pd.DataFrame({"block": row.block, "place": i, "query_id": q_ids[i], "vec_id": v_ids[j], "score": found.astype("int64")})

    def best_of(query_blocks: DataFrame) -> DataFrame:
        # The stated queries meet all vectors, block by block.
        found = query_blocks.crossJoin(others).mapInPandas(search, "block long, place int, query_id long, vec_id long, score long")
        order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    gathered = best_of(query_blocks.withColumn("cutoffs", F.lit(None).cast("array<double>")))
    cutoffs = (
        gathered.groupBy("block", "place")
        .agg(F.when(F.count("*") == k, F.min("score").cast("double")).otherwise(float("-inf")).alias("cutoff"))
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "cutoff"))).alias("known"))
    )
    places = F.sequence(F.lit(0), (F.length("ids") / 8).cast("int") - 1)
    with_cutoffs = query_blocks.join(cutoffs, "block", "left").withColumn(
        "cutoffs", F.transform(places, lambda p: F.coalesce(F.element_at("known", p), F.lit(float("-inf"))))
    )
    return best_of(with_cutoffs.drop("known").checkpoint()).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and v, each component x as floor(64 * x); without null, NaN or infinite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform("embedding", lambda x: F.expr("0D") + F.rint(F.floor(x.cast("double") * SCALE)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", v.alias("v"))


def nearest_by_inner_product(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = scaled_vectors(read_table(spark, root, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
