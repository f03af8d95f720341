"""Near-duplicate embeddings: exact cosine links by a dual traversal of cover trees.

Equal vectors of a label are one point. The points of a label are dealt into blocks
and every block becomes a cover tree: nested levels of centres whose covering radius
halves from level to level. Two trees are traversed together from their roots. A
pair of nodes is dropped when the distance of its centres exceeds both covering
radii and the link distance, since then no two points below them can link. What
reaches the leaves is measured exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.components import connected_components
from cardpulse.session import checkpoint_root, read_table

MIN_COSINE = 0.98
BLOCK = 2048
# Unit vectors are at most 2 apart; below the last radius all points are leaves.
TOP_RADIUS = 2.0
LEAST_RADIUS = 0.05
SLACK = 1e-7
# Distances are computed for at most this many pairs at once.
PAIRS_AT_ONCE = 1 << 22


def unit_vectors(rows: list) -> np.ndarray:
    """The rows at length one, in double precision, padded with zeros to one width."""
    width = max(map(len, rows))
    matrix = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


# Centre, covering radius and children of every node; node 0 is the root, and leaves
# have radius 0.
Tree = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


def cover_tree(points: np.ndarray) -> Tree:
    """Nested centres over unit vectors: all points below a node lie within its radius."""
    away = distances(points @ points.T)
    centres: list[int] = []
    radii: list[float] = []
    children: list[np.ndarray] = []

    def add(members: np.ndarray, radius: float) -> int:
        """Add the node whose centre is the first member and that covers all of them."""
        node = len(centres)
        centres.append(int(members[0]))
        radii.append(0.0)
        children.append(np.empty(0, dtype=int))
        if len(members) == 1:
            return node
        radii[node] = float(away[members[0], members].max()) + SLACK
        below, radius = [], radius / 2
        while len(members):
            # Every centre takes the members within the halved radius that are left.
            near = away[members[0], members] <= radius if radius >= LEAST_RADIUS else np.zeros(len(members), dtype=bool)
            near[0] = True
            below.append(add(members[near], radius))
            members = members[~near]
        children[node] = np.array(below)
        return node

    add(np.arange(len(points)), TOP_RADIUS)
    return np.array(centres), np.array(radii), children


def distances(cosine: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors with these cosines."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def linked_points(a: Tree, points_a: np.ndarray, b: Tree, points_b: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of point pairs (one of a, one of b) with at least this cosine, each pair once."""
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK
    (point_a, radius_a, children_a), (point_b, radius_b, children_b) = a, b
    todo = [(np.array([0]), np.array([0]))]
    while todo:
        nodes_a, nodes_b = todo.pop()
        if len(nodes_a) * len(nodes_b) > PAIRS_AT_ONCE and len(nodes_a) > 1:
            todo += [(part, nodes_b) for part in np.array_split(nodes_a, 2)]
            continue
        cosine = points_a[point_a[nodes_a]] @ points_b[point_b[nodes_b]].T
        near = distances(cosine) <= radius_a[nodes_a][:, None] + radius_b[nodes_b] + reach
        leaves = (radius_a[nodes_a] == 0)[:, None] & (radius_b[nodes_b] == 0)
        i, j = np.nonzero(near & leaves & (cosine >= min_cosine))
        if len(i):
            yield point_a[nodes_a[i]], point_b[nodes_b[j]]
        for i, j in np.argwhere(near & ~leaves):
            below_a, below_b = children_a[nodes_a[i]], children_b[nodes_b[j]]
            todo.append((below_a if len(below_a) else nodes_a[i : i + 1], below_b if len(below_b) else nodes_b[j : j + 1]))


def _forest(i: np.ndarray, j: np.ndarray, parents: dict[int, int]) -> None:
    """Join the pairs' trees; afterwards only links to parents need to leave the task."""
    for x, y in zip(i.tolist(), j.tolist(), strict=True):
        while (up := parents.setdefault(x, x)) != x:
            parents[x] = parents[up]
            x = parents[x]
        while (up := parents.setdefault(y, y)) != y:
            parents[y] = parents[up]
            y = parents[y]
        if x != y:
            parents[max(x, y)] = min(x, y)


def _compare(min_cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                yield from _block_links(row, min_cosine)

    return run


def _points(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data).reshape(count, -1)


def _block_links(row, min_cosine: float) -> Iterator[pd.DataFrame]:
    """Links between two blocks: how many vectors each point links with, and a forest of links."""
    ids, other_ids = np.frombuffer(row.ids, "int64"), np.frombuffer(row.other_ids, "int64")
    copies, other_copies = np.frombuffer(row.copies, "int64"), np.frombuffer(row.other_copies, "int64")
    points, other_points = _points(row.points, len(ids)), _points(row.other_points, len(other_ids))
    # Shorter vectors are zero beyond their end.
    width = max(points.shape[1], other_points.shape[1])
    points = np.pad(points, ((0, 0), (0, width - points.shape[1])))
    other_points = np.pad(other_points, ((0, 0), (0, width - other_points.shape[1])))
    same = row.block == row.other_block
    links, other_links = np.zeros(len(ids), "int64"), np.zeros(len(other_ids), "int64")
    parents: dict[int, int] = {}
    for i, j in linked_points(pickle.loads(row.tree), points, pickle.loads(row.other_tree), other_points, min_cosine):
        if same:
            i, j = i[i != j], j[i != j]
        np.add.at(links, i, other_copies[j])
        if not same:
            np.add.at(other_links, j, copies[i])
        _forest(ids[i], other_ids[j], parents)
    counts = np.concatenate([links, other_links])
    everyone = np.concatenate([ids, other_ids])
    found = counts > 0
    yield pd.DataFrame({"id": everyone[found], "links": counts[found], "to": everyone[found]})
    up = np.array([(a, b) for a, b in parents.items() if a != b], dtype="int64").reshape(-1, 2)
    yield pd.DataFrame({"id": up[:, 0], "links": np.zeros(len(up), "int64"), "to": up[:, 1]})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """The rows with n_links, component_id and kept.

    Needs vec_id, embedding and label; columns with the three result names are
    replaced, others stay. Vectors are compared only within a label that is not
    null, by cosine in double precision. Vectors that are null, empty or zero, or that
    hold null or non-finite components, link with nothing. n_links counts the other
    rows within `min_cosine`, component_id is the smallest vec_id reachable by links,
    and a row is kept if that is its own.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.drop("n_links", "component_id", "kept")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Adding zero makes -0.0 and 0.0 one value.
    same = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    value = F.when(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), same)
    points = (
        vectors.select("vec_id", "label", value.alias("v"))
        .where("v IS NOT NULL")
        .groupBy("label", "v")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = points.groupBy("label").agg(F.ceil(F.count("*") / block).cast("long").alias("blocks"))
    dealt = points.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        units = unit_vectors(rows["v"].tolist())
        packed = {
            "ids": rows["id"].to_numpy("int64").tobytes(),
            "copies": rows["copies"].to_numpy("int64").tobytes(),
            "points": units.tobytes(),
            "tree": pickle.dumps(cover_tree(units)),
        }
        return pd.DataFrame({"label": rows["label"].iloc[:1].to_list(), "block": rows["block"].iloc[:1].to_list()} | {k: [v] for k, v in packed.items()})

    label_type = dict(points.dtypes)["label"]
    packed_type = f"label {label_type}, block long, ids binary, copies binary, points binary, tree binary"
    packed = dealt.groupBy("label", "block").applyInPandas(pack, packed_type).checkpoint()
    others = packed.toDF("label", *(f"other_{c}" for c in packed.columns[1:]))
    pairs = packed.join(others, "label").where("block <= other_block").drop("label")
    found = pairs.repartition(max(1, packed.count())).mapInPandas(_compare(min_cosine), "id long, links long, to long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = connected_components(found.where("links = 0").select("id", "to")).withColumnRenamed("node", "id")
    points = points.join(links, "id", "left").join(nodes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = points.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = points.join(smallest, "component").select(
        F.col("label").alias("_label"), F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        vectors.withColumn("_value", value)
        .join(known, (F.col("label") == F.col("_label")) & (F.col("_value") == F.col("_v")), "left")
        .withColumns({"n_links": F.coalesce("n_links", F.lit(0)).cast("long"), "component_id": F.coalesce("component_id", "vec_id")})
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
        .drop("_value", "_label", "_v")
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and keep decision of every embedding."""
    result = near_duplicate_vectors(read_table(spark, root, "embeddings"))
    return result.select("vec_id", "n_links", "component_id", "kept", "label")
