"""Near-duplicate embeddings and inner-product search against brute force."""

import numpy as np

from cardpulse.llm.near_vectors import near_duplicate_vectors
from cardpulse.llm.topk_search import scaled_vectors, top_k

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"


def odd_vectors():
    """Clusters around a few centres, copies, scaled copies, and rows without a usable vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.08 * (i % 3)).tolist(), i % 2, "old") for i in range(90)]
    rows += [(100, rows[4][1], 0, None), (101, [2 * x for x in rows[4][1]], 0, None), (102, rows[4][1], None, None)]
    rows += [(103, None, 0, None), (104, [0.0] * 12, 0, None), (105, [], 0, None), (106, [float("nan")] + [1.0] * 11, 0, None)]
    return rows + [(107, [None] + [1.0] * 11, 0, None), (108, [float("inf")] * 12, 0, None), (109, [1.0, 2.0], 0, None)]


def test_links_and_components_equal_brute_force(spark):
    rows = odd_vectors()
    usable = {r[0]: np.array(r[1]) for r in rows if r[0] <= 101}
    labels = {r[0]: r[2] for r in rows}
    near = {i: set() for i in labels}
    for i, a in usable.items():
        for j, b in usable.items():
            if i != j and labels[i] == labels[j] and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                near[i].add(j)
    # Small blocks, so that trees of different blocks meet as well.
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=16).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: len(n) for i, n in near.items()}
    for row in found:
        reached, todo = {row["vec_id"]}, [row["vec_id"]]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        assert row["component_id"] == min(reached)
        assert row["kept"] == (row["component_id"] == row["vec_id"])


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    assert top_k(scaled_vectors(empty), scaled_vectors(empty)).count() == 0


def test_top_k_equals_brute_force_with_ties(spark):
    vectors = scaled_vectors(spark.createDataFrame(odd_vectors(), SCHEMA))
    known = {r["vec_id"]: r["v"] for r in vectors.collect()}
    assert set(known) == {*range(90), 100, 101, 102, 104, 105, 109}
    found = top_k(vectors.where("vec_id % 5 = 0"), vectors, k=7, block=16).collect()
    for query in (i for i in known if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[query], v)), i) for i, v in known.items() if i != query)
        best = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert best == [(n + 1, i, -int(s)) for n, (s, i) in enumerate(scores[:7])]


def test_top_k_of_huge_components_is_held_at_the_limits(spark):
    vectors = spark.createDataFrame([(1, [2.0**70]), (2, [2.0**70]), (3, [1.0])], "vec_id long, v array<double>")
    found = top_k(vectors.where("vec_id = 1"), vectors, k=2)
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(2, 2**63 - 1), (3, 2**63 - 1)]
