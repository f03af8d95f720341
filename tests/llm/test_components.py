"""Connected components of small graphs."""

from cardpulse.llm.components import connected_components


def test_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 110)]
    links = spark.createDataFrame([*chain, *reversed(star), (7, 7), (12, 11), (None, 3), (200, 150), (150, 170)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 110)} | {150: 150, 170: 150, 200: 150}
    assert connected_components(links.where("a < 0")).count() == 0
