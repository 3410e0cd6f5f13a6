"""Connected components: long chains, stars, cycles and odd edges."""

from stratus.operators.graph import connected_components


def components(spark, pairs, kind="long"):
    df = spark.createDataFrame(pairs, f"src {kind}, dst {kind}")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_a_chain_of_a_thousand_nodes_is_one_component(spark):
    chain = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(1000)]
    found = components(spark, chain)
    assert len(found) == 1001 and set(found.values()) == {min(found)}


def test_separate_parts_loops_and_null_ends(spark):
    found = components(spark, [("b", "c"), ("c", "d"), ("d", "b"), ("x", "x"), ("q", None), ("z", "y"), ("z", "y")],
                       "string")
    assert found == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "y", "z": "y"}


def test_no_edges(spark):
    assert components(spark, []) == {}
