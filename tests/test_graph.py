from ledgerline.functions.graph import connected_components


def _components(spark, rows):
    edges = spark.createDataFrame(rows, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}


def test_long_path_star_and_cycle(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(500, i) for i in range(100, 130)]
    cycle = [(201, 202), (202, 203), (203, 201)]
    got = _components(spark, path + star + cycle)
    want = {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)} | {500: 100, 202: 201, 203: 201}
    assert got == want


def test_loops_nulls_repeats_and_no_edges(spark):
    assert _components(spark, [(5, 5), (None, 3), (3, None), (7, 6), (6, 7), (7, 6)]) == {7: 6}
    assert _components(spark, []) == {}
