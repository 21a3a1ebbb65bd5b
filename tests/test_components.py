import random

from marketlens.operators.components import connected_components


def smallest_reachable(edges):
    label = {n: n for edge in edges for n in edge if edge[0] != edge[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_paths_stars_and_random_graphs(spark):
    pick = random.Random(3)
    order = list(range(150))
    pick.shuffle(order)
    path = list(zip(order, order[1:]))
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(1000, 1000), (1001, 1000)]
    scattered = [(pick.randrange(2000, 2300), pick.randrange(2000, 2300)) for _ in range(200)]
    edges = path + star + scattered
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(edges)
    assert found.count() == found.select("node").distinct().count()


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0
