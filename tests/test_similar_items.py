import numpy as np
import pytest

from marketlens.plans import similar_items


def compared(rows, got, neighbours=10):
    """Check ids, ranks and cosines against all pairs; return the share of neighbours as near as the true ones."""
    vectors = {i: np.array(v, dtype=float) for i, v in rows}
    vectors = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    same_length = {}
    for n in {len(v) for v in vectors.values()}:
        ids = [i for i, v in vectors.items() if len(v) == n]
        same_length[n] = np.array(ids), np.array([vectors[i] for i in ids])
    found = {}
    for r in sorted(got, key=lambda r: (r.vec_id, r["rank"])):
        found.setdefault(r.vec_id, []).append(r)
    right = wanted = 0
    for i, v in vectors.items():
        ids, stored = same_length[len(v)]
        near = np.sort((stored @ v)[ids != i])[::-1][:neighbours]
        mine = found.pop(i, [])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1)) and len(mine) <= len(near)
        assert len({r.neighbor_id for r in mine} | {i}) == len(mine) + 1
        assert all(abs(r.similarity - vectors[r.neighbor_id] @ v) < 1e-4 for r in mine)
        wanted += len(near)
        right += sum(r.similarity >= near[-1] - 1e-4 for r in mine)
    assert not found
    return right / wanted


@pytest.mark.parametrize("cell_rows,least", [(5_000, 1.0), (60, 0.9)])
def test_neighbours_of_the_stored_vectors(spark, data_root, cell_rows, least):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    got = similar_items.most_similar(table, cell_rows=cell_rows).collect()
    assert compared([tuple(r) for r in table.collect()], got) >= least


def test_odd_vectors_copies_and_blocks(spark, monkeypatch):
    """Made-up vectors: many copies, two lengths, a lone one, and some without a direction."""
    pick = np.random.default_rng(5)
    rows = [(i, pick.normal(size=4).tolist()) for i in range(150)] + [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(200, 260)]
    rows += [(300 + i, pick.normal(size=3).tolist()) for i in range(5)] + [(400, [2.0]), (401, [1e300, 1e300, 0.0, 0.0])]
    odd = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 1.0, 1.0, 1.0]]
    table = spark.createDataFrame(rows + list(enumerate(odd, 500)), "vec_id long, embedding array<double>")
    monkeypatch.setattr(similar_items, "BLOCK_BYTES", 400)
    rows[-1] = (401, [1.0, 1.0, 0.0, 0.0])
    assert compared(rows, similar_items.most_similar(table).collect()) == 1
    assert similar_items.most_similar(table.limit(0)).count() == 0
