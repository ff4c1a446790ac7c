"""Near-duplicate vectors against all pairs compared in numpy, on made-up vectors."""

import numpy as np

from stagecraft.llm.embeddings import near_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, list int"


def brute_force(rows, least):
    x = np.array([r[1] for r in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = x @ x.T >= least
    first = np.array([r[0] for r in rows])
    while True:
        new = np.array([first[near].min() for near in links])
        if (new == first).all():
            break
        first = new
    return {r[0]: (int(links[i].sum()) - 1, int(first[i])) for i, r in enumerate(rows)}


def test_links_and_components_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 16)).astype("f4")
    near = x[rng.integers(0, 60, 700)] + rng.normal(size=(700, 16)).astype("f4") * 0.22
    copies = np.repeat(x[:2], 90, axis=0) * np.float32(2)
    rows = [(i * 2 + 1, v.tolist(), "", 0) for i, v in enumerate(np.concatenate([x, near, copies]))]
    want = brute_force(rows, 0.95)
    assert max(n for n, _ in want.values()) > 80
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), block=100).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_links_found_in_many_dimensions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 64)).astype("f4")
    near = x[rng.integers(0, 300, 1500) ** 2 // 300] + rng.normal(size=(1500, 64)).astype("f4") * 0.2
    rows = [(i, v.tolist(), "", 0) for i, v in enumerate(np.concatenate([x, near]))]
    want = brute_force(rows, 0.95)
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, SCHEMA), list_size=20).collect()}
    assert all(got[i] <= n for i, (n, _) in want.items())
    assert sum(got.values()) >= 0.999 * sum(n for n, _ in want.values()) > 1000


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [0.0] * 3, [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [], [1.0, 0.0]]
    rows = [(i, v, "", 0) for i, v in enumerate(odd + [[1.0, 2.0, 3.0]] * 3)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {**{i: (0, i, True) for i in range(7)}, 7: (2, 7, True), 8: (2, 7, False), 9: (2, 7, False)}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
