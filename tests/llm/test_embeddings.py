"""Searches over vectors against comparing all pairs."""

import numpy as np
import pytest

from marquee.llm import embedding_duplicates as cells
from marquee.llm.embedding_duplicates import near_duplicate_vectors
from marquee.llm.near_duplicates import linked_parts

NAN, INF = float("nan"), float("inf")


def odd_vectors(seed=1, centres=12, each=25):
    """Vectors around some centres, copies of them, and vectors that cannot be compared."""
    draw = np.random.default_rng(seed)
    middle = draw.normal(size=(centres, 6))
    rows = np.repeat(middle, each, axis=0) + draw.normal(size=(centres * each, 6)) * np.repeat(draw.uniform(0.01, 0.4, centres), each)[:, None]
    vectors = [*rows.tolist(), *rows[:40].tolist(), *(3 * rows[:5]).tolist(), *[rows[7].tolist()] * 60]
    vectors += [None, None, [], [0.0] * 6, [0.0] * 6, [NAN, *[1.0] * 5], [INF, *[1.0] * 5], [None, *[1.0] * 5], [1.0, 2.0], [2.0, 4.0], [1e300] * 6, [1e-300] * 6]
    return [(i, v) for i, v in enumerate(vectors)]


def all_pairs(rows, cosine):
    good = [(i, np.array(v) / max(map(abs, v))) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _ in rows}
    for i, a in good:
        for j, b in good:
            if i != j and len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= cosine:
                links[i].add(j)
    first = {}
    for i in sorted(links):
        todo = [] if i in first else [i]
        while todo:
            j = todo.pop()
            if j not in first:
                first[j] = i
                todo += links[j]
    return sorted((i, len(links[i]), first[i], first[i] == i) for i in links)


@pytest.mark.parametrize("cell,block", [(4096, 4096), (40, 16)])
def test_links_equal_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(cells, "CELL_VECTORS", cell)
    monkeypatch.setattr(cells, "BLOCK_VECTORS", block)
    rows = odd_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS cell")
    found = near_duplicate_vectors(frame.repartition(3), 0.95)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, 0.95)


def test_null_keys_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.01]), (None, None), (3, [0.0, 1.0])], schema)
    found = {tuple(r) for r in near_duplicate_vectors(rows).collect()}
    assert found == {(None, 1, 3, False), (3, 1, 3, True), (None, 0, None, True), (3, 0, 3, True)}
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_parts_of_a_chain_are_one():
    links = np.array([[1, 0, 0, 1], [0, 1, 0, 0], [0, 1, 0, 1], [0, 0, 0, 0]], bool)
    rows, columns = linked_parts(links)
    assert len({*rows[:3], columns[0], columns[1], columns[3]}) == 1
    assert rows[3] == columns[2] == -1
