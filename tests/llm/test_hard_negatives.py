"""Hard negatives against scoring every row."""

from math import floor

import numpy as np
import pytest

from marquee.llm import hard_negatives
from marquee.llm.hard_negatives import BoxTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, anchors, positives, negatives):
    good = [(i, [floor(256 * x) for x in v], label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all()]
    result = []
    for i, a, label in (g for g in good if g[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), j, other == label) for j, v, other in good if j != i and len(v) == len(a))
        for score, j, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            result += [(i, j, rank, k, -score, -other) for rank, (other, k, _) in enumerate(fits, 1)]
    return sorted(result)


@pytest.mark.parametrize("leaf,chunk", [(128, 250_000), (4, 60)])
def test_equal_to_scoring_every_row(spark, monkeypatch, leaf, chunk):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hard_negatives, "MOST_CHUNK_ROWS", chunk)
    draw = np.random.default_rng(3)
    middle = draw.normal(size=(5, 8))
    rows = [(i, (middle[i % 5] + draw.normal(size=8) * 0.8).astype(np.float32).tolist(), int(draw.integers(4))) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(30)]  # ties
    rows += [(500, None, 1), (501, [], 1), (502, rows[1][1], None), (503, [float("nan")] * 8, 1), (504, [None] * 8, 1), (505, [float("inf")] * 8, 2), (506, [1.0, 2.0], 1), (507, [0.0] * 8, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS key", "2 AS chunk")
    # A repeated row counts once.
    found = mine_hard_negatives(frame.unionAll(frame.where("vec_id = 7")), frame.where("vec_id % 20 = 0 OR vec_id > 500"), positives=3, negatives=4)
    anchors = {i for i, *_ in rows if i % 20 == 0 or i > 500}
    expected = by_hand(rows, anchors, 3, 4)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_no_anchors_and_empty_table(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1.0], 1)], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == mine_hard_negatives(one, empty).count() == mine_hard_negatives(one, one).count() == 0


def test_search_leaves_out_far_boxes():
    points = np.random.default_rng(0).integers(-50, 50, (4000, 2)).astype(float)
    tree = BoxTree(np.arange(4000), np.zeros(4000, int), points)
    taken = []

    class Seen(dict):
        def __setitem__(self, box, rows):
            taken.append(box)
            super().__setitem__(box, rows)

    anchor = np.array([3.0, 1.0])
    up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
    bounds = tree.low @ up + tree.high @ down, tree.high @ up + tree.low @ down
    best = tree._best(anchor, -1, 0, True, hard_negatives.ANY_LOW, hard_negatives.ANY_HIGH, 5, *bounds, Seen())
    assert best == sorted(((int(s), i) for i, s in enumerate(points @ anchor)), key=lambda r: (-r[0], r[1]))[:5]
    assert len(taken) < tree.leaves / 4
