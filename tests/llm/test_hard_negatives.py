import numpy as np
from pyspark.sql import functions as F

from kinnis.llm import hard_negatives
from kinnis.llm.hard_negatives import bounded_scores, mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, label int, vector array<double>, rank int, share string"


def brute_force(rows, is_anchor, positives=5, negatives=10, window=(30, 90)):
    rows = [r for r in {r[0]: r for r in rows}.values()
            if r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    found = set()
    for a in filter(lambda r: is_anchor(r[0]), rows):
        score = lambda r: sum(x * y for x, y in zip(r[2], a[2]))
        order = sorted((r for r in rows if len(r[2]) == len(a[2])), key=lambda r: (-score(r), r[0]))
        for p in [r for r in order if r[1] == a[1] and r[0] != a[0]][:positives]:
            inside = [r for r in order if r[1] != a[1]
                      and window[0] * score(p) <= 100 * score(r) <= window[1] * score(p)]
            found |= {(a[0], p[0], i + 1, n[0], score(p), score(n)) for i, n in enumerate(inside[:negatives])}
    return found


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, **options).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def made_up_rows(n, seed, spread=6):
    """Whole vectors around a few centres, many of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-20, 20, (5, 4))
    return [(i, int(rng.integers(0, 4)), [float(x) for x in centres[rng.integers(5)] + rng.integers(-spread, spread, 4)])
            for i in range(n)]


def test_same_as_brute_force_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE", 8)
    monkeypatch.setattr(hard_negatives, "SHARE", 100)
    rows = made_up_rows(400, 1)
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = made_up_rows(60, 2, spread=1)
    odd = [(1000, None, [1.0] * 4), (1010, 1, None), (1020, 1, [1.0, None, 1.0, 1.0]), (1030, 1, [float("nan")] * 4),
           (1040, 1, [float("inf")] * 4), (1050, 1, []), (1060, 1, [3.0, 4.0]), (1061, 1, [3.0, 4.0]), (1062, 2, [2.0, 3.0])]
    found = mined(spark, rows + odd + rows[:5], negatives=3)
    assert found == brute_force(rows + odd, lambda i: i % 10 == 0, negatives=3)
    assert (1060, 1061, 1, 1062, 25.0, 18.0) in found
    assert mined(spark, []) == set()


def test_bounds_hold_and_spare_rows():
    rng = np.random.default_rng(5)
    anchors, rows = rng.normal(10, 1, (40, 8)), rng.normal(0, 1, (500, 8))
    assert sorted(a for a, _, _ in spanning_tree(anchors)) == list(range(40))
    rescored = []

    def wanted(i, low, high):
        exact = rows @ anchors[i]
        assert (low <= exact + 1e-9).all() and (exact <= high + 1e-9).all()
        picked = np.flatnonzero(high >= np.sort(low)[-5])
        rescored.append(len(picked))
        return picked

    for i, picked, scores in bounded_scores(anchors, rows, wanted):
        assert np.allclose(scores, rows[picked] @ anchors[i])
        assert set(np.argsort(-(rows @ anchors[i]))[:5]) <= set(picked)
    assert np.mean(rescored) < 250
