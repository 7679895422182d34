import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrivalcep.llm import hard_negatives as mining


def brute_force(rows, every, positives=5, negatives=3):
    """All scores of all anchors, one by one."""
    good = {}
    for i, v, label in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        good[i] = min(good.get(i, row), row)
    out = []
    for a, (label, v) in good.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in good.items() if i != a)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a, pid, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("slice_rows", [8192, 40])
def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mining, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 37))
    # Coarse components make many equal scores.
    rows = [(int(i), (np.round(4 * (centres[i % 6] + 0.7 * rng.normal(size=37))) / 16).tolist(), int(rng.integers(0, 4))) for i in range(300)]
    rows += [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")], 1), (303, [float("inf")], 2), (None, [1.0], 1), (304, [1.0], None)]
    rows += [(305, [], 1), (306, [0.5], 1), (50, rows[50][1], 3), (307, rows[0][1], 0), (308, rows[0][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    found = mining.hard_negatives(table, F.col("id") % 10 == 0)
    expected = brute_force(rows, 10)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(empty, F.col("id") % 10 == 0).collect() == []


def test_products_are_exact_for_any_shape():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 65, 129), (64, 64, 64), (256, 100, 301), (0, 40, 40), (70, 0, 70)):
        x, y = rng.integers(-2000, 2000, shape[:2]), rng.integers(-2000, 2000, shape[1:])
        assert (mining.strassen(x, y) == x @ y).all()
    large = rng.integers(-(2**26), 2**26, (40, 40))
    assert (mining.strassen(large, large) == large @ large).all()
    with pytest.raises(OverflowError):
        mining.scores(np.full((1, 40), 1 << 30), np.full((1, 40), 1 << 30))
