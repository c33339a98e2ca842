import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import hard_negatives


def plainly(rows, step, positives=5, negatives=5):
    """The same result from all pairs, by plain Python."""
    usable = []
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor, label, vector in usable:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id, kind) for vec_id, kind, other in usable if vec_id != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score]
            found += [(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(near[:negatives], 1)]
    return sorted(found)


def made_up_rows(scale=1.0):
    """Made-up vectors with ties, equal rows, short vectors and rows that take no part."""
    pick = random.Random(8)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(n, n % 4, [scale * round(x + pick.gauss(0, 0.6), 1) for x in centres[pick.randrange(4)]]) for n in range(400)]
    rows += [(n, n % 3, [scale] * 6) for n in range(400, 460)]
    rows += [(500, 1, [0.0] * 6), (501, 1, []), (502, 2, [scale]), (20, 1, [scale] * 6), (20, 1, [scale] * 6)]
    return rows + [(510, None, [1.0]), (520, 1, None), (530, 1, [1.0, None]), (540, 2, [math.nan]), (550, 2, [math.inf]), (None, 1, [1.0])]


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, scale):
    rows = made_up_rows(scale)
    for name, size in (("ROWS_TOGETHER", 90), ("ROWS_AT_ONCE", 40), ("ANCHORS_AT_ONCE", 7)):
        monkeypatch.setattr(hard_negatives, name, size)
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, label int, embedding array<double>, anchor int, score string")
    mined = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == plainly(rows, 10)


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(3, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []


def test_large_components_are_multiplied_exactly():
    a, b = np.array([[2.0**30, 1.0]]), np.array([[2.0**25, 1.0], [2.0**80, 0.0]])
    assert hard_negatives.inner_products(a, b).tolist() == [[2**55 + 1, 2**56 - 1]]
