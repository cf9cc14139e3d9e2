"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from openroles.llm import hard_negatives


def every_pair(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> list[tuple]:
    found = []
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, lab == label) for i, (lab, v) in rows.items()
                        if i != a and len(v) == len(vector))
        for s, p, _ in [row for row in scored if row[2]][:5]:
            near = [row for row in scored if not row[2] and 30 * -s <= 100 * -row[0] <= 90 * -s]
            found += [(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(near[:10], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def data():
    random = np.random.default_rng(8)
    rows = random.normal(size=(700, 12)).round(1)
    rows[100:140] = rows[100]  # many ties
    rows[10] = 0
    data = [(i, [float(x) for x in v], int(random.integers(0, 4)), "x") for i, v in enumerate(rows)]
    data += [(1000 + i, [1.0 * i, 2.0], i % 2, "x") for i in range(12)]  # another length
    return data


@pytest.mark.parametrize(("block_rows", "pack_anchors"), [(8_192, 2_048), (90, 7)])
def test_equals_every_pair(spark, monkeypatch, data, block_rows, pack_anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", pack_anchors)
    odd = [(2000, None, 1, ""), (2010, [1.0, None], 1, ""), (2020, [float("nan")] * 12, 1, ""), (2030, [], 1, ""),
           (2040, [1.0] * 12, None, ""), (None, [1.0] * 12, 1, ""), (2050, [float("inf")] * 12, 1, ""), data[3], data[20]]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, label int, rank string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    whole = {i: (lab, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for i, v, lab, _ in data}
    assert sorted(map(tuple, found.collect())) == every_pair(whole, [i for i in whole if i % 10 == 0])


def test_a_search_stops_before_the_end_of_its_lists():
    random = np.random.default_rng(2)
    values = random.integers(-40, 40, (5_000, 6))
    values[::50] *= 20
    block, anchor = hard_negatives.Block(np.arange(5_000), values), np.array([3, -2, 1, 0, 0, 4])
    (at, scores), depth = (lambda r: (r[0][0], r[1]))(block.search(anchor, [hard_negatives.ScoreWindow(np.ones(5_000, bool), 5)]))
    assert scores.tolist() == sorted(values @ anchor, reverse=True)[:5] and depth < 2_500
    with pytest.raises(ValueError, match="too large"):
        block.search(np.array([1 << 50] * 6), [])


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
