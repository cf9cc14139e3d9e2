"""Merges are idempotent and do not depend on partitioning.

Stored rows and batches are made up here: repeated keys, replayed copies
and NULL values in carried columns.
"""

from __future__ import annotations

import random

import pytest

from openroles.operators import merge as MG

SCHEMA = "recruit_url string, seq bigint, job_title string, deadline string, created_at string"


def _rows(seed: int, start: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        seq = start + i
        row = (f"u{rnd.randint(0, 12)}", seq, rnd.choice(["Data", "data", None, "PM"]),
               rnd.choice(["2024-11-01", None, "상시"]), f"t{seq}")
        out.append(row)
        if rnd.random() < 0.2:
            out.append(row)  # a replayed copy
    return out


def _bag(df) -> list:
    return sorted((repr(tuple(r)) for r in df.collect()))


POLICIES = {
    "upsert_latest": lambda t, b: MG.upsert_latest(t, b, "recruit_url", "seq"),
    "upsert_columns": lambda t, b: MG.upsert_columns(
        MG.pick_per_key(t, "recruit_url", "seq"), b.drop("created_at"), "recruit_url", "seq"
    ),
    "insert_if_absent": lambda t, b: MG.insert_if_absent(t, b, "recruit_url", "seq"),
}


@pytest.mark.parametrize("policy", sorted(POLICIES))
@pytest.mark.parametrize("seed", [11, 12])
def test_merge_twice_equals_once(spark, policy, seed):
    merge = POLICIES[policy]
    target = spark.createDataFrame(_rows(seed, 1, 40), SCHEMA)
    batch = spark.createDataFrame(_rows(seed + 100, 1000, 30), SCHEMA)
    once = merge(target, batch)
    twice = merge(once, batch)
    if policy == "upsert_columns":
        once = once.select(*sorted(once.columns))
        twice = twice.select(*sorted(twice.columns))
    assert _bag(once) == _bag(twice)


@pytest.mark.parametrize("policy", sorted(POLICIES))
def test_merge_ignores_partitioning(spark, policy):
    merge = POLICIES[policy]
    target = spark.createDataFrame(_rows(3, 1, 60), SCHEMA)
    batch = spark.createDataFrame(_rows(4, 1000, 40), SCHEMA)
    plain = merge(target, batch)
    shuffled = merge(target.repartition(7, "job_title"), batch.repartition(5))
    assert _bag(plain) == _bag(shuffled.select(*plain.columns))
