"""Array and map rules equal plain Python versions on small made-up rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from openroles.operators.cleaning import attribute_map


def map_by_loop(labels, values, drop_blank):
    out = {}
    for k, v in zip(labels, values):
        if k is None or (drop_blank and (v is None or v.strip() == "")):
            continue
        out.pop(k, None)
        out[k] = v
    return out


_TEXT = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "", " ", "　", "x y"]))


@settings(max_examples=25, deadline=None)
@given(
    rows=st.lists(st.tuples(st.lists(st.sampled_from(["a", "b", "c"]), max_size=5), st.lists(_TEXT, max_size=6)),
                  min_size=1, max_size=8),
    drop_blank=st.booleans(),
)
def test_attribute_map_matches_loop(spark, rows, drop_blank):
    df = spark.createDataFrame(rows, "labels array<string>, values array<string>")
    got = [r[0] for r in df.select(attribute_map("labels", "values", drop_blank)).collect()]
    want = [map_by_loop(k, v, drop_blank) for k, v in rows]
    assert got == want
