"""Rendered digests and outbox rows equal a plain Python rendering."""

from __future__ import annotations

import datetime as _dt
import html
import tempfile

from openroles.config import BOARDS, DigestTemplate
from openroles.operators import messages as M
from openroles.plans import jobs as J
from openroles.sources.tables import load

T = DigestTemplate()
DISPLAY = {b.source: b.display_name for b in BOARDS}
RANK = {b.source: b.rank for b in BOARDS}


def _esc(v):
    return "" if v is None else html.escape(v, quote=True)


def render_by_loop(rows, profiles, total=20):
    out = {}
    for p in profiles:
        mine = [r for r in rows if r["profile"] == p]
        body = ""
        for source in sorted({r["source"] for r in mine}, key=RANK.get):
            body += T.board_open + _esc(DISPLAY[source]) + T.board_close
            for r in sorted((r for r in mine if r["source"] == source), key=lambda r: (r["board_pos"], r["seq"])):
                c = T.row_cells
                body += (c[0] + _esc(r["url"]) + c[1] + _esc(r["company"]) + c[2] + _esc(r["deadline"])
                         + c[3] + _esc(r["title"]) + c[4])
            body += T.table_close
        if len(mine) < total:
            body += T.shortfall_notice
        out[p] = (len(mine), body + T.feedback_block + T.optout_block)
    return out


def test_render_matches_loop(spark, root_small):
    selection = J.weekly_digest(spark, root_small)
    profiles = load(spark, root_small, "profiles")
    got = {r["profile"]: (r["n"], r["body"]) for r in M.render_digests(selection, profiles).collect()}
    want = render_by_loop(selection.collect(), [r["profile"] for r in profiles.collect()])
    assert got == want


def test_render_escapes_markup(spark):
    # Made-up postings for the test, with markup in their text.
    sel = spark.createDataFrame(
        [("PM", "incruit", 1, "A&B <Co>", "t\"1'", "http://x/?a=1&b=2", None, _dt.datetime(2024, 1, 1), 1)],
        "profile string, source string, seq bigint, company string, title string, url string, deadline string, "
        "crawled_at timestamp_ntz, board_pos int",
    )
    prof = spark.createDataFrame([("PM",), ("BIGDATA",)], "profile string")
    got = {r["profile"]: (r["n"], r["body"]) for r in M.render_digests(sel, prof).collect()}
    assert got == render_by_loop(sel.collect(), ["PM", "BIGDATA"])
    assert "A&amp;B &lt;Co&gt;" in got["PM"][1]
    assert got["BIGDATA"] == (0, M.empty_body())


def test_outbox_same_under_any_partitioning(spark):
    # Made-up recipients and digests for the test.
    people = spark.createDataFrame(
        [(i, f"n{i}", f"p{i}@example.org" if i % 3 == 0 else f"p{i}@mail.test", ["PM", "BIGDATA", "x"][i % 3])
         for i in range(40)],
        "member_id bigint, name string, email string, subject string",
    )
    digests = spark.createDataFrame([("PM", 2, "<p>pm</p>"), ("BIGDATA", 0, "<p>bd</p>")],
                                    "profile string, n bigint, body string")
    as_of = _dt.date(2024, 10, 15)

    def run(df):
        path = tempfile.mkdtemp(prefix="outbox-")
        M.write_outbox(M.outbox_rows(M.personalize_digests(df, digests, as_of), "1"), path, "1")
        cols = ["member_id", "recipient", "tracking", "body"]
        return sorted(tuple(r) for r in spark.read.parquet(path).select(*cols).collect())

    a, b = run(people.repartition(1)), run(people.repartition(7))
    assert a == b and len(a) == 40
    tracked = {r[1]: r[2] for r in a}
    assert tracked["p3@example.org"] is None and tracked["p1@mail.test"] == "observe"
    empty = [r for r in a if r[1] == "p2@mail.test"][0]
    assert M.empty_body() in empty[3] and "brings 0 postings" in empty[3]


def test_free_text_subjects_map_to_profiles(spark):
    digests = spark.createDataFrame([("BIGDATA", 2, "<table>b</table>"), ("PM", 0, "")], "profile string, n bigint, body string")
    # Made-up recipients with exact, free-text and unmatched course subjects.
    people = spark.createDataFrame(
        [(1, "a", "a@example.com", "BIGDATA"), (2, "b", "b@example.com", "빅데이터 엔지니어 과정"),
         (3, "c", "c@example.com", "UX 디자인")],
        "member_id bigint, name string, email string, subject string",
    )
    as_of = _dt.date(2024, 10, 15)
    exact = {r.member_id: r.n for r in M.personalize_digests(people, digests, as_of).collect()}
    mapped = {r.member_id: (r.profile, r.n) for r in M.personalize_digests(people, digests, as_of, map_subjects=True).collect()}
    assert exact == {1: 2, 2: 0, 3: 0}
    assert mapped == {1: ("BIGDATA", 2), 2: ("BIGDATA", 2), 3: (None, 0)}
