"""Jobs over posting history on small made-up tables, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from openroles.operators import company_links, layouts, same_jobs, searches
from openroles.operators.asof import latest_before
from openroles.operators.postings import Profile
from openroles.operators.searches import find_terms
from openroles.streaming import listings

START = dt.datetime(2024, 1, 1)
POSTING = "source string, url string, seq long, company string, title string, crawled_at timestamp_ntz"


def test_latest_event_before_each_row_although_one_key_is_everywhere(spark):
    pick = random.Random(6)

    def moment():
        return START + dt.timedelta(minutes=pick.randrange(900))

    keys = ["hot"] * 8 + ["a", "b", "c", None]
    rows = [(i, pick.choice(keys), moment()) for i in range(1500)]
    events = [(i, pick.choice(keys[:-1]), moment(), f"e{i}") for i in range(700)]
    events += events[:50]
    left = spark.createDataFrame(rows, "row long, key string, at timestamp_ntz")
    right = spark.createDataFrame(events, "no long, key string, seen timestamp_ntz, text string")
    found = latest_before(left, right, "key", "at", "seen", "no", "event").collect()
    assert len(found) == len(rows)
    for r in found:
        before = [(seen, no, text) for no, key, seen, text in events if key == r.key and seen <= r.at]
        assert (r.event.text if r.event else None) == (max(before)[2] if before else None)


def test_titles_alike_by_their_words_only(spark):
    pick = random.Random(2)
    words = "backend data engineer senior python java platform seoul remote lead cloud team 개발자 신입 채용".split()
    rows = []
    for i in range(400):
        title = pick.sample(words, pick.randrange(1, 11))
        shown = pick.choice([" ", " / ", ", "]).join(w.upper() if pick.random() < 0.3 else w for w in title)
        rows.append((pick.choice(["saramin", "jumpit"]), f"u{i}", i, pick.choice(["(주)Acme  Soft", "acme soft", "Other"]), shown, START))
    rows += [("saramin", "x1", 900, None, "data", START), ("saramin", "x2", 901, "Other", "--", START), ("saramin", "x3", 902, "Other", None, START)]
    found = {r.url: r for r in same_jobs.group_same_jobs(spark.createDataFrame(rows + rows[:20], POSTING)).collect()}
    sets = {r[1]: (r[3].replace("(주)", "").replace(" ", "").lower(), frozenset(re.findall(r"\w+", r[4].lower()))) for r in rows[:400]}
    root = {u: u for u in sets}

    def top(u):
        while root[u] != u:
            u = root[u]
        return u

    for a, b in combinations(sets, 2):
        (x, s), (y, t) = sets[a], sets[b]
        if x == y and len(s & t) * 100 >= 80 * len(s | t):
            root[top(a)] = top(b)
    sizes = Counter(map(top, sets))
    assert len(found) == len(rows)
    assert all(found[u].postings == sizes[top(u)] for u in sets)
    for a, b in combinations(sets, 2):
        assert (found[a].job_url == found[b].job_url) == (top(a) == top(b))
    assert all(found[u].postings == 1 and found[u].job_url == u for u in ("x1", "x2", "x3"))


def test_terms_found_in_texts(spark):
    terms = ["a", "ab", "abc", "abcd", ".+[", " b", "개발", "데이터 엔지니어", "zzz"]
    texts = ["xabcdx", "a b", "신입 개발자", "데이터 엔지니어 .+[", "", "q", "bcd"]
    found = find_terms(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(t,) for t in terms], "term string"))
    want = {text: {t for t in terms if t in text} for text in texts}
    assert {r.text: set(r.terms) for r in found.collect()} == {k: v for k, v in want.items() if v}


def test_served_searches_meet_no_older_postings(spark, monkeypatch):
    pick = random.Random(3)
    posted = [(i, None if i == 7 else START + dt.timedelta(hours=pick.randrange(150)), 1, i, [t for t in "abc" if pick.random() < 0.4] + ["z"] * (i == 9))
              for i in range(200)]
    asked = [(1, None, ["a"], []), (2, None, ["a", "b"], ["c"]), (3, START + dt.timedelta(hours=100), ["c"], []), (4, None, ["z"], []), (None, None, ["b"], [])]
    rows = [(i, at, rank, seq, at, held, held) for i, at, rank, seq, held in posted]
    postings = spark.createDataFrame(rows, "posting long, crawled_at timestamp_ntz, _rank int, seq long, first_seen timestamp_ntz, in_title array<string>, in_either array<string>")
    members = spark.createDataFrame([(i, "m@mail.example", *rest) for i, *rest in asked],
                                    "search_id long, email string, last_alert_at timestamp_ntz, wanted array<string>, stops array<string>")
    bands = []

    def kept(df, spark, name):
        bands.append(Counter(r.search_id for r in df.collect()))
        return df

    monkeypatch.setattr(searches, "materialize", kept)
    found = {(r.search_id, r.pos): r.posting for r in searches.newest_matches(postings, members, 5, first=20).collect()}
    want = {}
    for key, since, wanted, stops in asked:
        fits = [(at or dt.datetime.min, -i) for i, at, _, _, held in posted
                if set(held) & set(wanted) and not set(held) & set(stops) and (since is None or at is not None and at > since)]
        want |= {(key, pos): -i for pos, (_, i) in enumerate(sorted(fits, reverse=True)[:5], 1)}
    assert found == want
    assert len(bands) == 3 and bands[0][1] == 5 and not bands[1][1] and not bands[2][1] and sum(b[4] for b in bands) == 1


def _crawl(crawl: int, hour: int, urls: str | None, category: int | None = 1) -> list[tuple]:
    """Two listing pages of a made-up crawl; '!' stands for a failed capture."""
    at = START + dt.timedelta(hours=hour)
    pages = []
    for no, listed in enumerate((urls or "").split("|")):
        html = None if listed == "!" else "<html>" + "".join(f"<a href='/Recruit/GI_Read/{u}/job'>x</a>" for u in listed) + "</html>"
        pages.append((crawl * 10 + no, crawl, "jumpit", "listing", f"https://jumpit.example.com/l{no}", None, category, no, at + dt.timedelta(minutes=no), html))
    return pages


def test_vanished_postings_do_not_depend_on_batches_order_or_replays(spark, tmp_path):
    from openroles import schemas
    from openroles.operators.pages import LINK_RULES

    needle = LINK_RULES["jumpit"][0] or ""
    crawls = [_crawl(1, 1, "ab|c"), _crawl(2, 2, "a|b"), _crawl(3, 3, "a|!"), _crawl(5, 5, "a|d"), _crawl(4, 4, "b|"),
              _crawl(6, 6, "|"), _crawl(7, 1, "q|", None), _crawl(8, 2, "|", None), _crawl(9, 3, "|", None)]
    crawls = [[(*p[:9], p[9] and p[9].replace("/Recruit/GI_Read/", f"/{needle}/")) for p in c] for c in crawls]
    landing = tmp_path / "landing"
    want = {("c", 1): (1, 4), ("b", 1): (4, 6), ("q", None): (1, 3)}

    def land(rows: list) -> None:
        spark.createDataFrame(rows, schemas.CRAWL_PAGES).coalesce(1).write.mode("append").parquet(str(landing))

    def run() -> dict:
        found = listings.stream_vanished_postings(spark, str(landing), str(tmp_path / "table"), files_per_batch=1).collect()
        return {(r.url.split("/")[-2], r.category_code): ((r.last_seen_at - START).seconds // 3600, (r.vanished_at - START).seconds // 3600)
                for r in found}

    for crawl in (crawls[3], crawls[0], crawls[6]):
        land(crawl)
    assert run() == {}
    for crawl in [c for i, c in enumerate(crawls) if i not in (0, 3, 6)]:
        land(crawl + crawl[:1])
    land(crawls[0])
    assert run() == want
    assert run() == want
    whole = spark.createDataFrame([p for c in crawls for p in c], schemas.CRAWL_PAGES)
    assert listings.vanished_postings(listings.listed_postings(whole)).count() == len(want)


def test_company_records_link_by_what_known_numbers_teach(spark):
    """Made-up firms: spelled with a typing error now and then, some namesakes, some in one building."""
    pick = random.Random(3)
    syllables = "가나다라마바사아자차카타파하"
    names = ["".join(pick.choice(syllables) for _ in range(4)) for _ in range(60)]
    names[50:] = names[:10]
    rows = []
    for firm, name in enumerate(names):
        street = f"서울 강남구 길{firm // 2}로 {firm // 2 + 1}"
        for _ in range(pick.randrange(2, 7)):
            spelled = name if pick.random() < 0.9 else pick.choice(syllables) + name[1:]
            shown = pick.choice(["(주)", "㈜", "주식회사 ", ""]) + spelled + pick.choice(["테크", "Tech", " TECH"])
            phone = pick.choice([f"02-555-{firm:04d}", f"02555{firm:04d}", None])
            rows.append((len(rows), "saramin", shown, pick.choice([street, street, "서울 강남구", None]), phone,
                         f"000-00-{firm:05d}" if pick.random() < 0.7 else None, firm))
    table = spark.createDataFrame(rows, "record_id long, source string, name string, address string, phone string, reg_no string, firm int")
    known = ~F.substring("reg_no", -1, 1).isin("0", "5")
    linked = company_links.link_company_records(table, known)
    found = {r.record_id: r.company_id for r in linked.collect()}
    assert len(found) == len(rows)
    firms = {r[0]: r[6] for r in rows}
    pairs = list(combinations(found, 2))
    both = sum(found[a] == found[b] and firms[a] == firms[b] for a, b in pairs)
    precision = both / sum(found[a] == found[b] for a, b in pairs)
    recall = both / sum(firms[a] == firms[b] for a, b in pairs)
    assert precision > 0.85 and recall > 0.85
    told = table.withColumn("reg_no", F.col("firm").cast("string"))
    assert company_links.shared_pairs(linked, told).first() == (precision, recall)
    numbers = {}
    for r in rows:
        if r[5] and r[5][-1] not in "05":
            assert numbers.setdefault(r[5], found[r[0]]) == found[r[0]]


def test_moved_and_dropped_fields(spark):
    old = "<html><body><h1 class='tit'>Job {n}</h1><div><p>Pay {n}</p></div><i>{n}</i></body></html>"
    new = "<html><body><h2>Job {n}</h2><p>Pay {n}</p><i>{n}</i><b>more</b></body></html>"
    rows = [("x", r, f"u{n}", (old if r == 1 or n == 0 else new).format(n=n)) for r in (1, 2, 3) for n in range(5)]
    rows += [("y", 1, "u1", None), ("y", 2, "u1", "<html>text</html>")]
    found = layouts.layout_changes(spark.createDataFrame(rows, "source string, round int, url string, html string"))
    assert sorted(map(tuple, found.collect())) == [
        ("x", 2, "html/body/div/p", "html/body/p", 4), ("x", 2, "html/body/h1.tit", "html/body/h2", 4)
    ]
