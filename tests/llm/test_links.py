"""Near duplicates, sampling and page text against plain Python versions."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.conftest import prose
from openroles.llm import mixing, simhash, site_text, vectors
from openroles.llm.components import connected_components


def smallest_reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable(sorted({n for link in links for n in link}), links)
    assert found == {n: c for n, c in want.items() if n != c}


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_distances(radius):
    random = np.random.default_rng(radius)
    base = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = np.concatenate([base ^ sum(np.uint64(1) << random.integers(0, 64, 12, dtype=np.uint64) for _ in range(k)) for k in range(8)])
    query, other = simhash.close_lanes(values, simhash.bit_planes(values), 0, len(values), radius)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    assert set(zip(query.tolist(), other.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


@pytest.mark.parametrize("bucket_rows", [20_000, 3])
def test_fingerprint_groups_match_all_pairs(spark, bucket_rows):
    """Small buckets force the repeated split; no link may be lost by it."""
    random = np.random.default_rng(5)
    values = [int(v) for v in random.integers(0, 1 << 62, 40)]
    for v in list(values):
        for flips in (1, 3, 4, 6):
            values.append(v ^ sum(1 << int(b) for b in random.choice(62, flips, replace=False)))
    rows = [(v, i) for i, v in enumerate(dict.fromkeys(values))]
    found = simhash.fingerprint_links(spark.createDataFrame(rows, "fp long, rep long"), 3, bucket_rows)
    got = smallest_reachable([i for _, i in rows], [(r.rep, r.root) for r in found.collect()])
    pairs = [(i, j) for a, i in rows for b, j in rows if i < j and (a ^ b).bit_count() <= 3]
    assert got == smallest_reachable([i for _, i in rows], pairs)


def test_copies_and_odd_texts_share_groups(odd_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert len(found) == odd_docs.count()
    assert found[6].component_id == 5 and found[0].fingerprint == "0" * 16
    assert {found[i].component_id for i in (0, 1, 2)} == {0}
    assert simhash.near_duplicates(odd_docs.filter("false")).count() == 0


def test_one_row_of_each_group_is_kept_even_if_ids_repeat(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(1)), (2, prose(2)), (3, prose(2)), (3, prose(3)), (None, prose(4)), (None, prose(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, prose(1)), (2, prose(2)), (3, prose(3)), (None, prose(4))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("tile_rows", [4096, 20])
def test_vector_links_match_all_pairs(spark, tile_rows):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    rows = np.concatenate([base, base + random.normal(scale=0.03, size=base.shape), base[:5], base[:1] + random.normal(scale=0.02, size=(50, 16))])
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    n = len(data)
    odd = [(n, None), (n + 1, [0.0] * 16), (n + 2, [float("nan")] + [1.0] * 15), (n + 3, [1.0, None]), (n + 4, []), (n + 5, [1.0, 2.0])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.near_vectors(table, tile_rows=tile_rows).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(n)])
    assert (got <= want).all() and got.sum() >= 0.95 * want.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd) and len(found) == n + len(odd)


def test_candidates_per_vector_stay_level_as_the_table_grows():
    compared = []
    for n in (4_000, 16_000, 64_000):
        rng = np.random.default_rng(n)
        rows = rng.normal(size=(n, 32))
        near = rows[:500] + rng.normal(size=(500, 32)) * 0.1  # cosines of about 0.995
        rows, near = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, near))
        count = vectors.pivot_count(n)
        pivots = vectors.choose_pivots(rows[-vectors.DRAWN * count :], count)
        keys, near_keys = (vectors.list_keys(x, pivots, vectors.LEADING) for x in (rows, near))
        assert (keys[:500, :, None] == near_keys[:, None, :]).any(axis=(1, 2)).mean() >= 0.9
        sizes = np.unique(keys, return_counts=True)[1]
        compared.append((sizes * (sizes - 1) / 2).sum() / n)
    assert max(compared) < 2 * min(compared)


def test_raked_weights_meet_their_targets(spark):
    cells = [(s, lang, t, float(10 + 7 * i)) for i, (s, lang, t) in enumerate((s, g, t) for s in "ab" for g in "xyz" for t in "pq")]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double")
    table = table.select(*[F.concat(F.lit("="), c).alias(c) for c in mixing.MARGINS], "tokens")
    targets = mixing.MixTargets({"source": {"a": 0.8, "b": 0.2}, "lang": {"x": 0.5}, "topic": {"p": 0.5, "q": 0.5}})
    raked = mixing.rake(table, targets, sweeps=12).toPandas()
    assert raked.groupby("source").weight.sum().tolist() == pytest.approx([0.8, 0.2], abs=1e-3)
    assert raked.groupby("lang").weight.sum().iloc[0] == pytest.approx(0.5, abs=1e-3)
    drawn = mixing.draw_probabilities(spark.createDataFrame(raked), 0.6).toPandas()
    assert drawn.probability.between(0, 1).all()
    assert (drawn.probability * drawn.tokens).sum() == pytest.approx(0.6 * drawn.tokens.sum(), rel=1e-6)


def test_drawn_shares_meet_their_targets_although_cells_run_out(spark):
    sizes = {("en", "a"): 3000, ("en", "b"): 900, ("de", "a"): 500, ("de", "b"): 60, ("fr", "a"): 40, ("fr", "b"): 300}
    keys = [key for key, n in sizes.items() for _ in range(n)]
    rows = [(i, "one two three four", lang, source) for i, (lang, source) in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {"lang": {"en": 0.6, "de": 0.25, "fr": 0.15}, "source": {"a": 0.6, "b": 0.4}}
    drawn = mixing.sample_mix(docs, mixing.MixTargets(shares, keep=0.7)).select("doc.*").toPandas()
    for margin, wanted in shares.items():
        found = drawn[margin].value_counts(normalize=True)
        assert all(found[value] == pytest.approx(share, abs=0.03) for value, share in wanted.items())
    assert len(drawn) > 0.3 * len(rows)


def test_sample_is_repeatable_and_keeps_all_columns(spark, odd_docs):
    rows = [(i, prose(i, words=50), "en" if i % 5 else None, f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    first, second = (sorted(r.doc_id for r in mixing.sample_mix(docs).select("doc.*").collect()) for _ in range(2))
    assert first == second and 0.5 * 400 < len(first) < 0.9 * 400
    assert mixing.sample_mix(odd_docs).select("doc.*").columns == odd_docs.columns
    assert mixing.sample_mix(odd_docs.filter("false")).count() == 0


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/x>Menu</a></ul></nav>
<div class="ad">Buy {n}</div><article><h1>Title&nbsp;{n}</h1><p><b>One  &amp; two<br><p>Three {n}
<div class="comments">I disagree {n}</div></article><footer>&copy; site</footer></body>"""


def page_texts(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r for r in site_text.extract_main_text(table).collect()}


def test_article_text_without_its_surroundings(spark):
    pages = [(n, f"http://a.example/{n}", PAGE.format(n=n)) for n in range(8)]
    pages += [(8, None, None), (9, "http://a.example/9", "<div>" * 3000 + "deep"), (10, "x", "")]
    found = page_texts(spark, pages)
    assert all(found[n].text == f"Title {n}\nOne & two\nThree {n}" for n in range(8))
    assert found[8].text == found[10].text == "" and found[9].text == "deep"
    assert found[0].n_chars == len(found[0].text) and found[0].n_templates > 0


def test_boxes_that_recur_on_a_host_are_deleted(spark):
    """Nothing in this markup names the box; only its recurrence tells."""
    body = "<body><div><span>Call us today</span></div><div><p>Story {n}</p></div></body>"
    pages = [(n, f"http://b.example/{n}", body.format(n=n)) for n in range(6)]
    pages += [(10 + n, f"http://c{n}.example/", body.format(n=n)) for n in range(6)]
    found = page_texts(spark, pages)
    assert found[1].text == "Story 1" and found[11].text == "Call us today\nStory 1"


def test_prose_that_pages_share_stays_without_an_article_element(spark):
    shared = "".join(f"<div><p>{prose(k)}</p></div>" for k in range(8))
    page = "<body><ul><li>Home of {n}</li></ul><h2>Summary</h2>" + shared + "<p>Copy {n}</p></body>"
    pages = [(n, f"http://d.example/{n}", page.format(n=n)) for n in range(7)]
    pages += [(10 + n, f"http://d.example/{10 + n}", f"<body><h2>Summary</h2><p>{prose(50 + n)}</p></body>") for n in range(7)]
    found = page_texts(spark, pages)
    assert found[3].text == "\n".join(["Home of 3", "Summary", *map(prose, range(8)), "Copy 3"])
    assert found[12].text == "Summary\n" + prose(52)


def test_a_template_stands_on_a_share_of_its_host(spark):
    box = "<div><span>Opening hours</span></div>"
    pages = [(n, f"http://e.example/{n}", f"<body>{box if n < 6 else ''}<p>{prose(n, words=30)}</p></body>") for n in range(700)]
    assert page_texts(spark, pages)[2].text == "Opening hours\n" + prose(2, words=30)


RECIPE = """<body><ul class="menu-list"><li><a href=/>Home</a></li></ul><p class="ad">Buy pans</p><h2>Dish {n}</h2>
<ul><li>1 tsp salt</li><li>{n} eggs</li></ul><table><tr><td>Serves</td><td>4</td></tr><tr><td>Minutes</td><td>{n}</td></tr></table></body>"""
ARTICLE = """<body><article><header><h1>Town {n}</h1><p>by A. Writer</p></header><div class="social-history"><p>Guilds {n}</p></div>
<div id="notice-board-history">Boards {n}</div><div class="cookie-banner">We use cookies</div><p>See</p><div><a href=w>Wikipedia</a></div>
<div><a href=a>More</a> <a href=b>towns</a> <a href=c>here</a></div></article></body>"""


def test_parts_of_an_article_stay_although_they_recur_or_sound_like_something_else(spark):
    pages = [(n, f"http://f.example/{n}", RECIPE.format(n=n)) for n in range(10)]
    pages += [(10 + n, f"http://g.example/{n}", ARTICLE.format(n=n)) for n in range(10)]
    found = page_texts(spark, pages)
    assert all(found[n].text == f"Dish {n}\n1 tsp salt\n{n} eggs\nServes 4\nMinutes {n}" for n in range(10))
    assert all(found[10 + n].text == f"Town {n}\nGuilds {n}\nBoards {n}\nSee\nWikipedia" for n in range(10))


def test_templates_equal_a_plain_count(spark):
    """A box is a template from five different pages of its host on, wherever it stands."""
    boxes = [f"<div><span>Box {k}</span></div>" for k in range(6)]
    shown = {n: [k for k in range(6) if (n * 7 + k * k) % (k + 2) == 0] for n in range(40)}
    pages = [(n, f"http://h{n % 2}.example/{n}", f"<body>{''.join(boxes[k] for k in shown[n])}<p>{prose(n)}</p></body>") for n in shown]
    found = page_texts(spark, pages + pages[:3])
    for n in shown:
        alike = {k: sum(k in shown[m] for m in shown if m % 2 == n % 2) for k in shown[n]}
        assert found[n].text == "\n".join([*(f"Box {k}" for k in shown[n] if alike[k] < 5), prose(n)])
        assert found[n].n_templates == sum(a >= 5 for a in alike.values())
