"""Jobs over captured pages: links, cards, company facts, quarantine and counts.

Everything after the DOM pass is native Spark: ``posexplode`` of the
emitted arrays, regular expressions, windows and grouped counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openroles.config import BOARD_BY_SOURCE, COMPANY_SLOTS
from openroles.functions.text import is_blank, posting_age
from openroles.operators.extract import absolute

# Which hrefs of a listing page are posting links, per board: a required
# substring (None keeps every href) and whether relative links get the host.
LINK_RULES: dict[str, tuple[str | None, bool]] = {
    "incruit": ("jobdb_info/jobpost.asp", False),
    "jumpit": (None, True),
}


def listing_links(listings: DataFrame, rules: Mapping[str, tuple[str | None, bool]] = LINK_RULES) -> DataFrame:
    """One row per posting link of the listing pages of the boards in ``rules``, with its 0-based position."""
    out = None
    for source, (needle, always_prefix) in rules.items():
        base = BOARD_BY_SOURCE[source].base_url
        hrefs = F.col("links")
        if needle is not None:
            hrefs = F.filter(hrefs, lambda h: h.contains(needle))
        pages = listings.filter(F.col("source") == source).select(
            "crawl_id", "source", "category_code", "page_no", F.col("url").alias("page_url"), "captured_at",
            F.posexplode(hrefs).alias("pos", "href"),
        )
        link = F.concat(F.lit(base), F.col("href")) if always_prefix else absolute("href", base)
        part = pages.withColumn("link", link).drop("href")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("pos", F.col("pos").cast("int"))


def listing_cards(listings: DataFrame) -> DataFrame:
    """One row per listing card with its link and the fields beside it (tags, deadline and age text, sector)."""
    cards = listings.select(
        "crawl_id", "source", "category_code", "page_no", F.col("url").alias("page_url"), "captured_at",
        F.posexplode("cards").alias("pos", "card"),
    )
    base = F.create_map(*[x for b in BOARD_BY_SOURCE.values() for x in (F.lit(b.source), F.lit(b.base_url))])
    href = F.col("card.href")
    link = F.when(href.startswith("http"), href).otherwise(F.concat(base[F.col("source")], href))
    return cards.select(
        "crawl_id", "source", "category_code", "page_no", "page_url", "captured_at",
        F.col("pos").cast("int").alias("pos"), link.alias("link"),
        F.col("card.tags").alias("tags_text"), F.col("card.deadline_text").alias("deadline_text"),
        F.col("card.age_text").alias("age_text"), F.col("card.sector").alias("sector_text"),
    )


def cap_listing(links: DataFrame, n: int = 400) -> DataFrame:
    """The first ``n`` links of each crawl and category, by page, position, page URL and capture time.

    The limit is planned as a window group limit, so each task ships at most
    ``n`` rows per (crawl, category) to the final ranking.
    """
    w = Window.partitionBy("crawl_id", "category_code").orderBy(F.col("page_no").asc_nulls_last(), "pos", "page_url", "captured_at")
    return links.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n) \
        .withColumn("position", F.col("position").cast("int"))


def _listing_order() -> F.Column:
    """Listing order as a comparable struct: page (unnumbered last), position, page URL, capture time."""
    return F.struct(F.col("page_no").isNull(), F.col("page_no"), F.col("pos"), F.col("page_url"), F.col("captured_at"))


def take_while_fresh(cards: DataFrame, max_age: int = 10) -> DataFrame:
    """Per crawl and category, in listing order, the cards before the first one older than ``max_age`` days.

    The cut is the listing position of the first stale card, found with a
    grouped minimum that is combined map-side, so a crawl holding a large
    share of all cards is never gathered in one task. Fresh cards after a
    stale one are dropped too.
    """
    aged = cards.withColumn("age", posting_age("age_text")).withColumn("_at", _listing_order())
    cuts = aged.filter(F.col("age") > max_age).groupBy(
        F.col("crawl_id").alias("_c_crawl"), F.col("category_code").alias("_c_cat")
    ).agg(F.min("_at").alias("_cut"))
    same = F.col("crawl_id").eqNullSafe(F.col("_c_crawl")) & F.col("category_code").eqNullSafe(F.col("_c_cat"))
    joined = aged.join(cuts, same, "left")
    kept = joined.filter(F.col("_cut").isNull() | (F.col("_at") < F.col("_cut")))
    return kept.drop("_at", "_c_crawl", "_c_cat", "_cut")


def ingest_counts(links: DataFrame) -> DataFrame:
    """Links per crawl, board and listing page, with a running total over pages of the crawl and board."""
    per_page = links.groupBy("crawl_id", "source", "page_no").agg(F.count(F.lit(1)).alias("links"))
    # Pages without a number come last.
    w = Window.partitionBy("crawl_id", "source").orderBy(F.col("page_no").asc_nulls_last()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_page.withColumn("running", F.sum("links").over(w))


def stored_counts(cards: DataFrame, stored: DataFrame) -> DataFrame:
    """Per crawl, board and listing page: cards found and those whose link the board table stores.

    ``stored`` holds (source, url) of the stored board rows; it is reduced
    to distinct keys first, so the join adds no rows. Running totals over
    the crawl's pages of a board (unnumbered pages last) follow.
    """
    keys = stored.select(F.col("source").alias("_k_source"), F.col("url").alias("_k_url")).distinct()
    hit = (F.col("source") == F.col("_k_source")) & (F.col("link") == F.col("_k_url"))
    flagged = cards.join(keys, hit, "left").withColumn("_stored", F.col("_k_url").isNotNull())
    per_page = flagged.groupBy("crawl_id", "source", "page_no").agg(
        F.count(F.lit(1)).alias("links"), F.count_if("_stored").alias("stored")
    )
    w = Window.partitionBy("crawl_id", "source").orderBy(F.col("page_no").asc_nulls_last()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_page.withColumn("running_links", F.sum("links").over(w)).withColumn(
        "running_stored", F.sum("stored").over(w)
    )


# Reject reasons of captured detail pages, in the order they are tested.
REJECT_REASONS = ("capture_failed", "no_url", "not_found", "inspection", "syndicated", "missing_title")
SYNDICATION_MARK = "제공된 공고입니다."


def reject_reason(has_h1: str = "has_h1", no_html: str = "_no_html", syndicated: str = "_synd") -> F.Column:
    """First reason that applies to a captured detail page, or NULL when it is accepted.

    ``no_html`` and ``syndicated`` are flags computed from the html before
    the DOM pass; ``has_h1`` comes from it.
    """
    final = F.col("final_url")
    return (
        F.when(F.col(no_html), F.lit("capture_failed"))
        .when(is_blank(final), F.lit("no_url"))
        .when(final.contains("/error/404"), F.lit("not_found"))
        .when(final.contains("/inspection"), F.lit("inspection"))
        .when(F.col(syndicated), F.lit("syndicated"))
        .when(~F.coalesce(F.col(has_h1), F.lit(False)), F.lit("missing_title"))
        .otherwise(F.lit(None).cast("string"))
    )


def company_slots(slots: Mapping[str, Sequence[tuple[int, int]]] = COMPANY_SLOTS) -> list[tuple[str, int, int, int]]:
    """(field, section, item, priority) rows of the ordered company page slots."""
    return [(f, s, i, p) for f, order in slots.items() for p, (s, i) in enumerate(order)]


def resolve_company_profile(cells: DataFrame, slots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per company and field, the smallest value of the first slot holding a non-blank value; '-' becomes NULL.

    ``slots`` (field, section, item, priority) is configuration and is
    broadcast; the per-company pick is a grouped ``min_by``.
    """
    filled = cells.filter(~is_blank("value"))
    joined = filled.join(F.broadcast(slots), ["section", "item"], "inner")
    best = joined.groupBy("company_url", "field").agg(
        F.min_by("value", F.struct("priority", "value")).alias("value")
    )
    wide = best.groupBy("company_url").pivot("field", list(fields)).agg(F.first("value"))
    companies = cells.select("company_url").distinct()
    out = companies.join(wide, "company_url", "left")
    return out.select("company_url", *[F.when(F.col(f) != "-", F.col(f)).alias(f) for f in fields])
