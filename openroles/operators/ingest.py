"""From captured pages to rows of a board table.

Detail pages that pass quarantine go through the DOM pass; labelled fields,
deadlines and descriptions are then cleaned with native expressions,
listing cards, bodies and company facts are attached by URL joins, and the
result is merged into the stored table with the board's merge policy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openroles import schemas
from openroles.config import BOARD_BY_SOURCE, JUMPIT_LABELS, SARAMIN_LABELS
from openroles.functions.text import (
    dotted_deadline,
    is_blank,
    listing_deadline,
    millis,
    period_deadline,
    requirement_bullets,
    sector_keywords,
    category_tags,
    ustrip,
)
from openroles.operators import cleaning as C
from openroles.operators import merge as MG
from openroles.operators.extract import absolute, company_facts, dom_pass
from openroles.operators.pages import SYNDICATION_MARK, listing_cards, reject_reason
from openroles.session import materialize


def labelled_value(text: Column | str, label: str) -> Column:
    """The line after the last line equal to ``label``; NULL when absent or on the final line."""
    lines = F.split(F.col(text) if isinstance(text, str) else text, "\n")
    n = F.size(lines)
    idx = F.array_max(F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                               lambda i: ustrip(F.get(lines, i)) == label))
    return F.when(n > 0, F.get(lines, idx + 1))


def pivot_labelled_lines(details: DataFrame, text: str, labels: dict[str, str]) -> DataFrame:
    """One column per label from labelled lines; the location loses a trailing map link word."""
    out = details
    for label, column in labels.items():
        v = ustrip(labelled_value(text, label))
        if column == "location":
            v = F.regexp_replace(v, r"(?U)\s*지도$", "")
        out = out.withColumn(column, v)
    return out


def choose_description(inner: Column | str, outer: Column | str) -> Column:
    """The inner block's text, or the outer block's when the inner is empty or one line; empty gives NULL."""
    i = F.col(inner) if isinstance(inner, str) else inner
    o = F.col(outer) if isinstance(outer, str) else outer
    short = is_blank(i) | ~F.coalesce(i, F.lit("")).contains("\n")
    chosen = F.when(short & o.isNotNull(), o).otherwise(i)
    return F.when(~is_blank(chosen), chosen)


def accepted_details(pages: DataFrame) -> DataFrame:
    """Detail pages that pass quarantine, with their DOM pass fields."""
    staged = pages.filter(F.col("kind") == "detail").withColumn("_no_html", F.col("html").isNull()).withColumn(
        "_synd", F.coalesce(F.col("html").contains(SYNDICATION_MARK), F.lit(False))
    )
    parsed = dom_pass(staged, "detail", keep_empty=True)
    return parsed.withColumn("reason", reject_reason()).filter(F.col("reason").isNull())


def extract_detail_fields(details: DataFrame) -> DataFrame:
    """Per-board detail fields: title, company, links, labelled fields, deadline and requirement blocks."""
    base = F.create_map(*[x for b in BOARD_BY_SOURCE.values() for x in (F.lit(b.source), F.lit(b.base_url))])

    def link(c: str) -> Column:
        h = F.col(c)
        return F.when(h.startswith("http"), h).when(h.isNotNull(), F.concat(base[F.col("source")], h))

    keep_blank = F.col("source") == "jumpit"
    attrs = F.when(keep_blank, C.attribute_map("labels", "label_values", drop_blank=False)).otherwise(
        C.attribute_map("labels", "label_values", drop_blank=True)
    )
    out = details.select(
        "crawl_id", "source", "url", "final_url", "captured_at", "title", "company", "cols_text", "period_text",
        "header_spans", "blocks", "tech_stack",
        link("company_href").alias("company_link"), link("iframe_src").alias("body_link"), attrs.alias("attrs"),
    )
    out = pivot_labelled_lines(out, "cols_text", SARAMIN_LABELS)
    block3 = F.filter("blocks", lambda b: b["pos"] == 3)
    block4 = F.filter("blocks", lambda b: b["pos"] == 4)
    wanted_deadline = F.coalesce(
        F.when(~is_blank(F.get(block3, 0)["last_span"]), F.get(block3, 0)["last_span"]),
        F.get(block4, 0)["last_span"],
    )
    req = F.filter("blocks", lambda b: b["heading"] == "자격요건")
    pref = F.filter("blocks", lambda b: b["heading"] == "우대사항")
    return out.withColumn(
        "period_deadline", F.when(F.col("source") == "saramin", period_deadline("period_text"))
    ).withColumn(
        "wanted_deadline", dotted_deadline(wanted_deadline)
    ).withColumn(
        "wanted_career", F.get("header_spans", 3)
    ).withColumn(
        "requirements", requirement_bullets(F.concat(F.lit("\n"), F.get(req, 0)["text"]))
    ).withColumn(
        "preferred", requirement_bullets(F.concat(F.lit("\n"), F.get(pref, 0)["text"]))
    )


def extract_board_postings(pages: DataFrame, source: str) -> DataFrame:
    """Detail pages of one board that pass quarantine, with their extracted fields.

    incruit: title, company, job and company label pairs, body iframe.
    saramin: title, company, labelled lines of the first two column blocks,
    the period deadline, company link and body iframe. jumpit: title,
    company and link, tech stack and label pairs. wanted: header spans
    (company, address, industry, career), title, requirement and preferred
    bullets and the deadline span.
    """
    return extract_detail_fields(accepted_details(pages.filter(F.col("source") == source)))


def _latest(df: DataFrame, key: str) -> DataFrame:
    return MG.pick_per_key(df, key, "captured_at", latest=True)


def join_link(rows: DataFrame, side: DataFrame, link: str) -> DataFrame:
    """Left join on a link column. Rows without a link get keys of their own, so they do not meet in one task."""
    own = F.coalesce(F.col(link), F.concat(F.lit("no link: "), F.col("url")))
    side = side.withColumnRenamed(link, "_link")
    return rows.withColumn("_key", own).join(side, F.col("_key") == F.col("_link"), "left").drop("_key", "_link")


def attach_descriptions(details: DataFrame, bodies: DataFrame) -> DataFrame:
    """Detail rows with ``description_text``, the text of the latest capture of their body page."""
    texts = bodies.select(F.col("url").alias("body_link"), "captured_at",
                          choose_description("inner_text", "outer_text").alias("description_text"))
    return join_link(details, _latest(texts, "body_link").drop("captured_at"), "body_link")


def assemble_postings(
    details: DataFrame, cards: DataFrame, bodies: DataFrame, companies: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Attach the latest listing card, body text and company facts to each detail row by URL.

    Every detail row stays (left joins), except jumpit rows without a
    company page. Each side is first reduced to its latest capture per URL
    with a grouped pick, so the joins see one row per key. ``profiles`` has
    facts by ``company_url`` that take the place of those on the company's page.
    """
    c = _latest(cards.select(F.col("link").alias("url"), "captured_at", "category_code", "tags_text",
                             "deadline_text", "sector_text"), "url").drop("captured_at")
    facts = company_facts(companies).select(
        F.col("url").alias("company_link"), "captured_at", "history", "address", "revenue", "operating_profit",
        F.col("salary").alias("company_salary"), "employee_count", F.lit(True).alias("_has_company"),
        F.lit(None).cast("string").alias("company_industry"), F.lit(False).alias("has_slots"),
    )
    f = _latest(facts, "company_link").drop("captured_at")
    if profiles is not None:
        kept = profiles.select(
            F.col("company_url").alias("company_link"), "history", "address", "revenue",
            F.lit(None).cast("string").alias("operating_profit"), F.col("salary").alias("company_salary"),
            "employee_count", F.lit(True).alias("_has_company"), F.col("industry").alias("company_industry"),
            F.lit(True).alias("has_slots"),
        )
        f = f.join(kept, "company_link", "left_anti").unionByName(kept)
    out = join_link(attach_descriptions(details.join(c, "url", "left"), bodies), f, "company_link")
    has_company = F.coalesce(F.col("_has_company"), F.lit(False))
    return out.filter((F.col("source") != "jumpit") | has_company).drop("_has_company")


def to_board_rows(
    assembled: DataFrame, source: str, categories: DataFrame, as_of: _dt.date, roll_year: bool = False
) -> DataFrame:
    """Assembled rows in the stored columns of ``source`` (without ``seq``).

    ``roll_year`` moves incruit ``~M.D`` listing deadlines before ``as_of``
    into the next year.
    """
    crawl = millis("captured_at")
    url = F.coalesce(F.col("final_url"), F.col("url"))
    a = assembled.filter(F.col("source") == source)
    if source == "saramin":
        a = C.label_job_category(a, "category_code", categories, "job_cat")
        return a.select(
            "job_cat", F.col("title").alias("job_title"), F.col("company").alias("company_name"),
            "experience", "education", "job_type", "salary", "location", "description_text",
            sector_keywords("sector_text").alias("keywords"), F.lit(None).cast("string").alias("description_img"),
            url.alias("recruit_url"), F.col("company_link").alias("company_url"),
            F.col("period_deadline").alias("deadline"), crawl.alias("crawling_time"),
        )
    if source == "incruit":
        wide = C.widen_attributes(a, "attrs", C.INCRUIT_COLUMNS, C.INCRUIT_DROPPED)
        return C.normalize_missing(wide.select(
            F.col("title").alias("job_title"), "company", "description_text", url.alias("recruit_url"),
            category_tags("tags_text").alias("keywords"), "job_type", "experience", "location", "education",
            "salary", "company_size", "industry", "address", "company_url", "benefits",
            F.coalesce(
                listing_deadline("deadline_text", as_of, roll_year), F.col("attrs")["마감일"]
            ).alias("deadline"),
            crawl.alias("created_at"), "extra",
        ), ["job_type", "experience", "location", "education", "salary", "company_size", "industry",
            "address", "company_url", "benefits"], fill="-")
    if source == "jumpit":
        cols = [F.col("attrs")[label].alias(column) for label, column in JUMPIT_LABELS.items()]
        return a.select(
            crawl.alias("date"), F.col("company").alias("company_name"), F.col("title").alias("job_title"), *cols,
            "tech_stack", F.lit(None).cast("string").alias("salary"), "revenue", "operating_profit",
            "employee_count", "history", "address", F.col("company_link").alias("company_url"),
            url.alias("recruit_url"),
        )
    spans = F.col("header_spans")

    def fact(slot: str, span: int) -> Column:
        """From the slots of the company's page; the posting's header only serves where there are none."""
        return F.when(F.coalesce("has_slots", F.lit(False)), F.col(slot)).otherwise(F.get(spans, span))

    return a.select(
        crawl.alias("date"), F.get(spans, 0).alias("company_name"), fact("address", 1).alias("address"),
        fact("company_industry", 2).alias("industry"), "history", F.col("wanted_career").alias("career"),
        F.col("title").alias("job_title"), F.col("requirements").alias("keywords"),
        F.col("preferred").alias("preferred_qualifications"), F.col("wanted_deadline").alias("deadline"),
        "revenue", "employee_count", F.col("company_salary").alias("salary"), url.alias("recruit_url"),
    )


def assign_seq(rows: DataFrame, start: int, order: list[str]) -> DataFrame:
    """Arrival numbers ``start + 1, start + 2, ...`` in ``order``.

    Rows are range-partitioned on ``order`` and written once, which fixes
    each row's partition. A table of one row per partition gives each
    partition the count of rows before it (it is broadcast; its size is
    the number of partitions, not of rows), and rows are then numbered
    inside their own partition. No task ever holds more than one range.
    """
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, spark, "seq-ranges")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        "seq", (F.lit(start) + F.col("_off") + local).cast("bigint")
    )
    return numbered.drop("_pid", "_off")


MERGE_POLICY = {"saramin": "insert_if_absent", "incruit": "upsert_columns", "new_wanted": "upsert_latest",
                "jumpit": "upsert_latest"}


def ingest_board(
    spark: SparkSession,
    pages: DataFrame,
    target: DataFrame,
    source: str,
    as_of: _dt.date,
    categories: DataFrame,
    roll_year: bool = False,
    newer_only: bool = False,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Captured pages of ``source`` merged into its stored table with the board's policy.

    With ``newer_only`` a capture replaces a stored row only when it was
    crawled later, so a late or replayed capture never overwrites a newer
    row. ``profiles`` has company facts by ``company_url`` that take the
    place of those on the company's page.
    """
    mine = pages.filter(F.col("source") == source)
    details = extract_board_postings(mine, source)
    cards = listing_cards(dom_pass(mine, "listing"))
    bodies = dom_pass(mine, "body")
    companies = dom_pass(mine, "company")
    rows = to_board_rows(assemble_postings(details, cards, bodies, companies, profiles), source, categories, as_of, roll_year)
    table = schemas.TABLES[source]
    typed = rows.select(*[F.col(c).cast(table[c].dataType) for c in table.fieldNames() if c != "seq"])
    typed = materialize(typed, spark, "extracted-rows")  # the merge reads them more than once
    start = target.agg(F.max("seq")).first()[0] or 0
    return merge_batch(target, typed, source, int(start), newer_only).select(*table.fieldNames())


def merge_batch(
    target: DataFrame, rows: DataFrame, source: str, start: int, newer_only: bool = False
) -> DataFrame:
    """Unnumbered batch ``rows`` merged into ``target`` with the board's policy.

    Rows are ordered by crawl time, then URL. Only the rows that are written
    get arrival numbers, from ``start + 1`` in that order, so replayed
    captures and rows the policy discards use up no numbers, and the same
    captures give the same numbers however they are split into batches.
    With ``newer_only`` the replacing policies skip batch rows crawled no
    later than the stored row of their URL.
    """
    cols = schemas.TABLES[source].fieldNames()
    order = [BOARD_BY_SOURCE[source].time_col, "recruit_url"]
    batch = rows.withColumn("_arrival", F.struct(*order))

    def numbered(df: DataFrame) -> DataFrame:
        return assign_seq(df.drop("_arrival"), start, order).select(*cols)

    policy = MERGE_POLICY[source]
    if policy == "insert_if_absent":
        fresh = MG.drop_known_titles(batch, target, order="_arrival")
        first = MG.pick_per_key(fresh, "recruit_url", "_arrival", latest=False)
        new = first.join(target.select("recruit_url").distinct(), "recruit_url", "left_anti")
        return target.unionByName(numbered(new))
    latest = MG.pick_per_key(batch, "recruit_url", "_arrival", latest=True)
    if newer_only:
        time_col = order[0]
        stored_at = target.groupBy(F.col("recruit_url").alias("_k")).agg(F.max(time_col).alias("_stored_at"))
        latest = latest.join(stored_at, F.col("recruit_url") == F.col("_k"), "left").filter(
            F.col("_stored_at").isNull() | (F.col(time_col) > F.col("_stored_at"))
        ).drop("_k", "_stored_at")
    winners = numbered(latest)
    if policy == "upsert_columns":
        stored = MG.pick_per_key(target, "recruit_url", "seq")
        merged = MG.upsert_columns(stored, winners.drop("created_at"), "recruit_url", "seq")
        born = batch.select("recruit_url", F.col("created_at").alias("_born"))
        born = MG.pick_per_key(born, "recruit_url", "_born", latest=False)
        return merged.join(born, "recruit_url", "left").withColumn(
            "created_at", F.coalesce(F.col("created_at"), F.col("_born"))
        ).select(*cols)
    return MG.upsert_latest(target, winners, "recruit_url", "seq")


def crawl_funnel(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per crawl and board: listing cards found, detail pages captured, those passing quarantine, and stored.

    ``stored`` holds (source, url) of the stored board rows; an accepted
    page counts as stored when its URL after redirects (or as captured) is
    among them. Each count is a grouped aggregate; they meet in joins on
    (crawl, board), which hold one row per crawl and board.
    """
    keys = ["crawl_id", "source"]
    cards = listing_cards(dom_pass(pages, "listing")).groupBy(*keys).agg(F.count(F.lit(1)).alias("listing_cards"))
    captured = pages.filter(F.col("kind") == "detail").groupBy(*keys).agg(F.count(F.lit(1)).alias("detail_pages"))
    accepted = accepted_details(pages).select(*keys, F.coalesce(F.col("final_url"), F.col("url")).alias("_u"))
    known = stored.select(F.col("source").alias("_ks"), F.col("url").alias("_ku")).distinct()
    flagged = accepted.join(known, (F.col("source") == F.col("_ks")) & (F.col("_u") == F.col("_ku")), "left")
    passed = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accepted"), F.count_if(F.col("_ku").isNotNull()).alias("stored")
    )
    out = cards.join(captured, keys, "full_outer").join(passed, keys, "full_outer")
    counts = ["listing_cards", "detail_pages", "accepted", "stored"]
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
