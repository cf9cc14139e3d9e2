"""Jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the stored tables
(``<root>/<table>.parquet``), reads what it needs with declared schemas and
returns a DataFrame. Jobs that write take their output folders from the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openroles.config import DEFAULT_AS_OF, DigestSettings
from openroles.functions import text as T
from openroles.functions.text import company_key, shift_months
from openroles.operators import audience as A
from openroles.operators import backtest as B
from openroles.operators import captures as CP
from openroles.operators import cleaning as C
from openroles.operators import company_links as CL
from openroles.operators import digest as D
from openroles.operators import extract as X
from openroles.operators import history as H
from openroles.operators import ingest as IG
from openroles.operators import messages as M
from openroles.operators import pages as PG
from openroles.operators import postings as P
from openroles.operators import reports as R
from openroles.operators import probes as PB
from openroles.operators import selection as S
from openroles.operators.same_jobs import group_same_jobs as group_jobs
from openroles.operators.searches import alert_searches
from openroles import schemas
from openroles.session import materialize, new_work_dir, scratch_scope, shared_dir
from openroles.sinks import snapshot_tables
from openroles.sources import send_log as L
from openroles.sources.tables import load, load_boards, table_path
from openroles.sources.versions import write_version
from openroles.streaming import listings as LS
from openroles.streaming.captures import stream_jumpit_captures

AS_OF: _dt.date = DEFAULT_AS_OF


def _union(spark: SparkSession, root: str) -> DataFrame:
    return P.union_boards(load_boards(spark, root))


def _profiles(spark: SparkSession, root: str) -> list[P.Profile]:
    return P.collect_profiles(load(spark, root, "profiles"))


def union_boards(spark: SparkSession, root: str) -> DataFrame:
    """All stored postings of the four boards in canonical columns."""
    return _union(spark, root)


def filter_open(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Stored postings that are still open on ``as_of``."""
    return P.filter_open(_union(spark, root), as_of)


def filter_entry_level(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings open to entry-level applicants."""
    return P.filter_entry_level(_union(spark, root))


def drop_consecutive_company(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings that differ in company from the previous posting of their board."""
    # The ordering writes its rows, so only what the result needs goes in.
    return P.drop_consecutive_company(_union(spark, root).select("source", "seq", "company", "crawled_at"))


def match_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings paired with every profile whose include terms occur in the title."""
    out = P.match_keywords(_union(spark, root), _profiles(spark, root))
    return out.select("profile", "source", "seq", "title")


def exclude_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Profile matches left after the profile's stop terms."""
    profiles = _profiles(spark, root)
    out = P.exclude_stopwords(P.match_keywords(_union(spark, root), profiles), profiles)
    return out.select("profile", "source", "seq", "title", "company")


def exclude_title_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings without 'pm' next to a digit in the title."""
    return P.exclude_title_patterns(_union(spark, root)).select("source", "seq", "title")


def candidate_postings(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Open entry-level postings matched to each keyword profile."""
    out = P.candidate_postings(load_boards(spark, root), _profiles(spark, root), as_of)
    return out.select("profile", "source", "seq", "company", "title", "url", "deadline", "crawled_at")


def _candidates(spark: SparkSession, root: str, as_of: _dt.date) -> DataFrame:
    return P.candidate_postings(load_boards(spark, root), _profiles(spark, root), as_of)


def _keyed_candidates(spark: SparkSession, root: str, as_of: _dt.date) -> DataFrame:
    return S.add_company_key(_candidates(spark, root, as_of))


def derive_company_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct saramin company name with its de-duplication key."""
    names = load(spark, root, "saramin").select("company_name").distinct()
    return names.withColumn("company_key", company_key("company_name"))


def rank_by_recency(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Newest-first position of each candidate within its profile and board."""
    ranked = S.rank_by_recency(_candidates(spark, root, as_of).select("profile", "source", "seq", "crawled_at"))
    return ranked.select("profile", "source", "seq", F.col("rn").cast("int").alias("rn"))


def top_recent_per_source(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, k: int = 50) -> DataFrame:
    """The ``k`` newest candidates per profile and board."""
    out = S.top_recent_per_source(_candidates(spark, root, as_of), k)
    return out.select("profile", "source", "seq", F.col("rn").cast("int").alias("rn"))


def dedup_postings(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One candidate per profile, company key and title."""
    out = S.dedup_postings(_keyed_candidates(spark, root, as_of))
    return out.select("profile", "company_key", "title", "source", "seq")


def drop_closed(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Candidates left after removing keys that probed postings show closed."""
    out = S.drop_closed(_keyed_candidates(spark, root, as_of), load(spark, root, "posting_status"))
    return out.select("profile", "source", "seq", "company_key", "title")


def read_send_log(spark: SparkSession, root: str) -> DataFrame:
    """The exported send log flattened to one row per logged posting."""
    return L.read_send_log(load(spark, root, "send_runs"))


def drop_already_sent(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Candidates whose profile, company and title the send log does not hold."""
    history = L.read_send_log(load(spark, root, "send_runs"))
    out = S.drop_already_sent(_candidates(spark, root, as_of), history)
    return out.select("profile", "source", "seq", "company", "title")


def select_by_quota(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per-board quota over the de-duplicated candidates."""
    out = S.select_by_quota(S.dedup_postings(_keyed_candidates(spark, root, as_of)))
    return out.select("profile", "source", "seq", "r")


def select_with_backfill(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per-board quota with saramin backfill over the de-duplicated candidates."""
    out = S.select_with_backfill(S.dedup_postings(_keyed_candidates(spark, root, as_of)))
    return out.select("profile", "source", "seq", "r")


def send_log_path(spark: SparkSession, root: str) -> str:
    """The digest send log kept for the tables below ``root``, in the shared folder."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "send-log", tag)


def default_run_ts(as_of: _dt.date) -> str:
    """Run timestamp of the digest run for ``as_of``; a retry reuses it."""
    return _dt.datetime.combine(as_of, _dt.time()).isoformat(timespec="microseconds")


def _digest_inputs(spark: SparkSession, root: str, as_of: _dt.date, log_path: str | None, run_ts: str):
    path = log_path or send_log_path(spark, root)
    runs = load(spark, root, "send_runs")
    # The exported runs are read on every run, since later ones may have been added to them.
    logged = L.open_send_log(spark, path, seed=runs).unionByName(L.flatten_runs(runs))
    names = tuple(p.profile for p in _profiles(spark, root))
    history = L.read_send_log(logged.filter(F.col("run_ts") != run_ts), names)
    candidates = materialize(_candidates(spark, root, as_of), spark, "candidates")
    return path, candidates, load(spark, root, "posting_status"), history


def digest_run(
    spark: SparkSession,
    root: str,
    as_of: _dt.date = AS_OF,
    settings: DigestSettings = DigestSettings(),
    log_path: str | None = None,
    run_ts: str | None = None,
    record: bool = True,
) -> D.DigestStages:
    """Run the digest selection for ``as_of`` and record it in the send log.

    The candidates are written once to the shared folder, since both
    de-duplication and probing read them. The run's own earlier entry is
    left out of the history, so a retry selects the same postings; the log
    entry is then replaced, not added.
    """
    run_ts = run_ts or default_run_ts(as_of)
    path, candidates, status, history = _digest_inputs(spark, root, as_of, log_path, run_ts)
    stages = D.digest_stages(candidates, status, history, settings)
    if record:
        selection = materialize(stages.selection, spark, "selection")
        names = [p.profile for p in _profiles(spark, root)]
        L.append_send_log(spark, selection, run_ts, path, profiles=names)
        stages.selection = selection
    return stages


def append_send_log(
    spark: SparkSession, root: str, as_of: _dt.date = AS_OF, log_path: str | None = None
) -> DataFrame:
    """Record this week's digest selection as a run of a send log started from ``send_runs``; the nested log.

    The log is partitioned by run, so a retry with the same run timestamp
    replaces its own run and keeps every earlier one. ``log_path`` is a
    fresh folder in the shared folder by default.
    """
    path = log_path or new_work_dir(spark, "send-log")
    digest_run(spark, root, as_of, log_path=path)
    return L.export_send_log(spark, path)


def weekly_digest(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Up to 20 open, unsent, de-duplicated postings per profile, recorded as a send-log run."""
    return digest_run(spark, root, as_of).selection


def source_funnel(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per profile and board: candidates, closed removals, the rest, and those left after history."""
    return D.source_funnel(digest_run(spark, root, as_of, record=False))


def digest_counts(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Postings per profile digest, zero included, with a shortfall flag."""
    selection = digest_run(spark, root, as_of).selection
    return D.digest_counts(selection, load(spark, root, "profiles"), DigestSettings().total)


def distinct_send_history(spark: SparkSession, root: str) -> DataFrame:
    """Distinct logged postings per profile and board across all runs."""
    return R.distinct_send_history(L.read_send_log(load(spark, root, "send_runs")))


def resent_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings sent in more than one run for a profile."""
    return R.resent_postings(L.read_send_log(load(spark, root, "send_runs")))


def classify_source(spark: SparkSession, root: str) -> DataFrame:
    """Board of each probed URL."""
    return R.classify_source(load(spark, root, "posting_status"))


def closed_share_by_board(spark: SparkSession, root: str) -> DataFrame:
    """Share of probed URLs that are closed or failed, per board."""
    return R.closed_share_by_board(load(spark, root, "posting_status"))


def company_posting_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posting URLs per company key and board."""
    return R.company_posting_counts(_union(spark, root))


def repost_history(spark: SparkSession, root: str) -> DataFrame:
    """Crawls and deadline or title changes per posting URL."""
    return R.repost_history(_union(spark, root))


def deadline_calendar(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Open entry-level postings per board by deadline date."""
    return R.deadline_calendar(_union(spark, root), as_of)


def approx_daily_companies(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct companies per board and crawl day."""
    return R.approx_daily_companies(_union(spark, root))


def term_hits(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per profile and include term, open entry-level postings (latest crawl per URL) it matches, and those only it matches."""
    eligible = P.filter_entry_level(P.filter_open(_union(spark, root), as_of))
    return R.term_hits(R.latest_per_url(eligible), _profiles(spark, root))


def missing_field_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per board and column, the share of stored postings missing the value (NULL, blank, placeholder or empty)."""
    out = None
    for name in BOARD_TABLES:
        part = R.missing_field_rates(load(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def _members(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "members")


def _courses(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "courses")


def _flags(df: DataFrame) -> DataFrame:
    return df.select("member_id", "send_email")


def activate_members(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Member flags after activation by course start."""
    return _flags(A.activate_members(_members(spark, root), _courses(spark, root), as_of))


def expire_members(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Member flags after activation, then expiry by course end."""
    courses = _courses(spark, root)
    return _flags(A.expire_members(A.activate_members(_members(spark, root), courses, as_of), courses, as_of))


def suppress_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Member flags after silencing persons with an inactive subscribed row."""
    return _flags(A.suppress_by_status(_members(spark, root)))


def enable_managers(spark: SparkSession, root: str) -> DataFrame:
    """Member flags with every manager subscribed."""
    return _flags(A.enable_managers(_members(spark, root)))


def parse_optout_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Valid (name, email) pairs of the opt-out export."""
    return A.parse_optouts(load(spark, root, "optout_sheet"))


def apply_optouts(spark: SparkSession, root: str) -> DataFrame:
    """Member flags after applying the opt-out export."""
    return _flags(A.apply_optouts(_members(spark, root), parse_optout_sheet(spark, root)))


def filter_subscribed(spark: SparkSession, root: str) -> DataFrame:
    """Members who receive mail."""
    return A.filter_subscribed(_members(spark, root)).select("member_id", "name", "email", "send_email")


def resolve_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each course with the digest profile of its subject."""
    return A.resolve_profile(_courses(spark, root)).select("no", "subject", "profile")


def member_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The subject of each member's own course."""
    return A.member_subjects(_members(spark, root), _courses(spark, root)).select("member_id", "subject")


def manager_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subjects of the courses each manager lists."""
    return A.manager_subjects(_members(spark, root), _courses(spark, root)).select("member_id", "subject")


def shift_by_months(spark: SparkSession, root: str, months: float = 4.5) -> DataFrame:
    """Course start dates shifted by ``months``."""
    return _courses(spark, root).select("no", "start_date", shift_months("start_date", months).alias("shifted"))


def refresh_recipients(
    spark: SparkSession, root: str, as_of: _dt.date = AS_OF, members_out: str | None = None
) -> DataFrame:
    """Refresh subscription flags, write the updated member table, and list recipients with subjects.

    The updated table goes to ``members_out`` (a fresh folder in the shared
    folder by default); recipients are read from what was written.
    """
    courses = _courses(spark, root)
    updated = A.refresh_flags(_members(spark, root), courses, parse_optout_sheet(spark, root), as_of)
    path = members_out or new_work_dir(spark, "members")
    updated.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    return A.recipients(written, courses)


def recipient_counts_by_profile(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Recipient rows and distinct addresses per subject after the refresh."""
    return A.recipient_counts(refresh_recipients(spark, root, as_of))


def render_digests(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One HTML body per profile from this week's digest selection."""
    selection = digest_run(spark, root, as_of).selection
    return M.render_digests(selection, load(spark, root, "profiles"))


def personalize_digests(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One filled message per recipient and subject."""
    digests = render_digests(spark, root, as_of)
    people = refresh_recipients(spark, root, as_of)
    return M.personalize_digests(people, digests, as_of, map_subjects=DigestSettings().map_subjects)


def outbox_path(spark: SparkSession, root: str) -> str:
    """The outbox kept for the tables below ``root``, in the shared folder."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "outbox", tag)


def send_weekly_digests(
    spark: SparkSession,
    root: str,
    as_of: _dt.date = AS_OF,
    settings: DigestSettings = DigestSettings(),
    log_path: str | None = None,
    outbox: str | None = None,
    run_ts: str | None = None,
) -> DataFrame:
    """The whole weekly run: refresh recipients, select and record postings, render, and fill the outbox.

    The selection and the outbox rows are written under one run id, so a
    retried run replaces both instead of adding to them. Returns the outbox
    rows of this run as written.
    """
    run_ts = run_ts or default_run_ts(as_of)
    run_id = run_ts_digits(run_ts)
    path = outbox or outbox_path(spark, root)
    # Intermediate tables of the run are removed once the outbox is written.
    with scratch_scope(spark):
        people = refresh_recipients(spark, root, as_of)
        stages = digest_run(spark, root, as_of, settings, log_path=log_path, run_ts=run_ts)
        digests = M.render_digests(stages.selection, load(spark, root, "profiles"), total=settings.total)
        messages = M.personalize_digests(people, digests, as_of, map_subjects=settings.map_subjects)
        rows = M.outbox_rows(messages, run_id, settings.sender, settings.subject_prefix, settings.untracked_substrings)
        M.write_outbox(rows, path, run_id)
    return spark.read.parquet(path).filter(F.col("run_id") == run_id)


def write_outbox(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Outbox rows of this week's run, written partitioned by run."""
    return send_weekly_digests(spark, root, as_of)


def run_ts_digits(run_ts: str) -> str:
    """Run id of a run timestamp: its digits."""
    return "".join(ch for ch in run_ts if ch.isdigit())


def _distinct(spark: SparkSession, root: str, table: str, column: str) -> DataFrame:
    return load(spark, root, table).select(column).distinct()


def normalize_listing_deadlines(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Each distinct incruit deadline text with its normalised form."""
    d = _distinct(spark, root, "incruit", "deadline").select(F.col("deadline").alias("d"))
    return d.withColumn("normalized", T.listing_deadline("d", as_of))


def normalize_dotted_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct jumpit deadline text cut at the first space, dots as hyphens."""
    d = _distinct(spark, root, "jumpit", "deadline").select(F.col("deadline").alias("d"))
    return d.withColumn("normalized", T.dotted_deadline("d"))


def clean_category_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct incruit tag text as a tidy comma-and-space list."""
    return _distinct(spark, root, "incruit", "keywords").withColumn("tags", T.category_tags("keywords"))


def clean_sector_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct saramin sector text as pipe-joined keywords."""
    return _distinct(spark, root, "saramin", "keywords").withColumn("cleaned", T.sector_keywords("keywords"))


def build_attribute_maps(spark: SparkSession, root: str) -> DataFrame:
    """Attribute maps of incruit rows from their stored label and value pairs."""
    rows = load(spark, root, "incruit").filter(F.col("extra").isNotNull()).dropDuplicates(["seq"])
    attrs = C.attribute_map(F.map_keys("extra"), F.map_values("extra"), drop_blank=True)
    return rows.select("seq", attrs.alias("attributes"))


NEW_WANTED_TEXT = ("address", "industry", "history", "deadline", "revenue", "employee_count", "salary")


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """new_wanted rows with text placeholders for missing values turned into NULL."""
    rows = load(spark, root, "new_wanted").select("seq", *NEW_WANTED_TEXT)
    return C.normalize_missing(rows, NEW_WANTED_TEXT)


def split_requirement_bullets(spark: SparkSession, root: str) -> DataFrame:
    """jumpit qualification blocks as bullet items."""
    rows = load(spark, root, "jumpit").filter(F.col("qualifications").isNotNull()).dropDuplicates(["seq"])
    return rows.select("seq", T.requirement_bullets("qualifications").alias("items"))


def stamp_crawl_times(spark: SparkSession, root: str) -> DataFrame:
    """jumpit crawl times cut to milliseconds, with their stored and logged text forms."""
    return load(spark, root, "jumpit").select(
        "seq",
        T.millis("date").alias("crawled_ms"),
        T.stored_time_text("date").alias("stored_text"),
        T.log_time_text("date").alias("log_text"),
    )


BOARD_TABLES = ("saramin", "incruit", "new_wanted", "jumpit")


def snapshot_board_tables(
    spark: SparkSession, root: str, as_of: _dt.date = AS_OF, out: str | None = None
) -> DataFrame:
    """Write a dated copy of each board table and report a status per table."""
    target = out or os.path.join(shared_dir(spark), "snapshots")
    loaders = {name: (lambda name=name: load(spark, root, name)) for name in BOARD_TABLES}
    return snapshot_tables(spark, loaders, target, as_of)


def scan_board_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows and declared columns of each board, member and course table, read with validated schemas."""
    report = []
    for name in (*BOARD_TABLES, "members", "courses"):
        df = load(spark, root, name, validate=True)
        report.append((name, df.count(), len(schemas.TABLES[name].fields)))
    return spark.createDataFrame(report, "table_name string, rows bigint, columns int")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "page_snapshots")


def _crawls(spark: SparkSession, root: str) -> DataFrame:
    """Whole crawls, whose pages link to each other."""
    return load(spark, root, "crawl_pages")


def _links(spark: SparkSession, root: str) -> DataFrame:
    return PG.listing_links(X.dom_pass(_pages(spark, root), "listing"))


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Posting links found on captured incruit and jumpit listing pages."""
    return _links(spark, root).select("crawl_id", "page_url", "captured_at", "pos", "link")


def extract_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards of every board with the fields beside each link, cleaned."""
    cards = PG.listing_cards(X.dom_pass(_pages(spark, root), "listing"))
    return cards.select(
        "crawl_id", "source", "category_code", "page_no", "pos", "link",
        T.category_tags("tags_text").alias("tags"),
        "deadline_text", "age_text", T.sector_keywords("sector_text").alias("sector_keywords"),
    )


def derive_posting_age(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct incruit listing age text with its age in days."""
    listings = X.dom_pass(_pages(spark, root), "listing").filter(F.col("source") == "incruit")
    texts = listings.select(F.explode("cell_last_spans").alias("t")).distinct()
    return texts.withColumn("age", T.posting_age("t"))


def cap_listing(spark: SparkSession, root: str, n: int = 400) -> DataFrame:
    """The first ``n`` posting links of each crawl and category."""
    out = PG.cap_listing(_links(spark, root), n)
    return out.select("crawl_id", "category_code", "page_no", "pos", "link", "position")


def take_while_fresh(spark: SparkSession, root: str, max_age: int = 10) -> DataFrame:
    """incruit listing cards before the first one older than ``max_age`` days, per crawl and category."""
    listings = _pages(spark, root).filter(F.col("source") == "incruit")
    cards = PG.listing_cards(X.dom_pass(listings, "listing"))
    # Finding the cut and applying it both read the cards.
    out = PG.take_while_fresh(materialize(cards, spark, "listing-cards"), max_age)
    return out.select("crawl_id", "category_code", "page_no", "pos", "link", "age_text", "age")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Links per crawl, board and listing page with a running total."""
    return PG.ingest_counts(_links(spark, root))


def ingest_stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards per crawl, board and page, and how many of their postings the board tables store."""
    cards = PG.listing_cards(X.dom_pass(_crawls(spark, root), "listing"))
    return PG.stored_counts(cards, _union(spark, root).select("source", "url"))


def crawl_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and board: listing cards, detail pages captured, accepted by quarantine, and stored."""
    return IG.crawl_funnel(_crawls(spark, root), _union(spark, root).select("source", "url"))


def extract_company_facts(spark: SparkSession, root: str) -> DataFrame:
    """Company facts read from captured company pages."""
    facts = X.company_facts(X.dom_pass(_pages(spark, root), "company"))
    return facts.select("url", "captured_at", "history", "address", "revenue", "operating_profit", "salary",
                        "employee_count")


COMPANY_FIELDS = ("industry", "history", "revenue", "salary", "employee_count", "address")


def resolve_company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per company URL, each field from the first filled page slot."""
    slots = spark.createDataFrame(PG.company_slots(), "field string, section int, item int, priority int")
    return PG.resolve_company_profile(load(spark, root, "company_cells"), slots, COMPANY_FIELDS)


def quarantine_pages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Each captured detail page with its reject reason (NULL when accepted).

    Rejected pages are written with their reason to the quarantine table
    (a fresh folder in the shared folder by default).
    """
    judged = CP.judged_details(_pages(spark, root), CP.heading, CP.HEADING_FIELDS)
    judged = materialize(judged.select(*X.PAGE_KEYS, "title", "reason"), spark, "judged-pages")
    path = quarantine or new_work_dir(spark, "quarantine")
    judged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
    return judged.select("url", "captured_at", "crawl_id", "reason")


def _details(spark: SparkSession, root: str) -> DataFrame:
    return IG.extract_detail_fields(IG.accepted_details(_pages(spark, root)))


def extract_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per-board fields of accepted detail pages, with the description from the page they embed."""
    pages = _crawls(spark, root)
    details = IG.extract_detail_fields(IG.accepted_details(pages))
    return IG.attach_descriptions(details, X.dom_pass(pages, "body")).select(
        "source", "url", "captured_at", "title", "company", "company_link", "body_link", "attrs",
        "experience", "education", "job_type", "location", "salary", "period_deadline", "wanted_deadline",
        "wanted_career", "requirements", "preferred", "description_text",
    )


def normalize_period_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """saramin detail deadlines read from the fourth line of the period block."""
    d = _details(spark, root).filter(F.col("source") == "saramin")
    return d.select("url", "period_text", "period_deadline")


def pivot_labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Experience, education, job type, location and salary from saramin detail text."""
    d = _details(spark, root).filter(F.col("source") == "saramin")
    return d.select("url", "experience", "education", "job_type", "location", "salary")


def choose_description(spark: SparkSession, root: str) -> DataFrame:
    """Description text of each captured body page."""
    bodies = X.dom_pass(_pages(spark, root), "body")
    return bodies.select("source", "url", IG.choose_description("inner_text", "outer_text").alias("description_text"))


def widen_attributes(spark: SparkSession, root: str) -> DataFrame:
    """incruit detail attribute maps as fixed columns, leftovers kept in a map."""
    d = _details(spark, root).filter(F.col("source") == "incruit")
    mapping = {k: v for k, v in C.INCRUIT_COLUMNS.items()}
    out = C.widen_attributes(d, "attrs", mapping, C.INCRUIT_DROPPED)
    return out.select("url", *mapping.values(), "extra")


def label_job_category(spark: SparkSession, root: str) -> DataFrame:
    """saramin listing cards of the stored crawls with the label of their category code."""
    pages = _crawls(spark, root).filter(F.col("source") == "saramin")
    cards = PG.listing_cards(X.dom_pass(pages, "listing"))
    out = C.label_job_category(cards, "category_code", C.job_category_labels(spark), "job_cat")
    return out.select("crawl_id", "category_code", "page_no", "pos", "link", "job_cat")


def assemble_postings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted detail rows with their listing card, body text and company facts attached."""
    pages = _crawls(spark, root)
    out = IG.assemble_postings(
        IG.extract_detail_fields(IG.accepted_details(pages)), PG.listing_cards(X.dom_pass(pages, "listing")),
        X.dom_pass(pages, "body"), X.dom_pass(pages, "company"), resolve_company_profile(spark, root),
    )
    return out.select("source", "url", "title", "company", "category_code", "tags_text", "deadline_text",
                      "sector_text", "description_text", "history", "address", "revenue", "employee_count")


def _ingest(spark: SparkSession, root: str, source: str, as_of: _dt.date, out: str | None) -> DataFrame:
    # new_wanted shows company facts in page cells of their own.
    profiles = resolve_company_profile(spark, root) if source == "new_wanted" else None
    merged = IG.ingest_board(spark, _crawls(spark, root), load(spark, root, source), source, as_of,
                             C.job_category_labels(spark), profiles=profiles)
    return write_version(spark, merged, out or new_work_dir(spark, source), "1")


def ingest_saramin_pages(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """saramin captured pages merged into its stored table (first stored version wins, known titles skipped)."""
    return _ingest(spark, root, "saramin", as_of, out)


def ingest_incruit_pages(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """incruit captured pages merged into its stored table (batch columns change, creation time kept)."""
    return _ingest(spark, root, "incruit", as_of, out)


def ingest_wanted_pages(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """wanted captured pages merged into its stored table (latest crawl replaces the row)."""
    return _ingest(spark, root, "new_wanted", as_of, out)


def ingest_jumpit_pages(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """jumpit captured pages merged into its stored table (latest crawl replaces the row)."""
    return _ingest(spark, root, "jumpit", as_of, out)


def build_posting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each stored posting with the time span in which it was valid."""
    return H.posting_versions(_union(spark, root))


def build_company_directory(spark: SparkSession, root: str) -> DataFrame:
    """One record per hiring company with the newest known value of each fact from all boards."""
    return H.company_directory(load_boards(spark, root))


def skill_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How often each profile's postings ask for each skill, month by month."""
    return H.skill_demand(load_boards(spark, root), _profiles(spark, root))


def attach_wanted_company_facts(spark: SparkSession, root: str) -> DataFrame:
    """new_wanted postings of the captured pages, each with the facts of its company's page."""
    postings = CP.wanted_postings(load(spark, root, "crawl_pages"))
    facts = resolve_company_profile(spark, root)
    return IG.join_link(postings, facts, "company_url").select(
        F.col("url").alias("recruit_url"), F.col("captured_at").alias("date"), "company_name", "job_title", "career",
        "deadline", *COMPANY_FIELDS,
    )


def plan_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Pages the next crawl must fetch: linked, but never captured successfully."""
    return CP.plan_page_fetches(load(spark, root, "crawl_pages"))


def stream_ingest_page_captures(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """jumpit postings built from the crawled pages as a stream; a second run on ``table`` reads new files only."""
    # The trailing star lets the stream take a single file as well as a folder.
    return stream_jumpit_captures(
        spark, table_path(root, "crawl_pages") + "*", table or new_work_dir(spark, "jumpit-captures")
    )


#: The weeks of the stored year that a replay covers.
REPLAYED = (_dt.date(2024, 1, 8), _dt.date(2024, 12, 30))


def backtest_weekly_digests(
    spark: SparkSession,
    root: str,
    first: _dt.date = REPLAYED[0],
    last: _dt.date = REPLAYED[1],
    settings: DigestSettings = DigestSettings(),
) -> DataFrame:
    """The digests that weekly runs from ``first`` to ``last`` would have sent, each knowing only what was known then."""
    weeks = [first + _dt.timedelta(weeks=n) for n in range((last - first).days // 7 + 1)]
    return B.replay_digests(
        load_boards(spark, root), _profiles(spark, root), load(spark, root, "apply_checks"), weeks, settings
    )


def group_same_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every stored posting with the first posting of the same job, on whichever board, so that a digest offers it once."""
    return group_jobs(_union(spark, root))


def attach_probe_states(spark: SparkSession, root: str) -> DataFrame:
    """For every stored crawl what the last probe before it had found, to spot boards that list closed jobs again."""
    return PB.probe_states(_union(spark, root), load(spark, root, "apply_checks"))


def alert_saved_searches(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The newest open entry-level postings that match members' own searches and are new since their last alert."""
    return alert_searches(_union(spark, root), load(spark, root, "saved_searches"), as_of)


def estimate_posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """How long each board's postings stay open, counting those not yet seen closed."""
    return PB.posting_lifetimes(_union(spark, root), load(spark, root, "apply_checks"))


def mine_skill_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Sets of skills that each profile's postings ask for together."""
    return H.skill_bundles(load_boards(spark, root), _profiles(spark, root))


def stream_vanished_postings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Postings that a board has stopped listing, from its crawls as a stream; a second run on ``table`` reads new files only."""
    return LS.stream_vanished_postings(
        spark, table_path(root, "crawl_pages") + "*", table or new_work_dir(spark, "listings")
    )


def link_company_records(spark: SparkSession, root: str, kept_back: tuple[str, ...] = ("0", "5")) -> DataFrame:
    """One id for all records of a firm, learned from records with known registration numbers.

    Numbers that end in ``kept_back`` are not used; how well the result
    agrees with them is logged and written beside the result.
    """
    records = load(spark, root, "company_records")
    back = F.substring("reg_no", -1, 1).isin(*kept_back)
    linked = materialize(CL.link_company_records(records, ~back), spark, "company-links")
    shares = materialize(CL.shared_pairs(linked, records.filter(back)), spark, "company-links-quality").first()
    logging.getLogger(__name__).info("company links: precision %.3f, recall %.3f of kept-back pairs", *shares)
    return linked
