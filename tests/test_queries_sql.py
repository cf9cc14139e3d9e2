"""Each job equals an independent DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from openroles.plans import jobs as J
from openroles.plans import reference_sql as Q

CASES = [
    ("union_boards", Q.UNION_BOARDS_SQL),
    ("filter_open", Q.FILTER_OPEN_SQL),
    ("filter_entry_level", Q.FILTER_ENTRY_LEVEL_SQL),
    ("drop_consecutive_company", Q.DROP_CONSECUTIVE_COMPANY_SQL),
    ("match_keywords", Q.MATCH_KEYWORDS_SQL),
    ("exclude_stopwords", Q.EXCLUDE_STOPWORDS_SQL),
    ("exclude_title_patterns", Q.EXCLUDE_TITLE_PATTERNS_SQL),
    ("candidate_postings", Q.CANDIDATE_POSTINGS_SQL),
    ("derive_company_key", Q.DERIVE_COMPANY_KEY_SQL),
    ("rank_by_recency", Q.RANK_BY_RECENCY_SQL),
    ("top_recent_per_source", Q.TOP_RECENT_PER_SOURCE_SQL),
    ("dedup_postings", Q.DEDUP_POSTINGS_SQL),
    ("drop_closed", Q.DROP_CLOSED_SQL),
    ("read_send_log", Q.READ_SEND_LOG_SQL),
    ("append_send_log", Q.APPEND_SEND_LOG_SQL),
    ("drop_already_sent", Q.DROP_ALREADY_SENT_SQL),
    ("select_by_quota", Q.SELECT_BY_QUOTA_SQL),
    ("select_with_backfill", Q.SELECT_WITH_BACKFILL_SQL),
    ("weekly_digest", Q.WEEKLY_DIGEST_SQL),
    ("source_funnel", Q.SOURCE_FUNNEL_SQL),
    ("digest_counts", Q.DIGEST_COUNTS_SQL),
    ("distinct_send_history", Q.DISTINCT_SEND_HISTORY_SQL),
    ("resent_postings", Q.RESENT_POSTINGS_SQL),
    ("classify_source", Q.CLASSIFY_SOURCE_SQL),
    ("closed_share_by_board", Q.CLOSED_SHARE_BY_BOARD_SQL),
    ("company_posting_counts", Q.COMPANY_POSTING_COUNTS_SQL),
    ("repost_history", Q.REPOST_HISTORY_SQL),
    ("deadline_calendar", Q.DEADLINE_CALENDAR_SQL),
    ("term_hits", Q.TERM_HITS_SQL),
    ("missing_field_rates", Q.MISSING_FIELD_RATES_SQL),
    ("resolve_company_profile", Q.RESOLVE_COMPANY_PROFILE_SQL),
    ("extract_listing_links", Q.EXTRACT_LISTING_LINKS_SQL),
    ("cap_listing", Q.CAP_LISTING_SQL),
    ("ingest_counts", Q.INGEST_COUNTS_SQL),
    ("quarantine_pages", Q.QUARANTINE_PAGES_SQL),
    ("extract_company_facts", Q.EXTRACT_COMPANY_FACTS_SQL),
    ("snapshot_board_tables", Q.SNAPSHOT_BOARD_TABLES_SQL),
    ("scan_board_tables", Q.SCAN_BOARD_TABLES_SQL),
    ("normalize_listing_deadlines", Q.NORMALIZE_LISTING_DEADLINES_SQL),
    ("normalize_dotted_deadlines", Q.NORMALIZE_DOTTED_DEADLINES_SQL),
    ("clean_category_tags", Q.CLEAN_CATEGORY_TAGS_SQL),
    ("clean_sector_keywords", Q.CLEAN_SECTOR_KEYWORDS_SQL),
    ("normalize_missing", Q.NORMALIZE_MISSING_SQL),
    ("split_requirement_bullets", Q.SPLIT_REQUIREMENT_BULLETS_SQL),
    ("stamp_crawl_times", Q.STAMP_CRAWL_TIMES_SQL),
    ("build_attribute_maps", Q.BUILD_ATTRIBUTE_MAPS_SQL),
    ("activate_members", Q.ACTIVATE_MEMBERS_SQL),
    ("expire_members", Q.EXPIRE_MEMBERS_SQL),
    ("suppress_by_status", Q.SUPPRESS_BY_STATUS_SQL),
    ("enable_managers", Q.ENABLE_MANAGERS_SQL),
    ("parse_optout_sheet", Q.PARSE_OPTOUT_SHEET_SQL),
    ("apply_optouts", Q.APPLY_OPTOUTS_SQL),
    ("filter_subscribed", Q.FILTER_SUBSCRIBED_SQL),
    ("resolve_profile", Q.RESOLVE_PROFILE_SQL),
    ("member_subjects", Q.MEMBER_SUBJECTS_SQL),
    ("manager_subjects", Q.MANAGER_SUBJECTS_SQL),
    ("shift_by_months", Q.SHIFT_BY_MONTHS_SQL),
    ("refresh_recipients", Q.REFRESH_RECIPIENTS_SQL),
    ("recipient_counts_by_profile", Q.RECIPIENT_COUNTS_BY_PROFILE_SQL),
    ("build_posting_versions", Q.BUILD_POSTING_VERSIONS_SQL),
    ("build_company_directory", Q.BUILD_COMPANY_DIRECTORY_SQL),
    ("skill_demand_by_month", Q.SKILL_DEMAND_BY_MONTH_SQL),
    ("group_same_jobs", Q.GROUP_SAME_JOBS_SQL),
    ("attach_probe_states", Q.ATTACH_PROBE_STATES_SQL),
    ("alert_saved_searches", Q.ALERT_SAVED_SEARCHES_SQL),
    ("estimate_posting_lifetimes", Q.ESTIMATE_POSTING_LIFETIMES_SQL),
]


def _roots() -> list[str]:
    out = [data_root("sf0.001")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, name, sql):
    assert_same(getattr(J, name)(spark, root), duck(root), sql)
