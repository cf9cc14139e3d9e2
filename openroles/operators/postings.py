"""Canonical postings: projection, union, open and entry-level filters,
keyword matching and the consecutive-company rule.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.config import BOARD_BY_SOURCE, BOARDS, Board
from openroles.functions.text import contains_any, leading_date, title_has_pm_digit
from openroles.operators.ordering import newest_first_context
from openroles.schemas import POSTING_COLUMNS



@dataclass(frozen=True)
class Profile:
    """A keyword profile: literal include and stop terms."""

    profile: str
    rank: int
    include_terms: tuple[str, ...]
    stop_terms: tuple[str, ...]
    aliases: tuple[str, ...] = ()


def collect_profiles(profiles: DataFrame) -> list[Profile]:
    """Read the small profile configuration table into the Spark driver."""
    rows = profiles.collect()
    return sorted(
        (
            Profile(
                r["profile"],
                int(r["profile_rank"]),
                tuple(t for t in (r["include_terms"] or []) if t is not None),
                tuple(t for t in (r["stop_terms"] or []) if t is not None),
                tuple(t for t in (r["aliases"] or []) if t is not None),
            )
            for r in rows
        ),
        key=lambda p: (p.rank, p.profile),
    )


def conform_postings(table: DataFrame, board: Board | str) -> DataFrame:
    """Project one board table to the canonical posting columns and tag its source."""
    b = BOARD_BY_SOURCE[board] if isinstance(board, str) else board
    return table.select(
        F.lit(b.source).alias("source"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col(b.company_col).alias("company"),
        F.col("job_title").alias("title"),
        F.col("recruit_url").alias("url"),
        F.col("deadline"),
        F.col(b.experience_col).alias("experience"),
        F.col(b.time_col).cast("timestamp_ntz").alias("crawled_at"),
    )


def union_boards(tables: Mapping[str, DataFrame], boards: Sequence[Board] = BOARDS) -> DataFrame:
    """Bag union of the conformed boards; duplicates stay."""
    out = None
    for b in boards:
        if b.source not in tables:
            continue
        part = conform_postings(tables[b.source], b)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no board tables given")
    return out


def _per_board(expr_for: callable, boards: Sequence[Board]) -> Column:
    out = None
    for b in boards:
        cond = F.col("source") == b.source
        out = F.when(cond, expr_for(b)) if out is None else out.when(cond, expr_for(b))
    return out.otherwise(F.lit(False))


def is_open(as_of: _dt.date, boards: Sequence[Board] = BOARDS) -> Column:
    """Deadline's leading date is after ``as_of``, or it equals a board sentinel."""
    dated = F.coalesce(leading_date("deadline") > F.lit(as_of), F.lit(False))
    return dated | F.coalesce(_per_board(lambda b: F.col("deadline").isin(list(b.open_sentinels)), boards), F.lit(False))


def is_entry_level(boards: Sequence[Board] = BOARDS) -> Column:
    """The board's exact or prefix experience test; NULL fails."""

    def test(b: Board) -> Column:
        e = F.col("experience")
        out = e.isin(list(b.entry_exact)) if b.entry_exact else F.lit(False)
        for p in b.entry_prefixes:
            out = out | e.startswith(p)
        return out

    return F.coalesce(_per_board(test, boards), F.lit(False))


def filter_open(postings: DataFrame, as_of: _dt.date, boards: Sequence[Board] = BOARDS) -> DataFrame:
    """Keep postings whose deadline is after ``as_of`` or is an open sentinel."""
    return postings.filter(is_open(as_of, boards))


def filter_entry_level(postings: DataFrame, boards: Sequence[Board] = BOARDS) -> DataFrame:
    """Keep entry-level postings by each board's experience test."""
    return postings.filter(is_entry_level(boards))


def drop_consecutive_company(
    postings: DataFrame, keep_first: bool = False, groups: Sequence[str] = ("source",)
) -> DataFrame:
    """Per board (or other ``groups``), newest first, keep a row only if its company differs from the previous row's.

    Comparison ignores case. By default each board's first row, NULL
    companies and the row after a NULL company are dropped, as a SQL
    ``company != LAG(company)`` does; ``keep_first`` keeps the first row and
    compares NULLs as values. Exact copies are neighbours with equal
    companies, so at most the first of them is kept; they are collapsed
    before ordering and never expanded.
    """
    ctx = newest_first_context(postings, groups, "crawled_at", "seq", value_col="company", expand=False)
    cur, prev = F.lower(F.col("company")), F.lower(F.col("_o_prev"))
    if keep_first:
        keep = ~F.col("_o_has_prev") | ~cur.eqNullSafe(prev)
    else:
        keep = F.coalesce(F.col("_o_has_prev") & (cur != prev), F.lit(False))
    return ctx.filter(keep).drop("_o_pos", "_o_has_prev", "_o_prev", "_o_copies")


def _profile_column(profiles: Sequence[Profile]) -> Column:
    """Array of the profiles whose include terms occur in the title."""
    hits = [F.when(contains_any("title", p.include_terms), F.lit(p.profile)) for p in profiles]
    return F.filter(F.array(*hits), lambda x: x.isNotNull()) if hits else F.array().cast("array<string>")


def match_keywords(postings: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """One row per posting and profile whose include terms occur in the title.

    Literal substrings, case folded by Spark. NULL titles match nothing.
    """
    rank = F.create_map(*[x for p in profiles for x in (F.lit(p.profile), F.lit(p.rank))])
    out = postings.filter(F.col("title").isNotNull()).withColumn("profile", F.explode(_profile_column(profiles)))
    return out.withColumn("profile_rank", rank[F.col("profile")].cast("int"))


def exclude_stopwords(matches: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Drop matches whose title or company contains a stop term of the row's profile, or is NULL."""
    hit = None
    for p in profiles:
        cond = F.col("profile") == p.profile
        bad = contains_any("title", p.stop_terms) | contains_any("company", p.stop_terms)
        hit = F.when(cond, bad) if hit is None else hit.when(cond, bad)
    hit = F.lit(False) if hit is None else hit.otherwise(F.lit(False))
    return matches.filter(F.col("title").isNotNull() & F.col("company").isNotNull() & ~hit)


def exclude_title_patterns(postings: DataFrame) -> DataFrame:
    """Drop titles with 'pm' directly next to a digit, and NULL titles."""
    return postings.filter(F.col("title").isNotNull() & ~title_has_pm_digit("title"))


def candidate_postings(
    tables: Mapping[str, DataFrame],
    profiles: Sequence[Profile],
    as_of: _dt.date,
    boards: Sequence[Board] = BOARDS,
) -> DataFrame:
    """Open entry-level postings of all boards matched to each profile.

    Union, open and entry-level filters, then the consecutive-company rule
    on what is left (before keyword matching, so a non-matching posting can
    hide a matching one of the same company), then include terms, stop terms
    and the 'pm next to a digit' pattern.
    """
    eligible = filter_entry_level(filter_open(union_boards(tables, boards), as_of, boards), boards)
    survivors = drop_consecutive_company(eligible)
    matched = match_keywords(exclude_title_patterns(survivors), profiles)
    return exclude_stopwords(matched, profiles).select(
        "profile", "profile_rank", *POSTING_COLUMNS
    )
