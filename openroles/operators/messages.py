"""Rendering digests, personalising mails and writing the outbox.

A digest is rendered once per profile from at most ``total`` selected
postings, so its ``collect_list`` is bounded by the quota; the rendered
digests (one row per profile) are broadcast to the recipient rows.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.config import BOARDS, Board, DigestSettings, DigestTemplate
from openroles.functions.text import html_escape
from openroles.operators.audience import profile_of_subject
from openroles.operators.selection import board_rank
from openroles.sources.send_log import board_display


def _text(c: str) -> Column:
    return F.coalesce(html_escape(c), F.lit(""))


def posting_rows(selection: DataFrame, template: DigestTemplate = DigestTemplate()) -> DataFrame:
    """One HTML table row per selected posting: link, company, deadline and title, escaped."""
    cells = template.row_cells
    row = F.concat(
        F.lit(cells[0]), _text("url"), F.lit(cells[1]), _text("company"), F.lit(cells[2]),
        _text("deadline"), F.lit(cells[3]), _text("title"), F.lit(cells[4]),
    )
    return selection.select("profile", "source", "board_pos", "seq", row.alias("row_html"))


def render_digests(
    selection: DataFrame,
    profiles: DataFrame,
    template: DigestTemplate = DigestTemplate(),
    total: int = DigestSettings().total,
    boards: Sequence[Board] = BOARDS,
) -> DataFrame:
    """One HTML body per profile of ``profiles``.

    Each non-empty board gets a heading and a table of its postings in
    ``board_pos`` order, boards in rank order; then the shortfall notice
    when fewer than ``total`` postings were selected, the feedback block and
    the opt-out link. Columns: profile, n, body.
    """
    rows = posting_rows(selection, template)
    per_board = rows.groupBy("profile", "source").agg(
        F.array_sort(F.collect_list(F.struct("board_pos", "seq", "row_html"))).alias("_rows"),
        F.count(F.lit(1)).alias("_n"),
    )
    block = F.concat(
        F.lit(template.board_open), html_escape(board_display("source")), F.lit(template.board_close),
        F.array_join(F.transform("_rows", lambda r: r["row_html"]), ""),
        F.lit(template.table_close),
    )
    blocks = per_board.select("profile", board_rank("source", boards).alias("_rank"), "_n", block.alias("_block"))
    per_profile = blocks.groupBy("profile").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "_block"))).alias("_blocks"),
        F.sum("_n").alias("n"),
    )
    out = profiles.select("profile").distinct().join(per_profile, "profile", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    body = F.concat(
        F.coalesce(F.array_join(F.transform("_blocks", lambda b: b["_block"]), ""), F.lit("")),
        F.when(n < total, F.lit(template.shortfall_notice)).otherwise(F.lit("")),
        F.lit(template.feedback_block),
        F.lit(template.optout_block),
    )
    return out.select("profile", n.alias("n"), body.alias("body"))


def empty_body(template: DigestTemplate = DigestTemplate()) -> str:
    """Body of a digest without postings: the shortfall notice and the footer blocks."""
    return template.shortfall_notice + template.feedback_block + template.optout_block


def personalize_digests(
    recipients: DataFrame,
    digests: DataFrame,
    as_of: _dt.date,
    template: DigestTemplate = DigestTemplate(),
    skip_empty: bool = False,
    map_subjects: bool = False,
) -> DataFrame:
    """One message per recipient row, filled with date, name, count and the body of its profile's digest.

    By default the course subject must equal a profile name exactly. With
    ``map_subjects`` a free-text subject takes the profile its text maps to
    (the course subject rules, such as '빅데이터' for BIGDATA). A recipient
    without a profile gets a message with no postings, unless
    ``skip_empty`` drops it. Digests have one row per profile and are
    broadcast.
    """
    how = "inner" if skip_empty else "left"
    profile = profile_of_subject("subject") if map_subjects else F.col("subject")
    d = F.broadcast(digests.select(F.col("profile").alias("_dp"), "n", "body"))
    joined = recipients.withColumn("profile", profile).join(d, F.col("profile") == F.col("_dp"), how)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    body = F.coalesce(F.col("body"), F.lit(empty_body(template)))
    html = F.concat(
        F.lit(template.page_before_date), F.lit(as_of.isoformat()),
        F.lit(template.page_before_name), _text("name"),
        F.lit(template.page_before_count), n.cast("string"),
        F.lit(template.page_before_body), body, F.lit(template.page_end),
    )
    return joined.select("member_id", "name", "email", "subject", "profile", n.alias("n"), html.alias("html"))


def outbox_rows(
    messages: DataFrame,
    run_id: str,
    sender: str = DigestSettings().sender,
    subject: str = DigestSettings().subject_prefix,
    untracked: Sequence[str] = DigestSettings().untracked_substrings,
) -> DataFrame:
    """Outbox rows: run, sender, recipient, subject, body and tracking set.

    Tracking is ``observe`` unless the address contains one of the
    ``untracked`` substrings, then NULL.
    """
    skip = F.lit(False)
    for s in untracked:
        skip = skip | F.col("email").contains(s)
    tracking = F.when(~F.coalesce(skip, F.lit(False)), F.lit("observe")).otherwise(F.lit(None).cast("string"))
    return messages.select(
        F.lit(run_id).alias("run_id"),
        "member_id",
        F.lit(sender).alias("sender"),
        F.col("email").alias("recipient"),
        F.lit(subject).alias("subject"),
        F.col("html").alias("body"),
        tracking.alias("tracking"),
    )


def write_outbox(rows: DataFrame, path: str, run_id: str) -> None:
    """Write one run's outbox rows below its own folder, which a retry replaces as a whole, also without rows."""
    rows.drop("run_id").write.mode("overwrite").parquet(os.path.join(path, f"run_id={run_id}"))
