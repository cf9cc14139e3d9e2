"""The weekly digest: from candidate postings to each profile's shortlist,
plus the funnel and count reports of a run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.config import DigestSettings
from openroles.operators import selection as S

DIGEST_COLUMNS = (
    "profile", "source", "seq", "company", "title", "url", "deadline", "crawled_at", "board_pos",
)


@dataclass
class DigestStages:
    """Intermediate tables of one digest run."""

    keyed: DataFrame
    closed: DataFrame
    winners: DataFrame
    open_winners: DataFrame
    fresh: DataFrame
    selection: DataFrame


def digest_stages(
    candidates: DataFrame,
    status: DataFrame,
    history: DataFrame,
    settings: DigestSettings = DigestSettings(),
) -> DigestStages:
    """Run the selection steps of a digest.

    De-duplicate per profile, remove keys that a probed top-k candidate
    shows closed (probing happens before de-duplication), remove what the
    history already sent, then apply the per-board quota with backfill.
    ``board_pos`` is the posting's newest-first rank within its board.
    """
    keyed = S.add_company_key(candidates)
    closed = S.closed_keys(keyed, status, settings.probe_depth)
    winners = S.dedup_postings(keyed)
    open_winners = S.remove_closed(winners, closed)
    fresh = S.drop_already_sent(open_winners, history, settings.history_key)
    picked = S.select_with_backfill(fresh, settings.per_source, settings.total, settings.backfill_source)
    selection = picked.withColumn("board_pos", F.col("r")).select(*DIGEST_COLUMNS)
    return DigestStages(keyed, closed, winners, open_winners, fresh, selection)


def weekly_digest(
    candidates: DataFrame,
    status: DataFrame,
    history: DataFrame,
    settings: DigestSettings = DigestSettings(),
) -> DataFrame:
    """Up to ``total`` open, unsent, de-duplicated postings per profile."""
    return digest_stages(candidates, status, history, settings).selection


def source_funnel(stages: DigestStages) -> DataFrame:
    """Per (profile, board): candidates, those removed as closed, the rest, and those left after history.

    Closed removal is counted on the candidates before de-duplication; the
    history count is on the de-duplicated rows that reach quota selection.
    """
    kept = S.remove_closed(stages.keyed, stages.closed).groupBy("profile", "source").agg(
        F.count(F.lit(1)).alias("remaining")
    )
    initial = stages.keyed.groupBy("profile", "source").agg(F.count(F.lit(1)).alias("initial"))
    after = stages.fresh.groupBy("profile", "source").agg(F.count(F.lit(1)).alias("after_history"))
    out = initial.join(kept, ["profile", "source"], "left").join(after, ["profile", "source"], "left")
    remaining = F.coalesce(F.col("remaining"), F.lit(0)).cast("bigint")
    return out.select(
        "profile",
        "source",
        F.col("initial").cast("bigint").alias("initial"),
        (F.col("initial") - remaining).cast("bigint").alias("deleted"),
        remaining.alias("remaining"),
        F.coalesce(F.col("after_history"), F.lit(0)).cast("bigint").alias("after_history"),
    )


def digest_counts(selection: DataFrame, profiles: DataFrame, total: int = 20) -> DataFrame:
    """Postings per profile digest, zero included, and whether it falls short of ``total``."""
    n = selection.groupBy("profile").agg(F.count(F.lit(1)).alias("n"))
    out = profiles.select("profile").distinct().join(n, "profile", "left")
    n_col = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("profile", n_col.alias("n"), (n_col < total).alias("short"))
