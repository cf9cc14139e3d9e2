"""Column expressions for cleaning board text.

All are built from native Spark functions, so they stay inside whole-stage
code generation. "Strip" always means Unicode white space.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from openroles.config import CLOSED_MARKERS, MISSING_TOKENS, SOURCE_URL_WORDS

# Unicode white space: Java's \s with the UNICODE_CHARACTER_CLASS flag.
_WS = r"(?U)\s"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    c = col_(c)
    return c.isNull() | (ustrip(c) == "")


def company_key(c: Column | str) -> Column:
    """De-duplication key of a company name.

    Removes every ``(주)`` and every ``주식회사`` together with the white space
    around it, then strips. Case and the one-character ``㈜`` are kept.
    """
    return ustrip(F.regexp_replace(col_(c), r"(?U)\(주\)|\s*주식회사\s*", ""))


def contains_any(c: Column | str, terms: Iterable[str], ignore_case: bool = True) -> Column:
    """True when ``c`` contains any term as a literal substring.

    With ``ignore_case`` both sides are lower-cased by Spark, so the folding is
    the same for the text and the terms. An empty term list gives false.
    """
    c = col_(c)
    text = F.lower(c) if ignore_case else c
    out = F.lit(False)
    for t in dict.fromkeys(terms):
        lit = F.lower(F.lit(t)) if ignore_case else F.lit(t)
        out = out | (F.instr(text, lit) > 0)
    return out


def title_has_pm_digit(c: Column | str) -> Column:
    """'pm' in any case directly before or after an ASCII digit."""
    return col_(c).rlike(r"(?i)pm[0-9]|[0-9]pm")


def leading_date(c: Column | str) -> Column:
    """The leading ``yyyy-M-d`` text parsed as a date; NULL when absent or invalid."""
    head = F.regexp_extract(col_(c), r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1)
    return F.try_to_date(F.nullif(head, F.lit("")), "yyyy-M-d")


def is_closed_text(c: Column | str) -> Column:
    """Apply-button text that carries a closed marker (NULL is not closed)."""
    return F.coalesce(contains_any(c, CLOSED_MARKERS, ignore_case=False), F.lit(False))


def probe_is_closed(button_text: Column | str, fetch_ok: Column | str) -> Column:
    """A probe shows a closed posting: the fetch was not ok, or the text has a marker."""
    return ~F.coalesce(col_(fetch_ok), F.lit(False)) | is_closed_text(button_text)


def source_of_url(c: Column | str) -> Column:
    """Board of a URL: the first board word found anywhere in it, else NULL."""
    c = col_(c)
    out = None
    for word, source in SOURCE_URL_WORDS:
        cond = c.contains(word)
        out = F.when(cond, F.lit(source)) if out is None else out.when(cond, F.lit(source))
    return out.otherwise(F.lit(None).cast("string"))


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Blank or a placeholder such as ``-``, ``NULL`` or ``None`` becomes NULL."""
    c = col_(c)
    return F.when(is_blank(c) | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def listing_deadline(c: Column | str, as_of: _dt.date, roll_year: bool = False) -> Column:
    """Normalise an incruit listing deadline text.

    First rule wins: contains ``채용시``; contains ``상시``; a ``~M.D`` date
    in the year of ``as_of``, zero padded and not validated; ``N시 마감``
    means ``as_of``; anything else is NULL. With ``roll_year`` a month and
    day before ``as_of``'s take the next year, so ``~1.5`` seen in
    December means the coming January.
    """
    c = col_(c)
    m = F.regexp_extract(c, r"~([0-9]{1,2})\.([0-9]{1,2})", 1)
    d = F.regexp_extract(c, r"~([0-9]{1,2})\.([0-9]{1,2})", 2)
    year = F.lit(as_of.year)
    if roll_year:
        md = F.nullif(m, F.lit("")).cast("int") * 100 + F.nullif(d, F.lit("")).cast("int")
        year = F.when(md < F.lit(as_of.month * 100 + as_of.day), year + 1).otherwise(year)
    dated = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return (
        F.when(c.contains("채용시"), F.lit("채용시"))
        .when(c.contains("상시"), F.lit("상시"))
        .when(c.rlike(r"~[0-9]{1,2}\.[0-9]{1,2}"), dated)
        .when(c.rlike(r"[0-9]+시 마감"), F.lit(as_of.isoformat()))
        .otherwise(F.lit(None).cast("string"))
    )


def dotted_deadline(c: Column | str) -> Column:
    """Text before the first space with dots turned into hyphens (idempotent)."""
    return F.replace(F.substring_index(col_(c), " ", 1), F.lit("."), F.lit("-"))


def period_deadline(block: Column | str) -> Column:
    """Saramin deadline from line 4 of the period block.

    ``Y.M.D H:M`` becomes an ISO date, other text passes through, and a
    missing line means "open until filled".
    """
    line = F.get(F.split(col_(block), "\n"), 3)
    ts = F.try_to_timestamp(line, F.lit("yyyy.M.d H:m"))
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), line, F.lit("채용시 마감"))


def posting_age(c: Column | str) -> Column:
    """Days from ``N일`` text; hours, minutes and no number give 0."""
    n = F.regexp_extract(col_(c), r"([0-9]+)\s*일", 1)
    return F.coalesce(F.nullif(n, F.lit("")).try_cast("int"), F.lit(0))


def category_tags(c: Column | str) -> Column:
    """Comma-joined tags stripped, empty ones dropped, joined with ', '."""
    parts = F.transform(F.split(col_(c), ","), lambda p: ustrip(p))
    return F.array_join(F.filter(parts, lambda p: p != ""), ", ")


def sector_keywords(c: Column | str) -> Column:
    """Newlines become pipes and a final ``|외`` is removed."""
    return F.regexp_replace(F.replace(col_(c), F.lit("\n"), F.lit("|")), r"\|외$", "")


def requirement_bullets(c: Column | str) -> Column:
    """Bullet marks removed, split into lines, heading line dropped; items unstripped."""
    lines = F.split(F.replace(col_(c), F.lit("•"), F.lit("")), "\n")
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def shift_months(c: Column | str, months: float) -> Column:
    """A ``yyyy-MM-dd`` text date plus whole months (clamped), then int(fraction x 30) days."""
    whole = int(months)
    days = int((months - whole) * 30)
    d = F.try_to_date(col_(c), "yyyy-MM-dd")
    return F.date_add(F.add_months(d, whole), days)


def log_time_text(c: Column | str) -> Column:
    """Crawl time as written in the send log (seconds, truncated)."""
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss")


def millis(c: Column | str) -> Column:
    """A naive timestamp cut to milliseconds."""
    return F.date_trunc("millisecond", col_(c)).cast("timestamp_ntz")


def stored_time_text(c: Column | str) -> Column:
    """Crawl time as stored (milliseconds, truncated)."""
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss.SSS")


def html_escape(c: Column | str) -> Column:
    """Escape text for an HTML body."""
    c = col_(c)
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c
