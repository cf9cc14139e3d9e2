"""Configuration of boards, markers, labels and page slots.

Everything here is small, fixed configuration. Values that decide which
postings are selected are kept exactly as the job boards and the digest
service use them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Default as-of date of the registered jobs: a day inside the year the
# stored crawls cover. Every operator takes as_of explicitly and never reads
# the clock.
DEFAULT_AS_OF = _dt.date(2024, 10, 15)


@dataclass(frozen=True)
class Board:
    """How one job board's stored table maps to canonical postings."""

    source: str
    rank: int
    display_name: str
    base_url: str
    company_col: str
    time_col: str
    experience_col: str
    open_sentinels: tuple[str, ...]
    entry_exact: tuple[str, ...] = ()
    entry_prefixes: tuple[str, ...] = ()


# The four boards in de-duplication and display order. Display names are the
# Korean board names used in the send log and the mail; sentinels are the
# deadline texts that mean "open"; entry tests are the experience texts
# that mean "entry level".
BOARDS: tuple[Board, ...] = (
    Board("saramin", 1, "사람인", "https://saramin.example.com",
          "company_name", "crawling_time", "experience",
          ("채용시 마감",), entry_exact=("신입", "무관(신입포함)")),
    Board("incruit", 2, "인크루트", "https://job.incruit.example.com",
          "company", "created_at", "experience",
          ("상시", "채용시"), entry_prefixes=("신입",)),
    Board("new_wanted", 3, "원티드", "https://wanted.example.co.kr",
          "company_name", "date", "career",
          ("상시채용",), entry_prefixes=("신입",)),
    Board("jumpit", 4, "점핏", "https://jumpit.saramin.example.com",
          "company_name", "date", "career",
          ("상시",), entry_prefixes=("신입",)),
)

BOARD_BY_SOURCE = {b.source: b for b in BOARDS}
BOARD_BY_DISPLAY = {b.display_name: b for b in BOARDS}

# URL words that identify a board, checked in this order (the jumpit host
# contains the word saramin, so jumpit comes first).
SOURCE_URL_WORDS: tuple[tuple[str, str], ...] = (
    ("jumpit", "jumpit"),
    ("saramin", "saramin"),
    ("incruit", "incruit"),
    ("wanted", "new_wanted"),
)

# Apply-button texts that mean a posting is closed.
CLOSED_MARKERS: tuple[str, ...] = ("마감된 공고", "마감된 포지션", "지원마감", "접수마감")

# Profiles whose digests exist; send-log entries for other profiles are ignored.
KNOWN_PROFILES: tuple[str, ...] = ("BIGDATA", "FULLSTACK", "PM")

# Member statuses that silence a person.
INACTIVE_STATUSES: tuple[str, ...] = ("EMPLOYED", "OUT", "REST")

# Text placeholders the boards store for a missing value.
MISSING_TOKENS: tuple[str, ...] = ("-", "NULL", "None")

# Saramin job category codes and their labels.
JOB_CATEGORIES: dict[int, str] = {
    2: "IT·개발·데이터",
    3: "회계·세무·재무",
    4: "총무·법무·사무",
    5: "인사·노무·HRD",
    6: "의료",
    7: "운전·운송·배송",
    8: "영업·판매·무역",
    9: "연구·R&D",
    10: "서비스",
    11: "생산",
    12: "상품기획·MD",
    13: "미디어·문화·스포츠",
    14: "마케팅·홍보·조사",
    15: "디자인",
    16: "기획·전략",
    17: "금융·보험",
    18: "구매·자재·물류",
    19: "교육",
    20: "공공·복지",
    21: "고객상담·TM",
    22: "건설·건축",
}

# Incruit detail labels and the stored columns they fill.
INCRUIT_LABELS: dict[str, str] = {
    "title": "job_title",
    "company": "company",
    "description_text": "description_text",
    "url": "recruit_url",
    "category": "keywords",
    "고용형태": "job_type",
    "경력": "experience",
    "근무지역": "location",
    "학력": "education",
    "급여조건": "salary",
    "기업규모": "company_size",
    "업종": "industry",
    "주소": "address",
    "홈페이지": "company_url",
    "복리후생": "benefits",
    "deadline": "deadline",
}
# Incruit labels that are read but never stored.
INCRUIT_DROPPED_LABELS: tuple[str, ...] = ("설립일", "우대사항")

# Saramin detail labels, in the order of the stored columns they fill.
SARAMIN_LABELS: dict[str, str] = {
    "경력": "experience",
    "학력": "education",
    "근무형태": "job_type",
    "근무지역": "location",
    "급여": "salary",
}

# Jumpit detail labels and the stored columns they fill.
JUMPIT_LABELS: dict[str, str] = {
    "주요업무": "keywords",
    "자격요건": "qualifications",
    "우대사항": "preferred_qualifications",
    "경력": "career",
    "학력": "education",
    "마감일": "deadline",
}


@dataclass(frozen=True)
class FactRule:
    """One company fact: the label that precedes it and the value pattern."""

    column: str
    label: str
    pattern: str


# Company facts read from company page text: the first place where a line
# ends with the label and the next line fits the pattern; group 1 is the value.
COMPANY_FACTS: tuple[FactRule, ...] = (
    FactRule("history", "업력", r"\n([^\n]+)\n"),
    FactRule("address", "대표주소", r"\n([^\n]+)\n"),
    FactRule("revenue", "매출액", r"\n([^\n]*?원)"),
    FactRule("operating_profit", "영업이익", r"\n([^\n]*?원)"),
    FactRule("salary", "전체", r"\n([^\n]*?원)"),
    FactRule("employee_count", "직원수", r"\n([^\n]*?명)"),
)

# Ordered page slots (section, item) of wanted company pages per field;
# the first slot holding a non-blank value wins.
_DL_SECTIONS = (7, 8, 9, 6)
COMPANY_SLOTS: dict[str, tuple[tuple[int, int], ...]] = {
    "industry": tuple((s, 1) for s in _DL_SECTIONS),
    "history": tuple((s, 2) for s in _DL_SECTIONS),
    "revenue": tuple((s, 4) for s in _DL_SECTIONS),
    "salary": tuple((s, 6) for s in _DL_SECTIONS),
    "employee_count": (
        (7, 12), (8, 12), (8, 9), (9, 12), (6, 12), (7, 15), (8, 15),
        (7, 13), (7, 9), (9, 9), (6, 9), (8, 13), (7, 10),
    ),
    "address": ((3, 0), (4, 0), (2, 0)),
}


@dataclass(frozen=True)
class ProfileRule:
    """Ordered rule mapping a free-text course subject to a profile."""

    profile: str
    needles: tuple[str, ...]
    upper_first: bool = False


# Course subject to digest profile; first rule wins.
PROFILE_RULES: tuple[ProfileRule, ...] = (
    ProfileRule("BIGDATA", ("빅데이터", "BIGDATA")),
    ProfileRule("FULLSTACK", ("풀스택", "FULLSTACK")),
    ProfileRule("PM", ("PM",), upper_first=True),
)


@dataclass(frozen=True)
class DigestSettings:
    """Quota and mail settings of a digest run."""

    per_source: int = 5
    total: int = 20
    probe_depth: int = 50
    backfill_source: str = "saramin"
    # History match on the raw company ("company") or without legal-form markers ("company_key").
    history_key: str = "company"
    # Send a free-text course subject the digest of the profile it maps to, not only exact profile names.
    map_subjects: bool = True
    sender: str = "digest@example.com"
    subject_prefix: str = "Weekly job postings"
    untracked_substrings: tuple[str, ...] = field(default_factory=lambda: ("@example.org",))


@dataclass(frozen=True)
class DigestTemplate:
    """HTML pieces of a digest mail.

    The page is split around its four slots (date, name, posting count and
    body), so filling it is a plain concatenation and no piece is parsed as
    a format string.
    """

    page_before_date: str = "<html><body><p>Postings of the week, "
    page_before_name: str = "</p><p>Hello "
    page_before_count: str = ", this week brings "
    page_before_body: str = " postings that fit your course.</p>"
    page_end: str = "</body></html>"
    board_open: str = "<h3>"
    board_close: str = "</h3><table>"
    table_close: str = "</table>"
    # A row's cells in order: link, company, deadline, title.
    row_cells: tuple[str, str, str, str, str] = (
        "<tr><td><a href=\"", "\">", "</a></td><td>", "</td><td>", "</td></tr>",
    )
    shortfall_notice: str = "<p>Fewer postings than usual matched this week.</p>"
    feedback_block: str = "<div><a href=\"https://feedback.example.com\">Tell us what you think</a></div>"
    optout_block: str = "<div><a href=\"https://optout.example.com\">Unsubscribe</a></div>"
