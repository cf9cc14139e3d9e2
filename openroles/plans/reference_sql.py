"""Independent DuckDB statements of what the jobs return.

Each constant is plain SQL over the stored tables registered as views
under their names. Tests run them in DuckDB and compare with the Spark
jobs. The as-of date of the jobs' defaults is written in as a literal.
"""

from __future__ import annotations

AS_OF_LITERAL = "DATE '2024-10-15'"

# Canonical columns of the four boards, duplicates kept.
_UNION = """
u AS (
  SELECT 'saramin' AS source, seq, company_name AS company, job_title AS title, recruit_url AS url,
         deadline, experience, crawling_time AS crawled_at FROM saramin
  UNION ALL
  SELECT 'incruit', seq, company, job_title, recruit_url, deadline, experience, created_at FROM incruit
  UNION ALL
  SELECT 'new_wanted', seq, company_name, job_title, recruit_url, deadline, career, date FROM new_wanted
  UNION ALL
  SELECT 'jumpit', seq, company_name, job_title, recruit_url, deadline, career, date FROM jumpit
)"""

_LEADING_DATE = (
    "try_strptime(regexp_extract(deadline, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d')::DATE"
)

_OPEN = f"""(
  coalesce({_LEADING_DATE} > {AS_OF_LITERAL}, false)
  OR (source = 'saramin' AND deadline = '채용시 마감')
  OR (source = 'incruit' AND deadline IN ('상시', '채용시'))
  OR (source = 'new_wanted' AND deadline = '상시채용')
  OR (source = 'jumpit' AND deadline = '상시')
)"""

_ENTRY = """(
  (source = 'saramin' AND experience IN ('신입', '무관(신입포함)'))
  OR (source <> 'saramin' AND starts_with(experience, '신입'))
)"""

_COMPANY_KEY = (
    "regexp_replace(regexp_replace({c}, '\\(주\\)|[\\s\\p{{Z}}]*주식회사[\\s\\p{{Z}}]*', '', 'g'),"
    " '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
)


def company_key_sql(c: str) -> str:
    return _COMPANY_KEY.format(c=c)


UNION_BOARDS_SQL = f"WITH {_UNION} SELECT * FROM u"

FILTER_OPEN_SQL = f"WITH {_UNION} SELECT * FROM u WHERE {_OPEN}"

FILTER_ENTRY_LEVEL_SQL = f"WITH {_UNION} SELECT * FROM u WHERE coalesce({_ENTRY}, false)"

DROP_CONSECUTIVE_COMPANY_SQL = f"""WITH {_UNION},
l AS (SELECT *, lag(company) OVER (PARTITION BY source ORDER BY crawled_at DESC, seq ASC) AS prev FROM u)
SELECT source, seq, company, crawled_at FROM l WHERE lower(company) <> lower(prev)"""

MATCH_KEYWORDS_SQL = f"""WITH {_UNION}
SELECT p.profile, u.source, u.seq, u.title
FROM u, profiles p
WHERE u.title IS NOT NULL
  AND list_bool_or(list_transform(p.include_terms, lambda t: contains(lower(u.title), lower(t))))"""

_STOP_FREE = """NOT coalesce(list_bool_or(list_transform(p.stop_terms,
        lambda t: contains(lower(m.title), lower(t)) OR contains(lower(m.company), lower(t)))), false)"""

EXCLUDE_STOPWORDS_SQL = f"""WITH {_UNION},
m AS (
  SELECT p.profile, u.source, u.seq, u.title, u.company, p.stop_terms
  FROM u, profiles p
  WHERE u.title IS NOT NULL
    AND list_bool_or(list_transform(p.include_terms, lambda t: contains(lower(u.title), lower(t))))
)
SELECT m.profile, m.source, m.seq, m.title, m.company FROM m, profiles p
WHERE p.profile = m.profile AND m.title IS NOT NULL AND m.company IS NOT NULL AND {_STOP_FREE}"""

EXCLUDE_TITLE_PATTERNS_SQL = f"""WITH {_UNION}
SELECT source, seq, title FROM u
WHERE title IS NOT NULL AND NOT regexp_matches(lower(title), 'pm[0-9]|[0-9]pm')"""

# Open entry-level rows per board, consecutive companies removed, matched to profiles.
_CANDIDATES = f"""{_UNION},
e AS (SELECT * FROM u WHERE {_OPEN} AND coalesce({_ENTRY}, false)),
l AS (SELECT *, lag(company) OVER (PARTITION BY source ORDER BY crawled_at DESC, seq ASC) AS prev FROM e),
s AS (SELECT * FROM l WHERE lower(company) <> lower(prev)),
m AS (
  SELECT p.profile, p.profile_rank, s.source, s.seq, s.company, s.title, s.url, s.deadline, s.crawled_at
  FROM s, profiles p
  WHERE s.title IS NOT NULL
    AND NOT regexp_matches(lower(s.title), 'pm[0-9]|[0-9]pm')
    AND list_bool_or(list_transform(p.include_terms, lambda t: contains(lower(s.title), lower(t))))
    AND NOT coalesce(list_bool_or(list_transform(p.stop_terms,
          lambda t: contains(lower(s.title), lower(t)) OR contains(lower(s.company), lower(t)))), false)
),
c AS (SELECT m.*, CASE source WHEN 'saramin' THEN 1 WHEN 'incruit' THEN 2 WHEN 'new_wanted' THEN 3 ELSE 4 END
             AS source_rank, {company_key_sql('m.company')} AS company_key FROM m)"""

CANDIDATE_POSTINGS_SQL = f"""WITH {_CANDIDATES}
SELECT profile, source, seq, company, title, url, deadline, crawled_at FROM c"""

_RANK = "CASE source WHEN 'saramin' THEN 1 WHEN 'incruit' THEN 2 WHEN 'new_wanted' THEN 3 WHEN 'jumpit' THEN 4 END"

_CLOSED_PROBE = """(NOT coalesce(fetch_ok, false)
  OR coalesce(contains(button_text, '접수마감') OR contains(button_text, '마감된 공고')
     OR contains(button_text, '마감된 포지션') OR contains(button_text, '지원마감'), false))"""

DERIVE_COMPANY_KEY_SQL = f"""SELECT DISTINCT company_name, {company_key_sql('company_name')} AS company_key
FROM saramin"""

RANK_BY_RECENCY_SQL = f"""WITH {_CANDIDATES}
SELECT profile, source, seq,
       row_number() OVER (PARTITION BY profile, source ORDER BY crawled_at DESC, seq ASC)::INT AS rn
FROM c"""

TOP_RECENT_PER_SOURCE_SQL = f"SELECT * FROM ({RANK_BY_RECENCY_SQL}) WHERE rn <= 50"

_DEDUP = """w AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY profile, company_key, title
                                   ORDER BY source_rank ASC, crawled_at DESC, seq ASC) AS k
    FROM c) WHERE k = 1)"""

DEDUP_POSTINGS_SQL = f"""WITH {_CANDIDATES}, {_DEDUP}
SELECT profile, company_key, title, source, seq FROM w"""

# Keys a probed (top 50 per profile and board) closed or unprobed URL removes, with the best profile rank.
_CLOSED_KEYS = f"""st AS (SELECT url, bool_or({_CLOSED_PROBE}) AS closed FROM posting_status GROUP BY url),
pr AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY profile, source ORDER BY crawled_at DESC, seq ASC) AS rn FROM c)
  WHERE rn <= 50),
ck AS (
  SELECT pr.company_key, pr.title, min(pr.profile_rank) AS closed_rank
  FROM pr LEFT JOIN st ON st.url = pr.url
  WHERE coalesce(st.closed, true)
  GROUP BY pr.company_key, pr.title)"""

DROP_CLOSED_SQL = f"""WITH {_CANDIDATES}, {_CLOSED_KEYS}
SELECT profile, source, seq, company_key, title FROM c
WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.company_key = c.company_key AND ck.title = c.title
                  AND c.profile_rank >= ck.closed_rank)"""

_LOG = """lg AS (
  WITH r AS (SELECT run_ts, e.key AS profile, e.value AS boards
             FROM (SELECT run_ts, unnest(map_entries(data)) AS e FROM send_runs)),
       b AS (SELECT run_ts, profile, e.key AS board, e.value AS items
             FROM (SELECT run_ts, profile, unnest(map_entries(boards)) AS e FROM r)),
       i AS (SELECT run_ts, profile, board, unnest(items) AS item FROM b)
  SELECT CAST(run_ts AS TIMESTAMP) AS run_ts, profile,
         CASE board WHEN '사람인' THEN 'saramin' WHEN '인크루트' THEN 'incruit'
                    WHEN '원티드' THEN 'new_wanted' WHEN '점핏' THEN 'jumpit' END AS source,
         item[1] AS company, item[2] AS deadline, item[3] AS title, item[4] AS url, item[5] AS crawled_at
  FROM i
  WHERE profile IN ('BIGDATA', 'FULLSTACK', 'PM') AND len(item) >= 3)"""

READ_SEND_LOG_SQL = f"WITH {_LOG} SELECT * FROM lg"

DROP_ALREADY_SENT_SQL = f"""WITH {_CANDIDATES}, {_LOG}
SELECT profile, source, seq, company, title FROM c
WHERE NOT EXISTS (SELECT 1 FROM lg WHERE lg.profile = c.profile AND lg.company = c.company
                  AND lg.title = c.title)"""

_QUOTA = """q AS (
  SELECT *, row_number() OVER (PARTITION BY profile, source ORDER BY crawled_at DESC, seq ASC)::INT AS r
  FROM {src}),
t AS (
  SELECT *, row_number() OVER (PARTITION BY profile ORDER BY r, source_rank) AS take
  FROM q WHERE {keep})"""

SELECT_BY_QUOTA_SQL = f"""WITH {_CANDIDATES}, {_DEDUP}, {_QUOTA.format(src='w', keep='r <= 5')}
SELECT profile, source, seq, r FROM t WHERE take <= 20"""

SELECT_WITH_BACKFILL_SQL = f"""WITH {_CANDIDATES}, {_DEDUP}, {_QUOTA.format(src='w', keep="r <= 5 OR source = 'saramin'")}
SELECT profile, source, seq, r FROM t WHERE take <= 20"""

# Winners of de-duplication without closed keys and without what the log already sent.
_FRESH = f"""{_CANDIDATES}, {_DEDUP}, {_CLOSED_KEYS}, {_LOG},
ow AS (
  SELECT * FROM w
  WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.company_key = w.company_key AND ck.title = w.title
                    AND w.profile_rank >= ck.closed_rank)),
f AS (
  SELECT * FROM ow
  WHERE NOT EXISTS (SELECT 1 FROM lg WHERE lg.profile = ow.profile AND lg.company = ow.company
                    AND lg.title = ow.title))"""

WEEKLY_DIGEST_SQL = f"""WITH {_FRESH}, {_QUOTA.format(src='f', keep="r <= 5 OR source = 'saramin'")}
SELECT profile, source, seq, company, title, url, deadline, crawled_at, r AS board_pos
FROM t WHERE take <= 20"""

SOURCE_FUNNEL_SQL = f"""WITH {_FRESH},
kept AS (
  SELECT * FROM c
  WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.company_key = c.company_key AND ck.title = c.title
                    AND c.profile_rank >= ck.closed_rank)),
i AS (SELECT profile, source, count(*) AS initial FROM c GROUP BY ALL),
k AS (SELECT profile, source, count(*) AS remaining FROM kept GROUP BY ALL),
a AS (SELECT profile, source, count(*) AS after_history FROM f GROUP BY ALL)
SELECT i.profile, i.source, i.initial, i.initial - coalesce(k.remaining, 0) AS deleted,
       coalesce(k.remaining, 0) AS remaining, coalesce(a.after_history, 0) AS after_history
FROM i LEFT JOIN k USING (profile, source) LEFT JOIN a USING (profile, source)"""

DIGEST_COUNTS_SQL = f"""WITH d AS ({WEEKLY_DIGEST_SQL}),
n AS (SELECT profile, count(*) AS n FROM d GROUP BY profile)
SELECT p.profile, coalesce(n.n, 0) AS n, coalesce(n.n, 0) < 20 AS short
FROM profiles p LEFT JOIN n USING (profile)"""

# Run timestamp of the digest run for the default as-of date.
RUN_TS_LITERAL = "2024-10-15T00:00:00.000000"

APPEND_SEND_LOG_SQL = f"""WITH sel AS ({WEEKLY_DIGEST_SQL}),
b(source, display, r) AS (VALUES ('saramin', '사람인', 1), ('incruit', '인크루트', 2),
                                 ('new_wanted', '원티드', 3), ('jumpit', '점핏', 4)),
lists AS (
  SELECT x.profile, b.display,
         list([x.company, x.deadline, x.title, x.url, strftime(x.crawled_at, '%Y-%m-%d %H:%M:%S')]
              ORDER BY x.crawled_at DESC, x.seq) AS items
  FROM sel x JOIN b ON x.source = b.source GROUP BY x.profile, b.display),
prof AS (SELECT p.profile, map_from_entries(coalesce(
                  list(struct_pack(k := l.display, v := l.items)) FILTER (WHERE l.display IS NOT NULL), [])) AS boards
         FROM profiles p LEFT JOIN lists l ON l.profile = p.profile GROUP BY p.profile)
SELECT run_ts, data FROM send_runs WHERE run_ts <> '{RUN_TS_LITERAL}'
UNION ALL
SELECT '{RUN_TS_LITERAL}' AS run_ts, map_from_entries(list(struct_pack(k := profile, v := boards))) AS data FROM prof"""

DISTINCT_SEND_HISTORY_SQL = f"""WITH {_LOG}
SELECT DISTINCT profile, source, company, deadline, title, url, crawled_at FROM lg"""

RESENT_POSTINGS_SQL = f"""WITH {_LOG}
SELECT profile, {company_key_sql('company')} AS company_key, title,
       count(DISTINCT run_ts) AS runs, count(DISTINCT company) AS spellings
FROM lg GROUP BY ALL HAVING count(DISTINCT run_ts) > 1"""

_URL_SOURCE = """CASE WHEN contains(url, 'jumpit') THEN 'jumpit' WHEN contains(url, 'saramin') THEN 'saramin'
     WHEN contains(url, 'incruit') THEN 'incruit' WHEN contains(url, 'wanted') THEN 'new_wanted' END"""

CLASSIFY_SOURCE_SQL = f"""SELECT * FROM (SELECT DISTINCT url, {_URL_SOURCE} AS source FROM posting_status)
WHERE source IS NOT NULL"""

CLOSED_SHARE_BY_BOARD_SQL = f"""WITH st AS (SELECT url, bool_or({_CLOSED_PROBE}) AS closed FROM posting_status GROUP BY url),
s AS (SELECT {_URL_SOURCE} AS source, closed FROM st)
SELECT source, count(*) AS probed, count(*) FILTER (WHERE closed) AS closed,
       (count(*) FILTER (WHERE closed))::DOUBLE / count(*) AS share
FROM s WHERE source IS NOT NULL GROUP BY source"""

_LATEST_PER_URL = """lu AS (
  SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY source, url ORDER BY seq DESC) AS k FROM {src} u)
  WHERE k = 1)"""

COMPANY_POSTING_COUNTS_SQL = f"""WITH {_UNION}, {_LATEST_PER_URL.format(src='u')}
SELECT {company_key_sql('company')} AS company_key, source, count(*) AS postings,
       min(crawled_at) AS first_seen, max(crawled_at) AS last_seen
FROM lu GROUP BY ALL"""

REPOST_HISTORY_SQL = f"""WITH {_UNION},
d AS (SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY source, seq) AS k FROM u) WHERE k = 1),
l AS (
  SELECT *,
    row_number() OVER o AS pos,
    lag(deadline) OVER o AS prev_deadline, lag(title) OVER o AS prev_title,
    last_value(deadline) OVER (PARTITION BY source, url ORDER BY crawled_at, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_deadline
  FROM d WINDOW o AS (PARTITION BY source, url ORDER BY crawled_at, seq))
SELECT source, url, count(*) AS crawls,
       count(*) FILTER (WHERE pos > 1 AND deadline IS DISTINCT FROM prev_deadline) AS deadline_changes,
       count(*) FILTER (WHERE pos > 1 AND title IS DISTINCT FROM prev_title) AS title_changes,
       any_value(last_deadline) AS latest_deadline
FROM l GROUP BY source, url"""

DEADLINE_CALENDAR_SQL = f"""WITH {_UNION},
e AS (SELECT * FROM u WHERE {_OPEN} AND coalesce({_ENTRY}, false)),
{_LATEST_PER_URL.format(src='e')}
SELECT source, {_LEADING_DATE} AS deadline_date, count(*) AS postings FROM lu GROUP BY ALL"""

TERM_HITS_SQL = f"""WITH {_UNION},
e AS (SELECT * FROM u WHERE {_OPEN} AND coalesce({_ENTRY}, false)),
{_LATEST_PER_URL.format(src='e')},
t AS (SELECT DISTINCT profile, term FROM (SELECT profile, unnest(include_terms) AS term FROM profiles)
      WHERE term IS NOT NULL),
h AS (SELECT t.profile, t.term, lu.source, lu.url FROM lu JOIN t
      ON lu.title IS NOT NULL AND contains(lower(lu.title), lower(t.term))),
k AS (SELECT profile, source, url, count(DISTINCT term) AS n FROM h GROUP BY ALL)
SELECT t.profile, t.term, count(h.url) AS postings, count(CASE WHEN k.n = 1 THEN 1 END) AS sole_postings
FROM t LEFT JOIN h ON h.profile = t.profile AND h.term = t.term
LEFT JOIN k ON k.profile = h.profile AND k.source = h.source AND k.url = h.url
GROUP BY ALL"""

_ACTIVATED = f"""act AS (
  SELECT m.* REPLACE (CASE WHEN m.send_email = '0' AND c.no IS NOT NULL THEN '1' ELSE m.send_email END AS send_email)
  FROM members m LEFT JOIN courses c
    ON c.no = m.cno
   AND date_add(date_add(try_strptime(c.start_date, '%Y-%m-%d')::DATE, INTERVAL 4 MONTH), INTERVAL 15 DAY)
       <= {AS_OF_LITERAL})"""

_EXPIRED = f"""exp AS (
  SELECT m.* REPLACE (CASE WHEN m.send_email = '1' AND c.no IS NOT NULL THEN '0' ELSE m.send_email END AS send_email)
  FROM {{src}} m LEFT JOIN courses c
    ON c.no = m.cno
   AND date_add(try_strptime(c.end_date, '%Y-%m-%d')::DATE, INTERVAL 6 MONTH) <= {AS_OF_LITERAL})"""

_SUPPRESSED = """sup AS (
  SELECT m.* REPLACE (CASE WHEN EXISTS (
      SELECT 1 FROM {src} x WHERE lower(x.name) = lower(m.name) AND lower(x.email) = lower(m.email)
        AND x.send_email = '1' AND x.status IN ('EMPLOYED', 'OUT', 'REST')) THEN '0' ELSE m.send_email END
    AS send_email)
  FROM {src} m)"""

_MANAGERS = """mgr AS (
  SELECT m.* REPLACE (CASE WHEN m.role = 'MANAGER' THEN '1' ELSE m.send_email END AS send_email) FROM {src} m)"""

_OPTOUTS = """opt AS (
  SELECT DISTINCT regexp_replace(split_part(entry, '/', 1), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS name,
                  regexp_replace(split_part(entry, '/', 2), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS email
  FROM optout_sheet WHERE contains(entry, '/'))"""

_OPTED = """oo AS (
  SELECT m.* REPLACE (CASE WHEN EXISTS (
      SELECT 1 FROM {src} x, opt o
      WHERE lower(x.name) = lower(m.name) AND lower(x.email) = lower(m.email) AND x.send_email = '1'
        AND lower(o.name) = lower(x.name) AND lower(o.email) = lower(x.email)) THEN '0' ELSE m.send_email END
    AS send_email)
  FROM {src} m)"""

ACTIVATE_MEMBERS_SQL = f"WITH {_ACTIVATED} SELECT member_id, send_email FROM act"

EXPIRE_MEMBERS_SQL = f"WITH {_ACTIVATED}, {_EXPIRED.format(src='act')} SELECT member_id, send_email FROM exp"

SUPPRESS_BY_STATUS_SQL = f"WITH {_SUPPRESSED.format(src='members')} SELECT member_id, send_email FROM sup"

ENABLE_MANAGERS_SQL = f"WITH {_MANAGERS.format(src='members')} SELECT member_id, send_email FROM mgr"

PARSE_OPTOUT_SHEET_SQL = f"WITH {_OPTOUTS} SELECT * FROM opt"

APPLY_OPTOUTS_SQL = f"WITH {_OPTOUTS}, {_OPTED.format(src='members')} SELECT member_id, send_email FROM oo"

FILTER_SUBSCRIBED_SQL = """SELECT member_id, name, email, send_email FROM members
WHERE send_email IS NOT NULL AND send_email NOT IN ('0', '2')"""

RESOLVE_PROFILE_SQL = """SELECT no, subject,
  CASE WHEN contains(subject, '빅데이터') OR contains(subject, 'BIGDATA') THEN 'BIGDATA'
       WHEN contains(subject, '풀스택') OR contains(subject, 'FULLSTACK') THEN 'FULLSTACK'
       WHEN contains(upper(subject), 'PM') THEN 'PM' END AS profile
FROM courses"""


_MEMBER_SUBJECTS = f"""SELECT m.member_id, m.name, m.email, c.subject, m.send_email FROM {{src}} m JOIN courses c ON c.no = m.cno
WHERE m.role <> 'MANAGER' OR coalesce(m.course_nos = '', true)"""

_MANAGER_SUBJECTS = f"""SELECT DISTINCT member_id, name, email, subject, send_email FROM (
  SELECT m.member_id, m.name, m.email, m.send_email,
         regexp_replace(unnest(string_split(m.course_nos, ',')), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS tok
  FROM {{src}} m WHERE m.role = 'MANAGER' AND m.course_nos <> '') t
JOIN courses c ON regexp_full_match(t.tok, '[0-9]+') AND c.no = try_cast(t.tok AS INTEGER)"""

MEMBER_SUBJECTS_SQL = f"SELECT member_id, subject FROM ({_MEMBER_SUBJECTS.replace('{src}', 'members')})"

MANAGER_SUBJECTS_SQL = f"SELECT member_id, subject FROM ({_MANAGER_SUBJECTS.replace('{src}', 'members')})"

SHIFT_BY_MONTHS_SQL = """SELECT no, start_date,
  date_add(date_add(try_strptime(start_date, '%Y-%m-%d')::DATE, INTERVAL 4 MONTH), INTERVAL 15 DAY)::DATE AS shifted
FROM courses"""

_REFRESHED = f"""{_ACTIVATED}, {_EXPIRED.format(src='act')}, {_SUPPRESSED.format(src='exp')},
{_MANAGERS.format(src='sup')}, {_OPTOUTS}, {_OPTED.format(src='mgr')},
subs AS (SELECT * FROM oo WHERE send_email IS NOT NULL AND send_email NOT IN ('0', '2')),
rr AS ({_MEMBER_SUBJECTS.replace('{src}', 'subs')} UNION ALL {_MANAGER_SUBJECTS.replace('{src}', 'subs')})"""

REFRESH_RECIPIENTS_SQL = f"WITH {_REFRESHED} SELECT * FROM rr"

RECIPIENT_COUNTS_BY_PROFILE_SQL = f"""WITH {_REFRESHED}
SELECT subject, count(*) AS recipients, count(DISTINCT lower(email)) AS distinct_emails FROM rr GROUP BY subject"""

NORMALIZE_LISTING_DEADLINES_SQL = f"""SELECT d,
  CASE WHEN contains(d, '채용시') THEN '채용시'
       WHEN contains(d, '상시') THEN '상시'
       WHEN regexp_matches(d, '~[0-9]{{1,2}}\\.[0-9]{{1,2}}') THEN
         strftime({AS_OF_LITERAL}, '%Y') || '-' || lpad(regexp_extract(d, '~([0-9]{{1,2}})\\.([0-9]{{1,2}})', 1), 2, '0')
         || '-' || lpad(regexp_extract(d, '~([0-9]{{1,2}})\\.([0-9]{{1,2}})', 2), 2, '0')
       WHEN regexp_matches(d, '[0-9]+시 마감') THEN strftime({AS_OF_LITERAL}, '%Y-%m-%d')
  END AS normalized
FROM (SELECT DISTINCT deadline AS d FROM incruit)"""

NORMALIZE_DOTTED_DEADLINES_SQL = """SELECT d, replace(split_part(d, ' ', 1), '.', '-') AS normalized
FROM (SELECT DISTINCT deadline AS d FROM jumpit)"""

CLEAN_CATEGORY_TAGS_SQL = """SELECT keywords,
  array_to_string(list_filter(list_transform(string_split(keywords, ','),
      lambda x: regexp_replace(x, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')), lambda x: x <> ''), ', ') AS tags
FROM (SELECT DISTINCT keywords FROM incruit)"""

CLEAN_SECTOR_KEYWORDS_SQL = """SELECT keywords, regexp_replace(replace(keywords, chr(10), '|'), '\\|외$', '') AS cleaned
FROM (SELECT DISTINCT keywords FROM saramin)"""

NORMALIZE_MISSING_SQL = "SELECT seq, " + ", ".join(
    f"CASE WHEN regexp_replace({c}, '[\\s\\p{{Z}}]', '', 'g') = '' OR {c} IN ('-', 'NULL', 'None') "
    f"THEN NULL ELSE {c} END AS {c}"
    for c in ("address", "industry", "history", "deadline", "revenue", "employee_count", "salary")
) + " FROM new_wanted"

SPLIT_REQUIREMENT_BULLETS_SQL = """SELECT DISTINCT ON (seq) seq,
  string_split(replace(qualifications, '•', ''), chr(10))[2:] AS items
FROM jumpit WHERE qualifications IS NOT NULL"""

STAMP_CRAWL_TIMES_SQL = """SELECT seq, date_trunc('millisecond', date)::TIMESTAMP AS crawled_ms,
  strftime(date, '%Y-%m-%d %H:%M:%S.%g') AS stored_text, strftime(date, '%Y-%m-%d %H:%M:%S') AS log_text
FROM jumpit"""

BUILD_ATTRIBUTE_MAPS_SQL = """SELECT DISTINCT ON (seq) seq,
  map_from_entries(list_filter(map_entries(extra),
      lambda e: regexp_replace(coalesce(e.value, ''), '[\\s\\p{Z}]', '', 'g') <> '')) AS attributes
FROM incruit WHERE extra IS NOT NULL"""

SNAPSHOT_BOARD_TABLES_SQL = f"""SELECT * FROM (VALUES
  ('saramin', {AS_OF_LITERAL}, (SELECT count(*) FROM saramin), 'ok'),
  ('incruit', {AS_OF_LITERAL}, (SELECT count(*) FROM incruit), 'ok'),
  ('new_wanted', {AS_OF_LITERAL}, (SELECT count(*) FROM new_wanted), 'ok'),
  ('jumpit', {AS_OF_LITERAL}, (SELECT count(*) FROM jumpit), 'ok'))
  AS t(table_name, snapshot_date, rows_copied, status)"""

SCAN_BOARD_TABLES_SQL = """SELECT * FROM (VALUES
  ('saramin', (SELECT count(*) FROM saramin), 16),
  ('incruit', (SELECT count(*) FROM incruit), 19),
  ('new_wanted', (SELECT count(*) FROM new_wanted), 15),
  ('jumpit', (SELECT count(*) FROM jumpit), 19),
  ('members', (SELECT count(*) FROM members), 8),
  ('courses', (SELECT count(*) FROM courses), 4)) AS t(table_name, rows, columns)"""

_SLOTS = """slots(field, section, item, priority) AS (VALUES
  ('industry', 7, 1, 0), ('industry', 8, 1, 1), ('industry', 9, 1, 2), ('industry', 6, 1, 3),
  ('history', 7, 2, 0), ('history', 8, 2, 1), ('history', 9, 2, 2), ('history', 6, 2, 3),
  ('revenue', 7, 4, 0), ('revenue', 8, 4, 1), ('revenue', 9, 4, 2), ('revenue', 6, 4, 3),
  ('salary', 7, 6, 0), ('salary', 8, 6, 1), ('salary', 9, 6, 2), ('salary', 6, 6, 3),
  ('employee_count', 7, 12, 0), ('employee_count', 8, 12, 1), ('employee_count', 8, 9, 2),
  ('employee_count', 9, 12, 3), ('employee_count', 6, 12, 4), ('employee_count', 7, 15, 5),
  ('employee_count', 8, 15, 6), ('employee_count', 7, 13, 7), ('employee_count', 7, 9, 8),
  ('employee_count', 9, 9, 9), ('employee_count', 6, 9, 10), ('employee_count', 8, 13, 11),
  ('employee_count', 7, 10, 12),
  ('address', 3, 0, 0), ('address', 4, 0, 1), ('address', 2, 0, 2))"""

RESOLVE_COMPANY_PROFILE_SQL = f"""WITH {_SLOTS},
v AS (SELECT c.company_url, s.field, s.priority, c.value FROM company_cells c JOIN slots s USING (section, item)
      WHERE regexp_replace(coalesce(c.value, ''), '[\\s\\p{{Z}}]', '', 'g') <> ''),
b AS (SELECT company_url, field, arg_min(value, (priority, value)) AS value FROM v GROUP BY ALL),
u AS (SELECT DISTINCT company_url FROM company_cells)
SELECT u.company_url,
  max(CASE WHEN field = 'industry' AND value <> '-' THEN value END) AS industry,
  max(CASE WHEN field = 'history' AND value <> '-' THEN value END) AS history,
  max(CASE WHEN field = 'revenue' AND value <> '-' THEN value END) AS revenue,
  max(CASE WHEN field = 'salary' AND value <> '-' THEN value END) AS salary,
  max(CASE WHEN field = 'employee_count' AND value <> '-' THEN value END) AS employee_count,
  max(CASE WHEN field = 'address' AND value <> '-' THEN value END) AS address
FROM u LEFT JOIN b USING (company_url) GROUP BY u.company_url"""

# Hrefs of real anchors: scripts removed, the &amp; entity decoded.
_HREFS = """list_transform(regexp_extract_all(regexp_replace(html, '<script.*?</script>', '', 'gs'),
    '<a\\s[^>]*href="([^"]*)"', 1), lambda h: replace(h, '&amp;', '&'))"""

_LINKS = f"""lk AS (
  SELECT crawl_id, source, category_code, page_no, url AS page_url, captured_at, (p.pos - 1)::INT AS pos,
         CASE WHEN source = 'jumpit' THEN 'https://jumpit.saramin.example.com' || p.href
              WHEN starts_with(p.href, 'http') THEN p.href
              ELSE 'https://job.incruit.example.com' || p.href END AS link
  FROM (
    SELECT *, unnest(list_zip(generate_series(1, len(h)), h)) AS z FROM (
      SELECT *, CASE WHEN source = 'incruit' THEN list_filter({_HREFS}, lambda x: contains(x, 'jobdb_info/jobpost.asp'))
                     ELSE {_HREFS} END AS h
      FROM page_snapshots WHERE kind = 'listing' AND html IS NOT NULL AND source IN ('incruit', 'jumpit'))
  ) q, LATERAL (SELECT q.z[1] AS pos, q.z[2] AS href) p)"""

EXTRACT_LISTING_LINKS_SQL = f"WITH {_LINKS} SELECT crawl_id, page_url, captured_at, pos, link FROM lk"

CAP_LISTING_SQL = f"""WITH {_LINKS}
SELECT * FROM (
  SELECT crawl_id, category_code, page_no, pos, link,
         row_number() OVER (PARTITION BY crawl_id, category_code ORDER BY page_no, pos, page_url, captured_at)::INT
           AS position
  FROM lk) WHERE position <= 400"""

INGEST_COUNTS_SQL = f"""WITH {_LINKS},
c AS (SELECT crawl_id, source, page_no, count(*) AS links FROM lk GROUP BY ALL)
SELECT *, sum(links) OVER (PARTITION BY crawl_id, source ORDER BY page_no
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running FROM c"""

QUARANTINE_PAGES_SQL = """SELECT url, captured_at, crawl_id,
  CASE WHEN html IS NULL THEN 'capture_failed'
       WHEN regexp_replace(coalesce(final_url, ''), '[\\s\\p{Z}]', '', 'g') = '' THEN 'no_url'
       WHEN contains(final_url, '/error/404') THEN 'not_found'
       WHEN contains(final_url, '/inspection') THEN 'inspection'
       WHEN contains(html, '제공된 공고입니다.') THEN 'syndicated'
       WHEN NOT regexp_matches(regexp_replace(html, '<script.*?</script>', '', 'gs'), '<h1[\\s>]') THEN 'missing_title'
  END AS reason
FROM page_snapshots WHERE kind = 'detail'"""

# Company page text with runs of tags turned into one line break (these pages hold only block elements).
EXTRACT_COMPANY_FACTS_SQL = """WITH p AS (
  SELECT url, captured_at,
         trim(regexp_replace(regexp_replace(html, '<script.*?</script>', '', 'gs'), '(<[^>]+>)+', chr(30), 'g'), chr(30)) AS e,
         replace(e, chr(30), chr(10)) AS t
  FROM page_snapshots WHERE kind = 'company' AND html IS NOT NULL)
SELECT url, captured_at,
  nullif(regexp_extract(t, '업력\\n([^\\n]+)\\n', 1), '') AS history,
  nullif(regexp_extract(t, '대표주소\\n([^\\n]+)\\n', 1), '') AS address,
  nullif(regexp_extract(t, '매출액\\n([^\\n]*?원)', 1), '') AS revenue,
  nullif(regexp_extract(t, '영업이익\\n([^\\n]*?원)', 1), '') AS operating_profit,
  nullif(regexp_extract(t, '전체\\n([^\\n]*?원)', 1), '') AS salary,
  nullif(regexp_extract(t, '직원수\\n([^\\n]*?명)', 1), '') AS employee_count
FROM p"""


def _missing_sql(name: str, type_name: str) -> str:
    if type_name == "string":
        return (f"({name} IS NULL OR regexp_replace({name}, '[\\s\\p{{Z}}]', '', 'g') = ''"
                f" OR {name} IN ('-', 'NULL', 'None'))")
    if type_name == "array":
        return f"({name} IS NULL OR len({name}) = 0)"
    if type_name == "map":
        return f"({name} IS NULL OR cardinality({name}) = 0)"
    return f"({name} IS NULL)"


def _missing_rates_sql() -> str:
    from openroles import schemas

    parts = []
    for table in ("saramin", "incruit", "new_wanted", "jumpit"):
        for f in schemas.TABLES[table].fields:
            if f.name == "seq":
                continue
            parts.append(
                f"SELECT '{table}' AS source, '{f.name}' AS column_name, count(*) AS postings, "
                f"count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType.typeName())}) AS missing, "
                f"(count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType.typeName())}))::DOUBLE / count(*) AS share "
                f"FROM (SELECT DISTINCT ON (seq) * FROM {table})"
            )
    return "\nUNION ALL\n".join(parts)


# Missing values per board and column, over the declared columns of each board table.
MISSING_FIELD_RATES_SQL = _missing_rates_sql()

BUILD_POSTING_VERSIONS_SQL = f"""WITH {_UNION},
d AS (SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY source, seq) AS k FROM u) WHERE k = 1),
l AS (SELECT *, row_number() OVER o = 1 OR company IS DISTINCT FROM lag(company) OVER o
             OR title IS DISTINCT FROM lag(title) OVER o OR deadline IS DISTINCT FROM lag(deadline) OVER o
             OR experience IS DISTINCT FROM lag(experience) OVER o AS starts
      FROM d WINDOW o AS (PARTITION BY source, url ORDER BY crawled_at, seq)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY source, url ORDER BY crawled_at, seq) AS version FROM l),
g AS (SELECT source, url, version::INT AS version, arg_min(struct_pack(company, title, deadline, experience), (crawled_at, seq)) AS x,
             count(*) AS crawls, min(crawled_at) AS valid_from FROM v GROUP BY ALL)
SELECT source, url, version, x.company, x.title, x.deadline, x.experience, crawls, valid_from,
       lead(valid_from) OVER (PARTITION BY source, url ORDER BY version) AS valid_to FROM g"""


def _newest_fact(name: str) -> str:
    known = f"regexp_replace({name}, '[\\s\\p{{Z}}]', '', 'g') <> '' AND {name} NOT IN ('-', 'NULL', 'None')"
    return f"arg_max({name}, (t, b, seq)) FILTER (WHERE {known}) AS {name}"


BUILD_COMPANY_DIRECTORY_SQL = f"""WITH r AS (
  SELECT company AS c, created_at AS t, 3 AS b, seq, address, industry, company_size, NULL::VARCHAR AS history,
         NULL::VARCHAR AS revenue, NULL::VARCHAR AS employee_count, NULL::VARCHAR AS operating_profit FROM incruit
  UNION ALL SELECT company_name, date, 2, seq, address, industry, NULL, history, revenue, employee_count, NULL FROM new_wanted
  UNION ALL SELECT company_name, date, 1, seq, address, NULL, NULL, history, revenue, employee_count, operating_profit FROM jumpit
  UNION ALL SELECT company_name, crawling_time, 0, seq, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM saramin),
k AS (SELECT {company_key_sql('c')} AS company_key, * FROM r)
SELECT company_key, {', '.join(map(_newest_fact, ('address', 'industry', 'company_size', 'history', 'revenue',
                                                  'employee_count', 'operating_profit')))}
FROM k WHERE company_key <> '' GROUP BY company_key"""

SKILL_DEMAND_BY_MONTH_SQL = """WITH r AS (
  SELECT 'saramin' AS source, recruit_url AS url, job_title AS title, crawling_time AS t, string_split(keywords, '|') AS s FROM saramin
  UNION ALL SELECT 'incruit', recruit_url, job_title, created_at, string_split(keywords, ',') FROM incruit
  UNION ALL SELECT 'jumpit', recruit_url, job_title, date, tech_stack FROM jumpit),
m AS (SELECT date_trunc('month', r.t)::DATE AS month, p.profile, source, url, s FROM r, profiles p
      WHERE list_bool_or(list_transform(p.include_terms, lambda t: contains(lower(r.title), lower(t))))),
n AS (SELECT month, profile, count(DISTINCT (source, url)) AS n FROM m GROUP BY ALL),
k AS (SELECT month, profile, source, url,
             regexp_replace(lower(unnest(s)), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS skill FROM m)
SELECT month, profile, skill, count(DISTINCT (source, url)) AS postings, count(DISTINCT (source, url)) / any_value(n) AS share
FROM k JOIN n USING (month, profile) WHERE skill NOT IN ('', '-', '외') GROUP BY month, profile, skill"""


# One row per posting: its latest crawl and the time of its earliest.
_LATEST = f"""{_UNION},
latest AS (
  SELECT source, url, max_by(u, (crawled_at, seq)) AS r, min(crawled_at) AS first_seen FROM u GROUP BY source, url
)"""

_RANK = "list_position(['saramin', 'incruit', 'new_wanted', 'jumpit'], {c})"

_CLOSED = "regexp_matches(coalesce(button_text, ''), '접수마감|마감된 공고|마감된 포지션|지원마감')"

GROUP_SAME_JOBS_SQL = f"""WITH RECURSIVE {_LATEST},
k AS (
  SELECT source, url, {_RANK.format(c='source')} AS b,
         lower(regexp_replace({company_key_sql('r.company')}, '[\\s\\p{{Z}}]+', '', 'g')) AS company,
         list_sort(list_distinct(list_transform(regexp_extract_all(r.title, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS words
  FROM latest
),
t AS (
  SELECT *, dense_rank() OVER (ORDER BY company, words) AS id FROM k WHERE company <> '' AND len(words) > 0
),
d AS (SELECT DISTINCT id, company, words FROM t),
pairs AS (
  SELECT x.id AS a, y.id AS b FROM d x JOIN d y USING (company)
  WHERE x.id <> y.id AND len(list_intersect(x.words, y.words)) * 100
        >= 80 * (len(x.words) + len(y.words) - len(list_intersect(x.words, y.words)))
),
reach AS (SELECT id AS a, id AS b FROM d UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a),
placed AS (
  SELECT source, url, b, 'g' || (SELECT min(reach.b) FROM reach WHERE reach.a = t.id) AS job FROM t
  UNION ALL
  SELECT source, url, b, source || ' ' || url FROM k WHERE company IS NULL OR company = '' OR words IS NULL OR len(words) = 0
)
SELECT source, url, first_value(source) OVER w AS job_source, first_value(url) OVER w AS job_url,
       count(*) OVER (PARTITION BY job) AS postings, count(DISTINCT source) OVER (PARTITION BY job) AS boards
FROM placed WINDOW w AS (PARTITION BY job ORDER BY b, url)"""

ATTACH_PROBE_STATES_SQL = f"""WITH {_UNION},
c AS (SELECT DISTINCT source, seq, url, crawled_at FROM u),
p AS (
  SELECT url, checked_at, max_by(CASE WHEN NOT coalesce(fetch_ok, false) THEN 'failed' WHEN {_CLOSED} THEN 'closed'
                                 ELSE 'open' END, check_id) AS state
  FROM apply_checks GROUP BY url, checked_at
)
SELECT c.*, p.checked_at, p.state FROM c ASOF LEFT JOIN p ON c.url = p.url AND c.crawled_at >= p.checked_at"""

ALERT_SAVED_SEARCHES_SQL = f"""WITH {_LATEST},
f AS (SELECT first_seen, unnest(r) FROM latest),
o AS (SELECT * FROM f WHERE {_OPEN} AND coalesce({_ENTRY}, false) AND title IS NOT NULL AND company IS NOT NULL),
s AS (
  SELECT search_id, email, last_alert_at,
         list_filter(include_terms, lambda t: t <> '') AS wanted, list_filter(stop_terms, lambda t: t <> '') AS stops
  FROM saved_searches
)
SELECT search_id, email, source, seq, company, title, url, deadline, crawled_at,
       row_number() OVER (PARTITION BY search_id ORDER BY crawled_at DESC, {_RANK.format(c='source')}, seq) AS pos
FROM o, s
WHERE (last_alert_at IS NULL OR first_seen > last_alert_at)
  AND coalesce(list_bool_or(list_transform(wanted, lambda t: contains(lower(title), lower(t)))), false)
  AND NOT coalesce(list_bool_or(list_transform(stops,
        lambda t: contains(lower(title), lower(t)) OR contains(lower(company), lower(t)))), false)
QUALIFY pos <= 20"""

ESTIMATE_POSTING_LIFETIMES_SQL = f"""WITH {_LATEST},
m AS (
  SELECT l.source, l.url, first_seen, min(checked_at) FILTER ({_CLOSED}) AS closed_at, max(checked_at) AS last_at
  FROM latest l JOIN apply_checks c ON c.url = l.url AND c.fetch_ok AND checked_at >= first_seen
  GROUP BY ALL
),
d AS (SELECT source, closed_at, date_sub('day', first_seen, coalesce(closed_at, last_at)) AS day FROM m),
n AS (SELECT source, day, count(*) AS ended, count(closed_at) AS closed FROM d GROUP BY ALL),
k AS (SELECT *, sum(ended) OVER (PARTITION BY source ORDER BY day DESC) AS at_risk FROM n)
SELECT source, day, at_risk::BIGINT AS at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY source ORDER BY day) AS open_share
FROM k QUALIFY closed > 0"""
