"""Shared SQL building blocks for the plain-SQL statements of the queries.

The queries themselves are DataFrame plans; these statements restate what
several of them return in portable SQL (DuckDB dialect, tables registered under
their own names), for use as independent checks.  ``LINES_PRELUDE`` defines:

* ``idl`` / ``prl`` -- identity / profile data lines, once per line, CR removed
* ``idv`` -- non-blank identity lines with fields ``f`` and ``is_valid``
* ``pru`` -- usable profile lines (seven or more fields) with fields ``f``
* ``prf`` -- the first usable profile line of each id
* ``joined`` -- valid identity lines joined to their first profile
"""

EMAIL_FULL_MATCH_SQL = r"[A-Za-z0-9_]+([.-][A-Za-z0-9_]+)*@[A-Za-z0-9_]+([.-][A-Za-z0-9_]+)*\.[A-Za-z0-9_]{2,3}"

_TEXT = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

LINES_PRELUDE = f"""
WITH
idl AS (SELECT DISTINCT line_id, src_file, line_no, landed_at, {_TEXT} AS text
        FROM identity_lines WHERE line_no > 0),
idv AS (SELECT line_id, src_file, line_no, landed_at, text, f,
               coalesce(len(f) >= 6 AND regexp_full_match(f[4], '{EMAIL_FULL_MATCH_SQL}'), false) AS is_valid
        FROM (SELECT *, string_split(text, ',') AS f FROM idl WHERE text <> '')),
prl AS (SELECT DISTINCT line_id, src_file, line_no, landed_at, {_TEXT} AS text
        FROM profile_lines WHERE line_no > 0),
pru AS (SELECT * FROM (SELECT *, string_split(text, ',') AS f FROM prl) WHERE len(f) >= 7),
prf AS (SELECT f[1] AS myid, line_id, f[2] AS sex, f[3] AS tier, f[4] AS lastcontact, f[5] AS pets,
               f[6] AS attr1, f[7] AS attr2
        FROM pru
        QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY landed_at, src_file, line_no, line_id) = 1),
joined AS (SELECT v.line_id, v.f[1] AS myid, v.f[2] AS name, v.f[3] AS lastname, v.f[4] AS email,
                  v.f[5] AS engagement, CASE WHEN p.myid IS NULL THEN v.f[6] ELSE p.attr1 END AS attr1,
                  p.sex, p.tier, p.lastcontact, p.pets, p.attr2
           FROM idv v LEFT JOIN prf p ON v.f[1] = p.myid
           WHERE v.is_valid)
"""

# Profile lines per id (usable lines, once per line).
PROFILE_COUNTS_CTE = ", pcount AS (SELECT f[1] AS myid, count(*) AS n FROM pru GROUP BY f[1])"
