"""Reference SQL (DuckDB, RE2 regex) for the contact-line pattern queries.

Only patterns that mean the same in Java and RE2 have a twin here (no
look-arounds or back-references).
"""

REGEX_DETECT_SQL = """
SELECT line_no, '^Call' AS pattern, regexp_matches(text, '^Call') AS hit FROM contact_lines
UNION ALL
SELECT line_no, 'edu$', regexp_matches(text, 'edu$') FROM contact_lines
"""

REGEX_EXTRACT_ALL_SQL = r"""
SELECT line_no, regexp_extract_all(text, '\d+') AS matches, len(regexp_extract_all(text, '\d+')) AS n
FROM contact_lines
"""

REGEX_FIRST_SQL = r"""
SELECT line_no, regexp_extract(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+', 0) AS first FROM contact_lines
"""

PASSWORD_STRENGTH_SQL = r"""
WITH c AS (SELECT line_no, regexp_extract(text, 'pw: (\S*)', 1) AS candidate FROM contact_lines
           WHERE contains(text, 'pw: '))
SELECT line_no, candidate,
       length(candidate) >= 8 AND regexp_matches(candidate, '[A-Z]') AND regexp_matches(candidate, '[a-z]')
       AND regexp_matches(candidate, '[0-9]') AND regexp_matches(candidate, '[@$!%*?&]')
       AND regexp_full_match(candidate, '[A-Za-z0-9@$!%*?&]+') AS strong
FROM c
"""

VALIDATE_EMAIL_SQL = r"""
WITH t AS (
  SELECT line_no, list_filter(string_split_regex(text, '\s+'), lambda x: x <> '') AS toks FROM contact_lines
),
e AS (SELECT line_no, generate_subscripts(toks, 1) AS position, unnest(toks) AS raw FROM t)
SELECT line_no, position::INTEGER AS position, regexp_replace(raw, '[,;.]+$', '') AS token,
       regexp_matches(lower(regexp_replace(raw, '[,;.]+$', '')), '^[A-Za-z0-9_.]+@[A-Za-z0-9_.]+\.[A-Za-z0-9_]+$')
         AS valid
FROM e WHERE contains(raw, '@') OR contains(raw, '.at.')
"""
