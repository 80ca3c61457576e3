"""Reference SQL (DuckDB) for the citation queries over nested scholar records."""

from fieldwork.functions.text import ENGLISH_STOP_WORDS

CITATION_SERIES_SQL = """
WITH e AS (SELECT author_id, name, unnest(cites_per_year) AS c FROM scholar_records)
SELECT author_id, name, c.year AS year, c.cites AS cites FROM e WHERE c.year IS NOT NULL
"""

MEDIAN_PER_KEY_SQL = f"""
WITH s AS ({CITATION_SERIES_SQL})
SELECT author_id, median(cites::DOUBLE) AS median_cites FROM s GROUP BY author_id
"""

MEDIAN_ZERO_FILLED_SQL = f"""
WITH s AS ({CITATION_SERIES_SQL}),
spine AS (SELECT range::INTEGER AS year FROM range((SELECT min(year) FROM s), (SELECT max(year) FROM s) + 1)),
a AS (SELECT DISTINCT author_id FROM s),
filled AS (
  SELECT a.author_id, coalesce(s.cites, 0)::DOUBLE AS cites
  FROM a CROSS JOIN spine LEFT JOIN s ON s.author_id = a.author_id AND s.year = spine.year
)
SELECT author_id, (SELECT count(*) FROM spine)::INTEGER AS n_years, median(cites) AS median_cites
FROM filled GROUP BY author_id
"""

H_INDEX_SQL = """
WITH p AS (
  SELECT author_id, hindex, i10index, coalesce(u.p.num_citations, 0) AS c
  FROM scholar_records, LATERAL (SELECT unnest(publications) AS p) u
),
r AS (SELECT author_id, hindex, i10index, c, row_number() OVER (PARTITION BY author_id ORDER BY c DESC) AS rk FROM p),
agg AS (
  SELECT author_id, any_value(hindex) AS hindex, any_value(i10index) AS i10index, count(*)::INTEGER AS n_pubs,
         sum(c)::BIGINT AS pub_cites, count(*) FILTER (WHERE c >= rk)::INTEGER AS h,
         count(*) FILTER (WHERE c >= 10)::INTEGER AS i10
  FROM r GROUP BY author_id
)
SELECT s.author_id, coalesce(agg.n_pubs, 0) AS n_pubs, coalesce(agg.pub_cites, 0) AS pub_cites,
       coalesce(agg.h, 0) AS h, coalesce(agg.i10, 0) AS i10,
       CASE WHEN coalesce(agg.h, 0) = s.hindex AND coalesce(agg.i10, 0) = s.i10index THEN 1 ELSE 0 END
         AS matches_service
FROM scholar_records s LEFT JOIN agg ON agg.author_id = s.author_id
"""

FLATTEN_RECORDS_SQL = """
WITH e AS (
  SELECT author_id, generate_subscripts(publications, 1) AS position, unnest(publications) AS p
  FROM scholar_records
)
SELECT author_id, position::INTEGER AS position, p.bib.title AS bib_title, p.bib.pub_year AS bib_pub_year,
       p.num_citations AS num_citations
FROM e
"""

FIRST_N_PER_KEY_SQL = f"""
WITH f AS ({FLATTEN_RECORDS_SQL})
SELECT author_id, position, bib_title AS title,
       CASE WHEN regexp_full_match(bib_pub_year, '[0-9]{{4}}') THEN bib_pub_year::INTEGER END AS pub_year
FROM f WHERE position <= 5
"""

CITATION_REPORT_SQL = """
WITH e AS (SELECT author_id, unnest(cites_per_year) AS c FROM scholar_records),
s AS (SELECT author_id, c.year AS year, c.cites AS cites FROM e),
agg AS (
  SELECT author_id, count(*)::INTEGER AS years_observed, sum(cites)::BIGINT AS total_cites,
         median(cites::DOUBLE) AS median_cites, min(year) AS first_year, max(year) AS last_year
  FROM s GROUP BY author_id
),
spine AS (
  SELECT author_id, unnest(range(first_year, last_year + 1))::INTEGER AS year FROM agg
  WHERE first_year IS NOT NULL
),
zf AS (
  SELECT sp.author_id, median(coalesce(s.cites, 0)::DOUBLE) AS median_zero_filled
  FROM spine sp LEFT JOIN s ON s.author_id = sp.author_id AND s.year = sp.year
  GROUP BY sp.author_id
)
SELECT r.author_id, r.name, coalesce(a.years_observed, 0) AS years_observed,
       coalesce(a.total_cites, 0) AS total_cites, a.median_cites, zf.median_zero_filled,
       a.first_year, a.last_year
FROM scholar_records r LEFT JOIN agg a ON a.author_id = r.author_id LEFT JOIN zf ON zf.author_id = r.author_id
"""

PIVOT_SERIES_SQL = f"""
WITH e AS (SELECT author_id, unnest(cites_per_year) AS c FROM scholar_records),
t AS (
  SELECT r.author_id, coalesce(sum(e.c.cites), 0) AS total
  FROM scholar_records r LEFT JOIN e ON e.author_id = r.author_id GROUP BY r.author_id
),
top AS (SELECT author_id, row_number() OVER (ORDER BY total DESC, author_id) AS slot FROM t QUALIFY slot <= 5),
s AS ({CITATION_SERIES_SQL})
SELECT s.year,
       max(s.cites) FILTER (WHERE top.slot = 1) AS a1, max(s.cites) FILTER (WHERE top.slot = 2) AS a2,
       max(s.cites) FILTER (WHERE top.slot = 3) AS a3, max(s.cites) FILTER (WHERE top.slot = 4) AS a4,
       max(s.cites) FILTER (WHERE top.slot = 5) AS a5
FROM s JOIN top ON top.author_id = s.author_id
GROUP BY s.year
"""

_STOPS = ", ".join(f"'{word}'" for word in ENGLISH_STOP_WORDS)

PUBLICATION_KEYWORDS_SQL = f"""
WITH titles AS (
  SELECT author_id, u.i, u.p.bib.title AS title
  FROM scholar_records, LATERAL (SELECT unnest(publications) AS p, generate_subscripts(publications, 1) AS i) u
),
words AS (SELECT author_id, i, unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{N}}_]+')) AS word FROM titles),
kept AS (
  SELECT DISTINCT author_id, i, lower(word) AS keyword FROM words
  WHERE regexp_full_match(word, '[a-zA-Z]{{2,}}') AND lower(word) NOT IN ({_STOPS})
),
counts AS (SELECT author_id, keyword, count(*) AS n_titles FROM kept GROUP BY ALL),
shared AS (SELECT keyword, count(DISTINCT author_id) AS n_scholars FROM kept GROUP BY keyword)
SELECT author_id, keyword, n_titles, n_scholars,
       row_number() OVER (PARTITION BY author_id ORDER BY n_titles DESC, keyword) AS keyword_rank
FROM counts JOIN shared USING (keyword) QUALIFY keyword_rank <= 10
"""
