"""Reference SQL (DuckDB) for the corpus and document-term queries.

Tokens follow the vectoriser rule: maximal runs of Unicode letters, digits
and underscore; kept when made of two or more ASCII letters; lower-cased;
stop words removed.
"""

from fieldwork.functions.text import ENGLISH_STOP_WORDS

_STOPS = ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS)
# a complete literal {"code": "name", ...} and the value of each pair
_PAIR = r'"[^"\\]*"\s*:\s*"[^"\\]*"'
_MAP_LITERAL = r"^\s*\{\s*(" + _PAIR + r"(\s*,\s*" + _PAIR + r")*)?\s*\}\s*$"
_MAP_VALUE = r'"[^"\\]*"\s*:\s*"([^"\\]*)"'

CORPUS_CTE = """
docs AS (SELECT DISTINCT wikipedia_movie_id, plot_text FROM plot_summaries
         WHERE plot_text IS NOT NULL AND length(plot_text) >= 200)
"""

TOKENS_CTE = f"""
words AS (SELECT wikipedia_movie_id, unnest(regexp_extract_all(plot_text, '[\\p{{L}}\\p{{N}}_]+')) AS w FROM docs),
tokens AS (SELECT wikipedia_movie_id, lower(w) AS term FROM words
           WHERE regexp_full_match(w, '[a-zA-Z]{{2,}}') AND lower(w) NOT IN ({_STOPS}))
"""

DTM_CTE = f"""
{CORPUS_CTE}, {TOKENS_CTE},
counts AS (SELECT wikipedia_movie_id, term, count(*) AS n FROM tokens GROUP BY wikipedia_movie_id, term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, doc_freq
          FROM (SELECT term, count(*) AS doc_freq FROM counts GROUP BY term HAVING count(*) >= 5)),
dtm AS (SELECT c.wikipedia_movie_id, c.term, v.term_index, c.n FROM counts c JOIN vocab v ON c.term = v.term)
"""

DTM_SQL = f"WITH {DTM_CTE} SELECT wikipedia_movie_id, term, term_index, n FROM dtm"

TERM_TOTALS_SQL = f"""
WITH {DTM_CTE}
SELECT term, sum(n)::BIGINT AS total_count, count(*) AS doc_freq FROM dtm GROUP BY term
"""

TOP_TERMS_SQL = f"""
WITH t AS ({TERM_TOTALS_SQL})
SELECT row_number() OVER (ORDER BY total_count DESC, term)::INTEGER AS rank, term, total_count
FROM t ORDER BY total_count DESC, term LIMIT 15
"""

TFIDF_SQL = f"""
WITH {DTM_CTE},
df AS (SELECT term, count(*) AS doc_freq FROM dtm GROUP BY term)
SELECT d.wikipedia_movie_id, d.term, d.n, d.n * ln((SELECT count(*) FROM docs) / df.doc_freq) AS tfidf
FROM dtm d JOIN df ON d.term = df.term
"""

_LABEL = f"""
CASE WHEN NOT regexp_matches(genres_raw, '{_MAP_LITERAL}') OR genres_raw IS NULL THEN 'other'
     WHEN contains(lower(array_to_string(regexp_extract_all(genres_raw, '{_MAP_VALUE}', 1), ' ')), 'action') THEN 'action'
     WHEN contains(lower(array_to_string(regexp_extract_all(genres_raw, '{_MAP_VALUE}', 1), ' ')), 'comedy') THEN 'comedy'
     WHEN contains(lower(array_to_string(regexp_extract_all(genres_raw, '{_MAP_VALUE}', 1), ' ')), 'drama') THEN 'drama'
     WHEN contains(lower(array_to_string(regexp_extract_all(genres_raw, '{_MAP_VALUE}', 1), ' ')), 'horror') THEN 'horror'
     ELSE 'other' END
"""

TOPIC_LABEL_SQL = f"""
SELECT wikipedia_movie_id, {_LABEL} AS true_topic,
       CASE WHEN {_LABEL} = 'action' THEN 1 ELSE 0 END AS y_outcome
FROM movie_meta
"""

PARSE_MAP_VALUES_SQL = f"""
SELECT wikipedia_movie_id,
       CASE WHEN regexp_matches(genres_raw, '{_MAP_LITERAL}') THEN regexp_extract_all(genres_raw, '{_MAP_VALUE}', 1) END
         AS genres,
       CASE WHEN regexp_matches(genres_raw, '{_MAP_LITERAL}')
            THEN len(regexp_extract_all(genres_raw, '{_MAP_VALUE}', 1)) END::INTEGER AS n_genres
FROM movie_meta
"""

TOPK_TERMS_PER_GROUP_SQL = f"""
WITH {DTM_CTE},
labels AS ({TOPIC_LABEL_SQL}),
w AS (SELECT coalesce(l.true_topic, 'other') AS true_topic, d.term, sum(d.n)::BIGINT AS weight
      FROM dtm d LEFT JOIN labels l ON d.wikipedia_movie_id = l.wikipedia_movie_id GROUP BY 1, 2),
r AS (SELECT true_topic, row_number() OVER (PARTITION BY true_topic ORDER BY weight DESC, term)::INTEGER AS rank,
             term, weight FROM w)
SELECT * FROM r WHERE rank <= 10
"""

_TOPIC_COUNTS = f"""
{CORPUS_CTE}, {TOKENS_CTE},
labels AS ({TOPIC_LABEL_SQL}),
tc AS (SELECT coalesce(l.true_topic, 'other') AS topic, t.term, count(*) AS count
       FROM tokens t LEFT JOIN labels l ON t.wikipedia_movie_id = l.wikipedia_movie_id GROUP BY 1, 2)
"""

CLASS_TFIDF_SQL = f"""
WITH {_TOPIC_COUNTS},
tot AS (SELECT topic, sum(count) AS tt FROM tc GROUP BY topic),
f AS (SELECT term, sum(count) AS ft FROM tc GROUP BY term)
SELECT tc.topic, tc.term, tc.count / tot.tt AS tf,
       tc.count / tot.tt * ln(1 + (SELECT avg(tt) FROM tot) / f.ft) AS weight
FROM tc JOIN tot ON tc.topic = tot.topic JOIN f ON tc.term = f.term
"""

TOPIC_RELEVANCE_SQL = f"""
WITH {_TOPIC_COUNTS},
tot AS (SELECT topic, sum(count) AS tt FROM tc GROUP BY topic),
f AS (SELECT term, sum(count) AS ft FROM tc GROUP BY term),
s AS (
  SELECT tc.topic, tc.term, tc.count / tot.tt AS p_tw,
         (tc.count / tot.tt) / (f.ft / (SELECT sum(count) FROM tc)) AS lift
  FROM tc JOIN tot ON tc.topic = tot.topic JOIN f ON tc.term = f.term
)
SELECT topic, term, p_tw, lift, 0.6 * ln(p_tw) + 0.4 * ln(lift) AS relevance,
       row_number() OVER (PARTITION BY topic ORDER BY round(0.6 * ln(p_tw) + 0.4 * ln(lift), 10) DESC, term)::INTEGER
         AS rank
FROM s
"""

MIN_LENGTH_DOCS_SQL = """
SELECT wikipedia_movie_id, length(plot_text)::INTEGER AS text_len FROM plot_summaries
WHERE plot_text IS NOT NULL AND length(plot_text) >= 200
"""

LEFT_JOIN_ENRICH_SQL = """
SELECT p.wikipedia_movie_id, regexp_replace(m.movie_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS movie_name, m.release_date, length(p.plot_text)::INTEGER AS text_len
FROM plot_summaries p LEFT JOIN movie_meta m ON p.wikipedia_movie_id = m.wikipedia_movie_id
"""

RELEASE_YEAR_SQL = """
WITH p AS (
  SELECT wikipedia_movie_id, release_date,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}') THEN 'year'
              WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN 'month'
              WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day' END AS precision
  FROM movie_meta
)
SELECT wikipedia_movie_id, CASE WHEN precision IS NOT NULL THEN substr(release_date, 1, 4)::INTEGER END AS release_year,
       precision, CASE WHEN precision = 'day' THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS release_day
FROM p
"""

TERM_TRENDS_SQL = f"""
WITH {DTM_CTE},
years AS (SELECT wikipedia_movie_id, release_year FROM ({RELEASE_YEAR_SQL})),
rates AS (
  SELECT release_year // 10 * 10 AS decade, term, sum(n) AS n, count(*) AS n_documents,
         1e6 * sum(n) / sum(sum(n)) OVER (PARTITION BY decade) AS per_million
  FROM dtm JOIN years USING (wikipedia_movie_id) WHERE release_year IS NOT NULL GROUP BY decade, term
)
SELECT r.*, CASE WHEN r.decade - 10 IN (SELECT decade FROM rates) THEN r.per_million - coalesce(b.per_million, 0) END AS rate_change
FROM rates r LEFT JOIN rates b ON b.decade = r.decade - 10 AND b.term = r.term
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {CORPUS_CTE},
k AS (SELECT DISTINCT wikipedia_movie_id FROM docs),
r AS (SELECT wikipedia_movie_id,
             row_number() OVER (ORDER BY md5('42:' || wikipedia_movie_id::VARCHAR), wikipedia_movie_id) AS rk,
             count(*) OVER () AS n
      FROM k)
SELECT wikipedia_movie_id, CASE WHEN rk <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

# score vectors: 0-based position of the largest non-NaN element, smallest position on ties
DOMINANT_TOPIC_SQL = """
WITH e AS (
  SELECT vec_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding)::DOUBLE AS v FROM embeddings
),
r AS (
  SELECT vec_id, pos, v, row_number() OVER (PARTITION BY vec_id ORDER BY v DESC, pos) AS rk
  FROM e WHERE v IS NOT NULL AND NOT isnan(v)
)
SELECT x.vec_id, (r.pos - 1)::INTEGER AS dominant, r.v AS max_value
FROM embeddings x LEFT JOIN r ON r.vec_id = x.vec_id AND r.rk = 1
"""

TOPIC_COUNTS_SQL = f"""
WITH d AS ({DOMINANT_TOPIC_SQL})
SELECT dominant, count(*) AS n_docs, count(*)::DOUBLE / (SELECT count(*) FROM embeddings) AS share
FROM d GROUP BY dominant
"""

# the n smallest digests md5('123:' || id || ':' || text || ':' || copy number); all rows when at most n
SAMPLE_N_SQL = """
WITH c AS (
  SELECT wikipedia_movie_id, plot_text, count(*) AS m FROM plot_summaries GROUP BY wikipedia_movie_id, plot_text
),
e AS (SELECT wikipedia_movie_id, plot_text, unnest(range(1, m + 1)) AS k FROM c),
h AS (
  SELECT wikipedia_movie_id, plot_text,
         md5(concat_ws(':', '123', coalesce(CAST(wikipedia_movie_id AS VARCHAR), chr(0)),
                       coalesce(plot_text, chr(0)), CAST(k AS VARCHAR))) AS digest
  FROM e
)
SELECT wikipedia_movie_id, plot_text FROM h ORDER BY digest LIMIT 800
"""

# distinct plots + metadata, at least 200 characters, labelled, the 800 smallest digests
# md5('123:' || every column || ':' || copy number), numbered by (wikipedia_movie_id, text)
CORPUS_BUILD_SQL = f"""
WITH p AS (SELECT DISTINCT wikipedia_movie_id, plot_text FROM plot_summaries),
j AS (
  SELECT p.wikipedia_movie_id, m.movie_name, m.release_date, p.plot_text AS text, m.genres_raw
  FROM p LEFT JOIN movie_meta m ON m.wikipedia_movie_id = p.wikipedia_movie_id
  WHERE p.plot_text IS NOT NULL AND length(p.plot_text) >= 200
),
labels AS ({TOPIC_LABEL_SQL}),
l AS (
  SELECT j.wikipedia_movie_id, j.movie_name, j.release_date, j.text,
         CASE WHEN j.genres_raw IS NULL THEN 'other' ELSE labels.true_topic END AS true_topic,
         CASE WHEN j.genres_raw IS NULL THEN 0 ELSE labels.y_outcome END AS y_outcome
  FROM j LEFT JOIN labels ON labels.wikipedia_movie_id = j.wikipedia_movie_id
),
c AS (
  SELECT wikipedia_movie_id, movie_name, release_date, text, true_topic, y_outcome, count(*) AS m
  FROM l GROUP BY ALL
),
e AS (SELECT * EXCLUDE (m), unnest(range(1, m + 1)) AS k FROM c),
s AS (
  SELECT * FROM e
  ORDER BY md5(concat_ws(':', '123',
      coalesce(CAST(wikipedia_movie_id AS VARCHAR), chr(0)), coalesce(movie_name, chr(0)),
      coalesce(release_date, chr(0)), coalesce(text, chr(0)), coalesce(true_topic, chr(0)),
      coalesce(CAST(y_outcome AS VARCHAR), chr(0)), CAST(k AS VARCHAR)))
  LIMIT 800
)
SELECT row_number() OVER (ORDER BY wikipedia_movie_id, text)::INTEGER AS doc_id,
       wikipedia_movie_id, movie_name, release_date, text, true_topic, y_outcome::INTEGER AS y_outcome
FROM s
"""

TOPIC_SIMILARITY_SQL = f"""
WITH w AS ({CLASS_TFIDF_SQL}),
t AS (SELECT DISTINCT topic FROM w),
nrm AS (SELECT topic, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY topic),
d AS (
  SELECT a.topic AS topic_a, b.topic AS topic_b, sum(a.weight * b.weight) AS dot
  FROM w a JOIN w b ON a.term = b.term GROUP BY 1, 2
)
SELECT ta.topic AS topic_a, tb.topic AS topic_b,
       CASE WHEN na.norm > 0 AND nb.norm > 0 THEN coalesce(d.dot, 0) / (na.norm * nb.norm) END AS cosine
FROM t ta CROSS JOIN t tb
JOIN nrm na ON na.topic = ta.topic JOIN nrm nb ON nb.topic = tb.topic
LEFT JOIN d ON d.topic_a = ta.topic AND d.topic_b = tb.topic
"""

TOPIC_INFO_SQL = f"""
WITH {_TOPIC_COUNTS},
tot AS (SELECT topic, sum(count) AS tt FROM tc GROUP BY topic),
f AS (SELECT term, sum(count) AS ft FROM tc GROUP BY term),
w AS (
  SELECT tc.topic, tc.term, tc.count / tot.tt * ln(1 + (SELECT avg(tt) FROM tot) / f.ft) AS weight
  FROM tc JOIN tot ON tc.topic = tot.topic JOIN f ON tc.term = f.term
),
r AS (SELECT topic, term, row_number() OVER (PARTITION BY topic ORDER BY round(weight, 12) DESC, term) AS rk FROM w),
top_words AS (SELECT topic, list(term ORDER BY rk) AS words FROM r WHERE rk <= 4 GROUP BY topic),
assigned AS (
  SELECT coalesce(l.true_topic, 'other') AS topic FROM docs d LEFT JOIN labels l ON l.wikipedia_movie_id = d.wikipedia_movie_id
),
sizes AS (SELECT topic, count(*) AS count FROM assigned GROUP BY topic),
kept AS (
  SELECT s.topic, s.count, coalesce(tw.words, []::VARCHAR[]) AS words
  FROM sizes s LEFT JOIN top_words tw ON tw.topic = s.topic WHERE s.topic <> 'other'
)
SELECT topic, count, topic || '_' || array_to_string(words, '_') AS name, words,
       (SELECT count(*) FROM kept)::INTEGER AS n_topics,
       (SELECT count(*) FILTER (WHERE topic = 'other') FROM assigned)::DOUBLE / (SELECT count(*) FROM assigned)
         AS outlier_share
FROM kept
"""
