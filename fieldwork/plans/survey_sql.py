"""Reference SQL (DuckDB) for the survey cleaning queries."""

# a plain decimal number after trimming: sign, digits, optional fraction and exponent
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

COERCE_NUMERIC_SQL = f"""
SELECT id, income,
       CASE WHEN regexp_matches(trim(income), '{_NUMBER}') THEN trim(income)::DOUBLE END AS income_num,
       CASE WHEN income IS NOT NULL AND NOT regexp_matches(trim(income), '{_NUMBER}')
            THEN 1 ELSE 0 END AS is_bad
FROM survey_income
"""

FINITE_LOG_SQL = f"""
WITH p AS (SELECT id, CASE WHEN regexp_matches(trim(income), '{_NUMBER}') THEN trim(income)::DOUBLE END AS income_num
           FROM survey_income)
SELECT id, income_num, ln(income_num) AS log_income FROM p WHERE income_num > 0 AND isfinite(income_num)
"""

DROP_MISSING_SQL = """
SELECT id, education, age, sex, income FROM survey_income
WHERE education IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND income IS NOT NULL
"""
