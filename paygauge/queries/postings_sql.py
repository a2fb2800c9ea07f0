"""DuckDB SQL equivalents of the job posting reports."""

from paygauge.queries.preparation_sql import (
    CLEAN_ROWS,
    CLEANING_RULES,
    CUTOFF,
    IS_VALID,
    POSTINGS_WITH_STATUS,
    LABEL_CODES,
    NO_CUTOFF,
    EXCHANGE_RATE,
    RAW_ROWS,
    STOP_LIST,
    dated_clean_rows_sql,
    raw_rows_sql,
    with_salary,
)

_STEPS = ["raw", *CLEANING_RULES]
_RULE_RESULTS = ", ".join(
    f"{rule.replace('{}', input_col)} AS {name}"
    for input_col, (name, rule) in zip(_STEPS, CLEANING_RULES.items())
)

VOCABULARY_COVERAGE = f"""
WITH occurring AS (
    SELECT feature, label, count(*) AS row_count, count(DISTINCT id) AS postings
    FROM ({RAW_ROWS}) UNPIVOT INCLUDE NULLS (label FOR feature IN (experience, employment, role))
    GROUP BY ALL
)
SELECT feature, label, code, coalesce(row_count, 0) AS row_count, coalesce(postings, 0) AS postings
FROM occurring FULL JOIN ({LABEL_CODES}) USING (feature, label)
"""

STAGE_COUNTS = f"""
WITH dated AS (FROM ({POSTINGS_WITH_STATUS}) WHERE date < {CUTOFF}),
     raw AS ({with_salary(RAW_ROWS)}),
     clean AS ({CLEAN_ROWS})
SELECT 1 AS stage_no, 'source' AS stage, count(*) AS row_count, count(DISTINCT id) AS postings FROM vacancy
UNION ALL SELECT 2, 'dated', count(*), count(DISTINCT id) FROM dated
UNION ALL SELECT 3, 'salaried', count(*), count(DISTINCT id) FROM dated WHERE salary IS NOT NULL
UNION ALL SELECT 4, 'raw', count(*), count(DISTINCT id) FROM raw
UNION ALL SELECT 5, 'converted', count(*), count(DISTINCT id) FROM raw WHERE status = 'ok'
UNION ALL SELECT 6, 'clean', count(*), count(DISTINCT id) FROM clean
UNION ALL SELECT 7, 'valid', count(*), count(DISTINCT id) FROM clean WHERE {IS_VALID}
"""

REJECTED_POSTINGS = f"""
SELECT id, published_at, salary,
       CASE WHEN date IS NULL THEN 'bad_date' WHEN date >= {CUTOFF} THEN 'not_before_cutoff'
            WHEN status != 'ok' THEN status WHEN amount <= 400 THEN 'too_low' ELSE 'too_high' END AS reason
FROM ({POSTINGS_WITH_STATUS}) ANTI JOIN ({CLEAN_ROWS}) USING (id)
"""

CLEANING_TRACE = f"""
SELECT id, field, raw, {_RULE_RESULTS}
FROM (FROM vacancy UNPIVOT INCLUDE NULLS (raw FOR field IN (description, title))), {STOP_LIST}
"""

CLEANING_EFFECTS = f"""
WITH steps AS (SELECT field, [{", ".join(_STEPS)}] AS texts FROM ({CLEANING_TRACE}))
SELECT field, rule_no::INT AS rule_no,
       count(*) FILTER (texts[rule_no] != texts[rule_no + 1]) AS changed_texts,
       count(*) FILTER (texts[rule_no] != '' AND texts[rule_no + 1] = '') AS emptied_texts,
       coalesce(sum(length(texts[rule_no])), 0)::BIGINT AS chars_before,
       coalesce(sum(length(texts[rule_no + 1])), 0)::BIGINT AS chars_after
FROM range(1, 8) rules(rule_no), (VALUES ('title'), ('description')) fields(field) LEFT JOIN steps USING (field)
GROUP BY field, rule_no
"""

ROLE_LINK_AUDIT = """
WITH linked AS (
    SELECT vacancy_id AS id, count(*) AS total, count(DISTINCT [role_id]) AS different, count(name) AS named
    FROM vacancy_roles LEFT JOIN job_role ON job_role.id = role_id
    WHERE vacancy_id IS NOT NULL
    GROUP BY vacancy_id
)
SELECT id, vacancy.id IS NOT NULL AS has_posting, coalesce(total, 0) AS links,
       coalesce(total - different, 0) AS repeated_links, coalesce(total - named, 0) AS nameless_links
FROM vacancy FULL JOIN linked USING (id)
WHERE NOT has_posting OR links = 0 OR repeated_links > 0 OR nameless_links > 0
"""


def with_decile(source_sql: str, column: str, group: str = "true") -> str:
    """Return SQL that adds ``salary_bin``, the number of the group's interior decile boundaries below the value.

    A value exceeds an interpolated boundary if and only if it exceeds the lower interpolation endpoint,
    so no interpolation is needed.
    """
    return f"""
WITH binned AS (SELECT *, {group} AS bin_group FROM ({source_sql})),
     sorted AS (SELECT bin_group, list({column} ORDER BY {column}) AS all_values FROM binned GROUP BY bin_group),
     edges AS (SELECT bin_group, [all_values[(len(all_values) - 1) * k // 10 + 1] FOR k IN range(1, 10)] AS below
               FROM sorted)
SELECT * EXCLUDE (bin_group, below), len(list_filter(below, lambda edge: edge < {column}))::INT AS salary_bin
FROM binned JOIN edges USING (bin_group)
"""


BINNED_CLEAN_ROWS = with_decile(
    f"SELECT id, role_id, salary FROM ({CLEAN_ROWS})", "salary"
)
BINNED_POSTINGS = with_decile(
    f"SELECT id, salary, count(*) AS row_count FROM ({CLEAN_ROWS}) GROUP BY ALL",
    "salary",
)

SALARY_DECILES = f"""
SELECT number::INT AS salary_bin, edges[number + 1] AS lower_edge, edges[number + 2] AS upper_edge,
       coalesce(sizes[number::INT], 0)::BIGINT AS row_count
FROM range(10) bins(number),
     (SELECT quantile_cont(salary, [0, .1, .2, .3, .4, .5, .6, .7, .8, .9, 1]) AS edges,
             histogram(salary_bin) AS sizes
      FROM ({BINNED_CLEAN_ROWS}) HAVING count(*) > 0)
"""

SALARY_BY_ROLE_EXPERIENCE = f"""
SELECT role, experience, (SELECT labels FROM feature_labels WHERE feature = 'role')[role + 1] AS role_name,
       count(*) AS postings, avg(salary) AS mean_salary, quantile_cont(salary, 0.25) AS p25,
       quantile_cont(salary, 0.5) AS median, quantile_cont(salary, 0.75) AS p75
FROM (SELECT DISTINCT id, role, experience, salary FROM ({CLEAN_ROWS}))
WHERE role IS NOT NULL AND experience IS NOT NULL
GROUP BY role, experience
"""

MONTHLY_ROLE_SALARIES = f"""
SELECT date_trunc('month', date)::DATE AS month, role, list(salary) AS salaries
FROM (SELECT DISTINCT id, date, role, salary FROM ({dated_clean_rows_sql(cutoff=NO_CUTOFF)}) WHERE role IS NOT NULL)
GROUP BY ALL
"""

CURRENCY_PROFILE = f"""
SELECT currency, {EXCHANGE_RATE} AS rate, count(*) AS postings, count(*) FILTER (low != high) AS ranges,
       count(*) FILTER (amount <= 400) AS too_low, count(*) FILTER (in_range) AS kept,
       count(*) FILTER (amount >= 10000) AS too_high, median(amount) AS median_salary
FROM ({POSTINGS_WITH_STATUS})
WHERE status IN ('ok', 'unknown_currency')
GROUP BY currency
"""

WORD_SALARY_SIGNAL = f"""
WITH postings AS (SELECT DISTINCT id, concat_ws(' ', title, description) AS text, salary FROM ({CLEAN_ROWS}))
SELECT word, count(*) AS postings, avg(salary) AS mean_salary,
       avg(salary) / (SELECT avg(salary) FROM postings) AS lift
FROM (SELECT salary, unnest(list_distinct(string_split(text, ' '))) AS word FROM postings)
WHERE word != ''
GROUP BY word
HAVING count(*) >= 20
"""

CUTOFF_COMPARISON = f"""
SELECT cutoff::DATE AS cutoff, count(id) AS raw_rows, count(*) FILTER (in_range) AS clean_rows,
       count(DISTINCT id) FILTER (in_range) AS clean_postings,
       avg(amount) FILTER (in_range) AS mean_salary, median(amount) FILTER (in_range) AS median_salary
FROM generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) cutoffs(cutoff)
LEFT JOIN ({with_salary(raw_rows_sql(cutoff=NO_CUTOFF))}) ON date < cutoff
GROUP BY cutoff
"""
