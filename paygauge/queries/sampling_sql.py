"""DuckDB SQL equivalents of the split reports and validation batching, the only non-random batch assignment."""

_SPLIT_VALUES = "(VALUES ('train'), ('val'), ('test'))"

USABLE_ROWS = """
SELECT *, ln(1 + salary) AS label
FROM split_rows
WHERE title != '' AND description != '' AND isfinite(salary) AND salary > 0
  AND experience BETWEEN 0 AND 3 AND employment BETWEEN 0 AND 2 AND role BETWEEN 0 AND 173
"""

SPLIT_BALANCE = f"""
WITH long AS (
    SELECT split AS member, salary, feature, code
    FROM split_rows UNPIVOT INCLUDE NULLS (code FOR feature IN (experience, employment, role))
    WHERE split IN {_SPLIT_VALUES}
)
SELECT split, feature, code, count(*) FILTER (member = split) AS row_count,
       row_count / nullif(sum(row_count) OVER (PARTITION BY split, feature), 0) AS share,
       avg(salary) FILTER (member = split AND isfinite(salary)) AS mean_salary
FROM long, {_SPLIT_VALUES} sets(split)
GROUP BY split, feature, code
"""

SPLIT_LEAKAGE = f"""
SELECT own.split, other.split AS other_split, count(members.row_id) AS row_count,
       count(leaked.vacancy_id) AS shared_rows, count(DISTINCT leaked.vacancy_id) AS shared_postings
FROM {_SPLIT_VALUES} own(split)
JOIN {_SPLIT_VALUES} other(split) ON own.split != other.split
LEFT JOIN split_rows members ON members.split = own.split
LEFT JOIN (SELECT DISTINCT split, vacancy_id FROM split_rows) leaked
       ON leaked.split = other.split AND leaked.vacancy_id = members.vacancy_id
GROUP BY own.split, other.split
"""

VALIDATION_BATCHES = f"""
SELECT row_id, position, position // 64 AS batch_no, count(*) OVER (PARTITION BY position // 64)::INT AS batch_rows
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM ({USABLE_ROWS}) WHERE split = 'val')
"""
