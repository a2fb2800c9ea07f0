"""DuckDB SQL equivalents of the preparation queries, written rule by rule without the Spark code's optimizations."""

CUTOFF = "DATE '2025-01-01'"
NO_CUTOFF = "DATE 'infinity'"

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_NUMBER_PATTERN = "[0-9]+([.][0-9]+)?([eE][+]?[0-9]+)?"

PUBLICATION_DATE = """
CASE WHEN regexp_full_match(left(published_at, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND published_at >= '0001'
     THEN try_strptime(left(published_at, 10), '%Y-%m-%d')::DATE END
"""

EXCHANGE_RATE = """
CASE currency WHEN 'BYR' THEN 1e0 WHEN 'USD' THEN 2.95e0 WHEN 'EUR' THEN 3.4473e0
              WHEN 'RUR' THEN 0.036639e0 WHEN 'KZT' THEN 0.00057104e0 END
"""

# DuckDB lowercases one character at a time, so apply Unicode's two special casing rules first: a dotted
# capital I becomes two characters, and a sigma that ends a word takes its final form.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x27.:"
_FINAL_SIGMA_PATTERN = (
    f"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*([^{_CASED}{_IGNORABLE}]|$))"
)

# SQL templates with {} as the input placeholder. The last rule requires STOP_LIST in the FROM clause.
CLEANING_RULES = {
    "lowercase": rf"lower(regexp_replace(replace({{}}, 'İ', 'i' || chr(775)), '{_FINAL_SIGMA_PATTERN}', '\1ς\2', 'g'))",
    "strip_html": r"regexp_replace({}, '<[^>\n]*>', '', 'g')",
    "strip_urls": "regexp_replace({}, 'https?://[^"
    + _WHITESPACE_CHARS
    + "]+', '', 'g')",
    "keep_alphanumeric": "regexp_replace({}, '[^a-z0-9а-я]', ' ', 'g')",
    "drop_entity_residue": "replace({}, 'quot', '')",
    "squeeze_spaces": "regexp_replace(trim({}, ' '), ' +', ' ', 'g')",
    "remove_stop_words": (
        "array_to_string(list_filter(string_split({}, ' '), lambda word: NOT list_contains(stop_list, word)), ' ')"
    ),
}
STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"

IS_VALID = """
(description IS NOT NULL AND title IS NOT NULL
 AND experience IS NOT NULL AND employment IS NOT NULL AND role IS NOT NULL)
"""

LABEL_CODES = """
SELECT feature, label, (max(place) - 1)::INT AS code
FROM (SELECT feature, unnest(labels) AS label, generate_subscripts(labels, 1) AS place FROM feature_labels)
GROUP BY ALL
"""


def normalize_text_sql(expr: str) -> str:
    for rule in CLEANING_RULES.values():
        expr = rule.replace("{}", expr)
    return expr


def with_salary(source_sql: str) -> str:
    """Return SQL that parses the salary string and adds status, low, high, currency, amount and in_range."""
    return f"""
SELECT *,
       CASE WHEN salary IS NULL THEN 'missing' WHEN currency IS NULL THEN 'malformed'
            WHEN amount IS NULL THEN 'unknown_currency' ELSE 'ok' END AS status,
       coalesce(amount > 400 AND amount < 10000, false) AS in_range
FROM (
    SELECT *,
           regexp_extract_all(salary, '[^{_WHITESPACE_CHARS}]+') AS tokens,
           len(tokens) = 2 AND regexp_full_match(tokens[1], '{_NUMBER_PATTERN}(-{_NUMBER_PATTERN})?') AS well_formed,
           CASE WHEN well_formed THEN string_split(tokens[1], '-')[1]::DOUBLE END AS low,
           CASE WHEN well_formed THEN string_split(tokens[1], '-')[-1]::DOUBLE END AS high,
           CASE WHEN well_formed THEN tokens[2] END AS currency,
           (low + high) / 2 * {EXCHANGE_RATE} AS amount
    FROM ({source_sql})
)
"""


def raw_rows_sql(postings_sql: str = "FROM vacancy", cutoff: str = CUTOFF) -> str:
    return f"""
SELECT posting.id, link.role_id, date, description, title, employment, experience, salary, job_role.name AS role
FROM (SELECT *, {PUBLICATION_DATE} AS date FROM ({postings_sql})) posting
LEFT JOIN vacancy_roles link ON link.vacancy_id = posting.id
LEFT JOIN job_role ON job_role.id = link.role_id
WHERE date < {cutoff} AND salary IS NOT NULL
"""


def clean_fields_sql(source_sql: str) -> str:
    """Return SQL that normalizes text and encodes the three categorical columns, leaving other columns unchanged."""
    return f"""
SELECT raw.* REPLACE (
           nullif({normalize_text_sql("raw.description")}, '') AS description,
           nullif({normalize_text_sql("raw.title")}, '') AS title,
           x.code AS experience, m.code AS employment, r.code AS role)
FROM {STOP_LIST}, ({source_sql}) raw
LEFT JOIN ({LABEL_CODES}) x ON x.feature = 'experience' AND x.label = raw.experience
LEFT JOIN ({LABEL_CODES}) m ON m.feature = 'employment' AND m.label = raw.employment
LEFT JOIN ({LABEL_CODES}) r ON r.feature = 'role' AND r.label = raw.role
"""


def dated_clean_rows_sql(
    postings_sql: str = "FROM vacancy", cutoff: str = CUTOFF
) -> str:
    in_range_sql = f"""
SELECT id, role_id, description, title, experience, employment, role, amount AS salary, date
FROM ({with_salary(raw_rows_sql(postings_sql, cutoff))}) WHERE in_range
"""
    return clean_fields_sql(in_range_sql)


RAW_ROWS = raw_rows_sql()
CLEAN_ROWS = f"SELECT * EXCLUDE (date) FROM ({dated_clean_rows_sql()})"
POSTINGS_WITH_STATUS = with_salary(f"SELECT *, {PUBLICATION_DATE} AS date FROM vacancy")

PARSED_SALARIES = f"SELECT id, status, low, high, currency, amount AS salary, in_range FROM ({POSTINGS_WITH_STATUS})"

NORMALIZED_TEXTS = f"""
SELECT id, {normalize_text_sql("title")} AS title, {normalize_text_sql("description")} AS description FROM vacancy, {STOP_LIST}
"""

ENCODED_CATEGORIES = f"""
SELECT id, role_id, experience, employment, role,
       CASE WHEN experience + employment + role IS NOT NULL THEN
           list_transform(range(181), lambda slot: (slot IN (experience, 4 + employment, 7 + role))::FLOAT)
       END AS features
FROM ({clean_fields_sql(RAW_ROWS)})
"""

POSTINGS_AFTER_CSV = "SELECT id, nullif(COLUMNS(* EXCLUDE (id)), '') FROM vacancy"

ROW_ERRORS = """
SELECT row_id, split,
       list_filter([
           IF(experience IS NULL, 'experience', NULL),
           IF(employment IS NULL, 'employment', NULL),
           IF(role IS NULL, 'role', NULL),
           IF(coalesce(description, '') = '', 'description', NULL),
           IF(coalesce(title, '') = '', 'title', NULL),
           IF(salary IS NULL, 'salary', NULL)
       ], lambda name: name IS NOT NULL) AS errors,
       len(errors) = 0 AS valid
FROM split_rows
"""

SPLIT_VALIDATION_RESULTS = f"""
SELECT split, count(row_id) AS row_count, count(*) FILTER (NOT valid) AS invalid_rows,
       count(*) FILTER ('experience' IN errors) AS bad_experience,
       count(*) FILTER ('employment' IN errors) AS bad_employment,
       count(*) FILTER ('role' IN errors) AS bad_role,
       count(*) FILTER ('description' IN errors) AS bad_description,
       count(*) FILTER ('title' IN errors) AS bad_title,
       count(*) FILTER ('salary' IN errors) AS bad_salary,
       invalid_rows = 0 AS passed
FROM (VALUES ('train'), ('val'), ('test')) sets(split) LEFT JOIN ({ROW_ERRORS}) USING (split)
GROUP BY split
"""

INCREMENTAL_SNAPSHOT = f"""
SELECT *, greatest(DATE '2024-10-01', last_day(date) + 1) AS added_at FROM ({RAW_ROWS})
"""

LATEST_UPDATES = """
SELECT id, fetch_id, published_at, description, title, employment, experience, salary
FROM vacancy_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

CURRENT_POSTINGS = f"({LATEST_UPDATES}) UNION ALL BY NAME (FROM vacancy ANTI JOIN vacancy_updates USING (id))"

REFRESHED_CLEAN_ROWS = f"""
SELECT * EXCLUDE (date), id IN (SELECT id FROM vacancy_updates) AS refreshed
FROM ({dated_clean_rows_sql(CURRENT_POSTINGS)})
"""
