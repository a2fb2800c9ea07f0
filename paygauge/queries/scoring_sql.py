"""Tokenization, embedding and scoring in DuckDB SQL."""

from paygauge.queries.preparation_sql import (
    CUTOFF,
    IS_VALID,
    POSTINGS_WITH_STATUS,
    clean_fields_sql,
)
from paygauge.queries.sampling_sql import USABLE_ROWS, VALIDATION_BATCHES

_LAST_CHECKPOINT = "FROM head_checkpoints ORDER BY epoch DESC LIMIT 1"
_R2 = "CASE WHEN min(label) < max(label) THEN 1 - avg((prediction - label) ** 2) / var_pop(label) END"


def _token_id_sql(token: str) -> str:
    return f"(SELECT piece_id FROM word_pieces WHERE piece = '{token}')"


def _with_token_ids(source_sql: str) -> str:
    """Build SQL that adds ``pieces`` (all token ids) and ``framed`` (encoder input ids) to rows with a ``row_id``."""
    return f"""
WITH RECURSIVE
texts AS MATERIALIZED ({source_sql}),
words AS (
    FROM (SELECT row_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
          FROM (SELECT row_id, string_split(concat(title, ' ', description), ' ') AS parts FROM texts))
    WHERE word != ''
),
cuts(word, done, ids) AS (
    SELECT DISTINCT word, 0::BIGINT, []::BIGINT[] FROM words WHERE length(word) <= 100
    UNION ALL
    SELECT word, done + max(size), list_append(ids, arg_max(piece_id, size))
    FROM (SELECT *, unnest(range(1, length(word) - done + 1)) AS size FROM cuts)
    JOIN word_pieces ON piece = IF(done > 0, '##', '') || substr(word, done + 1, size)
    GROUP BY word, done, ids
),
spelt AS (
    SELECT row_id, flatten(list(coalesce(ids, [{_token_id_sql("[UNK]")}]) ORDER BY place)) AS ids
    FROM words LEFT JOIN (FROM cuts WHERE done = length(word)) USING (word)
    GROUP BY row_id
)
SELECT texts.*, coalesce(ids, []) AS pieces,
       list_concat([{_token_id_sql("[CLS]")}], coalesce(ids[:254], []), [{_token_id_sql("[SEP]")}]) AS framed
FROM texts LEFT JOIN spelt USING (row_id)
"""


def _with_predictions(source_sql: str, checkpoints_sql: str = _LAST_CHECKPOINT) -> str:
    """Build SQL that returns one row per input row and checkpoint, adding ``epoch`` and ``prediction``."""
    return f"""
WITH examples AS MATERIALIZED ({_with_token_ids(source_sql)}),
heads AS ({checkpoints_sql}),
piece_terms AS (
    SELECT piece_id, epoch, list_dot_product(vector::DOUBLE[], out_weight[:256]::DOUBLE[]) AS term
    FROM word_pieces, heads
),
text_terms AS (
    SELECT row_id, epoch, avg(term) AS text_term
    FROM (SELECT row_id, unnest(framed) AS piece_id FROM examples) JOIN piece_terms USING (piece_id)
    GROUP BY ALL
),
units AS (
    SELECT epoch, out_bias::DOUBLE AS out_bias, unnest(cat_weight)::DOUBLE[] AS w, unnest(cat_bias) AS bias,
           unnest(norm_mean) AS mean, unnest(norm_var)::DOUBLE AS variance, unnest(norm_scale) AS scale,
           unnest(norm_shift) AS shift, unnest(out_weight[257:]) AS weight
    FROM heads
),
category_terms AS (
    SELECT experience, employment, role, epoch,
           out_bias + sum(weight * greatest(0, shift + scale / sqrt(variance + 1e-5)
               * (w[experience + 1] + w[employment + 5] + w[role + 8] + bias - mean))) AS category_term
    FROM (SELECT DISTINCT experience, employment, role FROM examples), units
    GROUP BY experience, employment, role, epoch, out_bias
)
SELECT examples.* EXCLUDE (pieces, framed), epoch, text_term + category_term AS prediction
FROM examples JOIN text_terms USING (row_id) JOIN category_terms USING (experience, employment, role, epoch)
"""


def with_estimates(postings_sql: str) -> str:
    """Build SQL that adds ``roles_scored`` and ``estimate`` to raw postings."""
    posting_roles_sql = f"""
SELECT posting.id, description, title, employment, experience, name AS role
FROM ({postings_sql}) posting JOIN vacancy_roles ON vacancy_id = posting.id JOIN job_role ON job_role.id = role_id
"""
    valid_rows_sql = f"""
SELECT *, row_number() OVER (ORDER BY id, role) AS row_id
FROM (SELECT DISTINCT * FROM ({clean_fields_sql(posting_roles_sql)}) WHERE {IS_VALID})
"""
    return f"""
SELECT posting.*, coalesce(roles, 0)::INT AS roles_scored, estimate
FROM ({postings_sql}) posting
LEFT JOIN (SELECT id, count(*) AS roles, avg(exp(prediction) - 1) AS estimate
           FROM ({_with_predictions(valid_rows_sql)}) GROUP BY id) USING (id)
"""


_MODEL_INPUTS = f"""
list_resize(framed, 256, {_token_id_sql("[PAD]")}) AS input_ids,
list_transform(range(256), lambda place: (place < len(framed))::INT) AS attention_mask
"""

TOKENS = f"SELECT row_id, {_MODEL_INPUTS} FROM ({_with_token_ids('FROM split_rows')})"

EXAMPLES = f"""
SELECT row_id, split, {_MODEL_INPUTS},
       list_transform(range(181), lambda slot: (slot IN (experience, 4 + employment, 7 + role))::FLOAT) AS features,
       label
FROM ({_with_token_ids(USABLE_ROWS)})
"""

TOKEN_LENGTH_PROFILE = f"""
SELECT max_length, count(row_id) AS row_count, count(*) FILTER (len(kept) < len(pieces)) AS truncated_rows,
       coalesce(sum(len(pieces)), 0)::BIGINT AS total_pieces, coalesce(sum(len(kept)), 0)::BIGINT AS kept_pieces,
       coalesce(sum(len(list_filter(kept, lambda id: id = unknown_id))), 0)::BIGINT AS unknown_pieces,
       row_count * (max_length - 2) - kept_pieces AS padding_slots
FROM (SELECT *, pieces[:max_length - 2] AS kept, {_token_id_sql("[UNK]")} AS unknown_id
      FROM (VALUES (64), (128), (256), (512)) lengths(max_length)
      LEFT JOIN ({_with_token_ids("FROM split_rows")}) ON true)
GROUP BY max_length
"""

EMBEDDINGS = f"""
WITH tokens AS (SELECT row_id, unnest(framed) AS piece_id FROM ({_with_token_ids("FROM split_rows")})),
entries AS (SELECT piece_id, unnest(vector) AS entry, generate_subscripts(vector, 1) AS place FROM word_pieces)
SELECT row_id, list(mean::FLOAT ORDER BY place) AS embedding
FROM (SELECT row_id, place, avg(entry) AS mean FROM tokens JOIN entries USING (piece_id) GROUP BY ALL)
GROUP BY row_id
"""

SCORED_EXAMPLES = f"""
SELECT row_id, split, label, prediction, exp(prediction) - 1 AS estimate FROM ({_with_predictions(USABLE_ROWS)})
"""

VALIDATION_CURVE = f"""
WITH scored AS MATERIALIZED (
    {_with_predictions(f"FROM ({USABLE_ROWS}) JOIN ({VALIDATION_BATCHES}) USING (row_id)", "FROM head_checkpoints")}
),
batches AS (SELECT epoch, avg((prediction - label) ** 2) AS loss FROM scored GROUP BY epoch, batch_no),
losses AS (SELECT epoch, avg(loss) AS val_loss FROM batches GROUP BY epoch)
SELECT epoch, count(label) AS row_count, val_loss, avg((prediction - label) ** 2) AS mse, {_R2} AS r2_score,
       val_loss IS NOT NULL AND row_number() OVER (ORDER BY val_loss, epoch) = 1 AS is_best
FROM head_checkpoints LEFT JOIN losses USING (epoch) LEFT JOIN scored USING (epoch)
GROUP BY epoch, val_loss
"""

# Matches the output of evaluate_checkpoint, excluding the test loss, which depends on the shuffle order.
TEST_METRICS = f"""
SELECT (SELECT max(epoch) FROM head_checkpoints) AS epoch, count(*) AS row_count,
       avg((prediction - label) ** 2) AS mse, {_R2} AS r2,
       sqrt(avg((exp(prediction) - exp(label)) ** 2)) AS rmse, avg(abs(exp(prediction) - exp(label))) AS mae
FROM ({SCORED_EXAMPLES}) WHERE split = 'test'
"""

MISSING_SALARY_ESTIMATES = f"""
SELECT id, roles_scored, estimate FROM ({with_estimates("FROM vacancy WHERE salary IS NULL")})
"""

OFFERS_VERSUS_ESTIMATES = f"""
SELECT id, date, amount AS offered, estimate, amount / nullif(estimate, 0) AS ratio
FROM ({with_estimates(f"FROM ({POSTINGS_WITH_STATUS}) WHERE date >= {CUTOFF} AND status = 'ok'")})
"""
