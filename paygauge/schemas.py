"""Schema definitions for the input tables and intermediate pipeline stages."""

ID_COLUMNS = ("id", "role_id")
FEATURE_COLUMNS = ("experience", "employment", "role")
TEXT_COLUMNS = ("description", "title")
SPLITS = ("train", "val", "test")

_POSTING_FIELDS = "description STRING, title STRING, employment STRING, experience STRING, salary STRING"
_CODE_FIELDS = "experience INT, employment INT, role INT"
_CLEAN_FIELDS = f"description STRING, title STRING, {_CODE_FIELDS}, salary DOUBLE"
_WORD_PIECE_FIELDS = "piece_id BIGINT, piece STRING, vector ARRAY<FLOAT>"
_LINEAR_LAYER_FIELDS = "{0}_weight ARRAY<ARRAY<FLOAT>>, {0}_bias ARRAY<FLOAT>"
_LAYER_NORM_FIELDS = "{0}_norm_scale ARRAY<FLOAT>, {0}_norm_shift ARRAY<FLOAT>"

TABLE_SCHEMAS = {
    "vacancy": f"id BIGINT, published_at STRING, {_POSTING_FIELDS}",
    "vacancy_roles": "vacancy_id BIGINT, role_id BIGINT",
    "job_role": "id BIGINT, name STRING",
    "vacancy_updates": (
        f"fetch_id BIGINT, fetched_at TIMESTAMP, id BIGINT, published_at STRING, {_POSTING_FIELDS}"
    ),
    "feature_labels": "feature STRING, labels ARRAY<STRING>",
    "stop_words": "word STRING, lang STRING",
    "split_rows": f"row_id BIGINT, vacancy_id BIGINT, split STRING, {_CLEAN_FIELDS}",
    "word_pieces": _WORD_PIECE_FIELDS,
    "head_checkpoints": (
        "epoch BIGINT, cat_weight ARRAY<ARRAY<FLOAT>>, cat_bias ARRAY<FLOAT>, norm_mean ARRAY<FLOAT>, "
        "norm_var ARRAY<FLOAT>, norm_scale ARRAY<FLOAT>, norm_shift ARRAY<FLOAT>, "
        "out_weight ARRAY<FLOAT>, out_bias FLOAT"
    ),
    "encoder_pieces": _WORD_PIECE_FIELDS,
    "encoder_input": f"encoder_id BIGINT, position_vectors ARRAY<ARRAY<FLOAT>>, {_LAYER_NORM_FIELDS.format('input')}",
    "encoder_layers": ", ".join(
        [
            "layer BIGINT, heads INT",
            *map(
                _LINEAR_LAYER_FIELDS.format,
                ("query", "key", "value", "mix", "up", "down"),
            ),
            *map(_LAYER_NORM_FIELDS.format, ("attention", "output")),
        ]
    ),
    "scored_rows": (
        f"run STRING, example_id BIGINT, batch_no BIGINT, {_CODE_FIELDS}, "
        "label DOUBLE, prediction DOUBLE, scored_at TIMESTAMP"
    ),
    "run_metrics": (
        "experiment STRING, run STRING, metric STRING, step INT, value DOUBLE, logged_at TIMESTAMP"
    ),
    "run_params": "experiment STRING, run STRING, name STRING, value STRING",
}

# Both stages hold one row per posting and role link.
RAW_SCHEMA = f"id BIGINT, role_id BIGINT, date DATE, {_POSTING_FIELDS}, role STRING"
CLEAN_SCHEMA = f"id BIGINT, role_id BIGINT, {_CLEAN_FIELDS}"


def column_names(schema: str) -> list[str]:
    """Return the column names from one of this module's DDL schema strings."""
    return [column.split()[0] for column in schema.split(",")]
