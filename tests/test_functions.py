"""Example-based and property-based tests for the column functions. All malformed text is synthetic."""

import datetime as dt
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from paygauge.functions import metrics, text
from paygauge.functions.categories import assemble_features
from paygauge.functions.dates import publication_date, utc_day
from paygauge.functions.salary import from_target, to_target
from paygauge.operators.cleaning import convert_salaries, encode_categories
from paygauge.reports.quality import vocabulary_codes
from paygauge.settings import CleaningSettings
from paygauge.sources.vocabulary import (
    Vocabulary,
    read_vocabulary_json,
    standard_stop_words,
)
from tests.compare import create_dataframe, to_sorted_tuples

TEXT_CLEANING_CASES = {
    "<p>Python and SQL</p>": "python sql",
    "Работа на складе и в офисе": "работа складе офисе",
    "<li>Java</li><li>Scala</li>": "javascala",
    "1 < 2 or 3 > 2": "1 2",
    "x<b\nk>z": "x b k z",
    "x<b\rk>z": "xz",
    "we would re-use": "would use",
    "see HTTPS://x.io/a?b=1 today": "see today",
    "http://x.io\xa0tail": "tail",
    "<p>http://x.io</p><p>next word</p>": "word",
    "&quot;Альфа&quot; &amp; Бета": "альфа amp бета",
    "ququotot": "quot",
    "Контролёр ОТК": "контрол р отк",
    "café": "caf",
    "C++ / C#": "c c",
    "go go the go": "go go go",
    "IT": "",
    None: None,
}

MALFORMED_SALARIES = [
    "500- USD",
    "-500 USD",
    "1-2-3 USD",
    "1 000 USD",
    "500",
    "1d BYR",
    "",
]
SALARY_CASES = {
    "1000 BYR": ("ok", 1000, True),
    "500-700 USD": ("ok", 1770, True),
    "2000-1000 BYR": ("ok", 1500, True),
    "\t1e3\xa0EUR\n": ("ok", 3447.3, True),
    "100000 RUR": ("ok", 3663.9, True),
    "500000 KZT": ("ok", 285.52, False),
    "400 BYR": ("ok", 400, False),
    "10000 BYR": ("ok", 10000, False),
    "1e999 BYR": ("ok", math.inf, False),
    "500 usd": ("unknown_currency", None, False),
    None: ("missing", None, False),
    **dict.fromkeys(MALFORMED_SALARIES, ("malformed", None, False)),
}

FRAGMENTS = st.sampled_from(
    ["<", ">", "\n", "http://", "HTTPS://", "qu", "ot", "QUOT", "The", "и", "Я", " "]
)


def evaluate(spark, column_fn, values, kind="STRING"):
    df = create_dataframe(spark, list(enumerate(values)), f"number INT, value {kind}")
    return [
        row[0]
        for row in df.orderBy("number").select(column_fn(F.col("value"))).collect()
    ]


def test_cleaning_examples(spark):
    stop_words = standard_stop_words()
    assert evaluate(
        spark,
        lambda column: text.normalize_text(column, stop_words),
        TEXT_CLEANING_CASES,
    ) == list(TEXT_CLEANING_CASES.values())


@settings(max_examples=8)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.characters(codec="utf-8")).map("".join), min_size=15
    )
)
def test_fused_cleaning_matches_sequential_rules(spark, texts):
    def apply_rules_sequentially(column):
        for rule in text.cleaning_rules(["the", "и"]).values():
            column = rule(column)
        return column

    fused = evaluate(
        spark, lambda column: text.normalize_text(column, ["the", "и"]), texts
    )
    assert fused == evaluate(spark, apply_rules_sequentially, texts)


def test_stop_words_are_matched_literally(spark):
    stop_words = ["it's", "a\\", "${x}", "'); --"]
    assert evaluate(
        spark,
        lambda column: text.remove_stop_words(column, stop_words),
        ["it's its a\\ ${x} a"],
    ) == ["its a"]
    assert evaluate(
        spark, lambda column: text.normalize_text(column, []), ["The end"]
    ) == ["the end"]


def test_cleans_long_text_without_truncation(spark):
    html = "<b>The</b> word " * 50_000 + "end"
    (cleaned,) = evaluate(
        spark, lambda column: text.normalize_text(column, ["the"]), [html]
    )
    assert cleaned == "word " * 50_000 + "end"


def test_salary_examples(spark):
    converted_df = convert_salaries(
        create_dataframe(spark, [(salary,) for salary in SALARY_CASES], "salary STRING")
    )
    for row in converted_df.collect():
        assert (row.status, row.salary, row.in_range) == pytest.approx(
            SALARY_CASES[row.salary_text]
        )


def test_exchange_rates_and_salary_bounds_are_configurable(spark):
    config = CleaningSettings(min_salary=1, max_salary=50, rates={"GBP": 4})
    converted_df = convert_salaries(
        create_dataframe(
            spark, [("10 GBP",), ("20 GBP",), ("10 BYR",)], "salary STRING"
        ),
        config,
    )
    assert set(to_sorted_tuples(converted_df.select("salary", "in_range"))) == {
        (40.0, True),
        (80.0, False),
        (None, False),
    }


def test_publication_date_ignores_time_and_requires_valid_iso_date(spark):
    invalid_dates = [
        "2024-02-30",
        "2024-1-5T09",
        " 2024-01-05",
        "0000-01-01",
        "2024-06",
        "",
        None,
    ]
    dates = evaluate(
        spark,
        publication_date,
        ["2024-12-31T23:59:59-0500", "2024-02-290", *invalid_dates],
    )
    assert dates == [
        dt.date(2024, 12, 31),
        dt.date(2024, 2, 29),
        *[None] * len(invalid_dates),
    ]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        dt.datetime(year, 12, 31, 23, 59, 59, 999_999, dt.UTC) for year in (1969, 2024)
    ]
    assert evaluate(spark, utc_day, timestamps, "TIMESTAMP") == [
        timestamp.date() for timestamp in timestamps
    ]


def test_vocabulary_file_defines_category_codes_and_feature_indices(spark, tmp_path):
    labels = {
        "experience": ["нет", "b", "нет"],
        "employment": ['"x"\n', ""],
        "role": ["z", "Z "],
    }
    Vocabulary(labels).write_json(spark, f"{tmp_path}/labels.json")
    vocabulary = Vocabulary.from_table(
        read_vocabulary_json(spark, f"{tmp_path}/labels.json")
    )
    assert set(to_sorted_tuples(vocabulary_codes(spark, vocabulary))) == {
        ("experience", "нет", 2, 3, 2),
        ("experience", "b", 1, 3, 1),
        ("employment", '"x"\n', 0, 2, 3),
        ("employment", "", 1, 2, 4),
        ("role", "z", 0, 2, 5),
        ("role", "Z ", 1, 2, 6),
    }
    df = create_dataframe(
        spark,
        [("нет", "", "Z"), (None, '"x"\n', "Z ")],
        "experience STRING, employment STRING, role STRING",
    )
    assert set(to_sorted_tuples(encode_categories(df, vocabulary))) == {
        (2, 1, None),
        (None, 0, 1),
    }


def test_vocabulary_requires_all_features():
    with pytest.raises(ValueError, match="role"):
        Vocabulary({"experience": ["a"], "employment": ["b"]})


def test_features_are_one_hot_encoded_or_null_for_invalid_codes(spark):
    df = create_dataframe(
        spark,
        [(0, 2, 56), (4, 0, 0), (0, None, 0), (0, 0, -1)],
        "experience INT, employment INT, role INT",
    )
    valid_vector, *invalid_vectors = (
        row[0] for row in df.select(assemble_features((4, 3, 174))).collect()
    )
    assert valid_vector == [float(index in (0, 6, 63)) for index in range(181)]
    assert invalid_vectors == [None, None, None]


@pytest.mark.parametrize("log_target", [True, False])
def test_rmse_and_mae_invert_target_transform(spark, log_target):
    salary_df = create_dataframe(
        spark,
        list(zip([1.0, 2, 3, 4, 5], [2.0, 3, 4, 5, 8])),
        "label DOUBLE, prediction DOUBLE",
    )
    scored_df = salary_df.withColumns(
        {name: to_target(F.col(name), log_target) for name in salary_df.columns}
    )
    actual = scored_df.agg(
        *metrics.regression_metrics(log_target),
        F.sum(from_target(F.col("label"), log_target)),
    ).first()
    assert (actual.rmse, actual.mae, actual[-1]) == pytest.approx(
        (math.sqrt(2.6), 1.4, 15)
    )
    for name in ("mse", "r2"):
        assert actual[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(scored_df)
        )


@settings(max_examples=10)
@given(st.lists(st.text("<<>\n\ra $1\\", max_size=12), min_size=100, max_size=200))
def test_strip_html_matches_tags_non_greedily_within_a_line(spark, values):
    stripped_df = create_dataframe(spark, zip(values), "text STRING").select(
        "text", text.strip_html(F.col("text"))
    )
    assert dict(stripped_df.collect()) == {
        value: re.sub("<.*?>", "", value) for value in values
    }


def test_cleans_a_million_unclosed_tags_within_time_limit(spark):
    pathological_df = create_dataframe(
        spark, [("<" * 1_000_000 + "cook\n<b>soup",)], "text STRING"
    )
    start = time.monotonic()
    assert (
        pathological_df.select(text.normalize_text(F.col("text"), [])).first()[0]
        == "cook soup"
    )
    assert time.monotonic() - start < 30
