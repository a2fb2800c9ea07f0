"""Test distributed ranks, quantiles and batch assignments against single-node reference results."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from paygauge.operators.quantiles import QuantileBins, quantile, rank_values
from paygauge.operators.ranking import rank_sorted
from paygauge.queries import (
    monitoring,
    monitoring_sql,
    postings,
    postings_sql,
    preparation_sql,
    sampling,
    sampling_sql,
)
from tests.compare import create_dataframe, run_sql, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.mark.parametrize("partitions", [1, 5])
def test_position_is_cumulative_weight_of_preceding_rows(spark, partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", "x"]), key, rng.randint(1, 9))
        for key in range(-200, 200)
    ]
    df = create_dataframe(
        spark, rows, "name STRING, key BIGINT, copies BIGINT"
    ).repartition(partitions)
    ranked = rank_sorted(df, ["key"], by=["name"], weight="copies").collect()
    assert len(ranked) == len(rows)
    for row in ranked:
        group = [(key, copies) for name, key, copies in rows if name == row.name]
        assert row.position == sum(copies for key, copies in group if key < row.key)
        assert row.total == sum(copies for _, copies in group)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        "one": [5.0],
        "two": [1.0, 2.0],
        "ties": rng.integers(0, 4, 500) * 1.0,
        "spread": rng.normal(size=777),
    }
    df = create_dataframe(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name STRING, x DOUBLE",
    )
    levels = [
        Fraction(0),
        Fraction(1, 10),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    actual_df = (
        rank_values(df, "x", by=["name"])
        .groupBy("name")
        .agg(F.array(*(quantile("x", q) for q in levels)))
    )
    expected = {
        name: pytest.approx(np.quantile(values, np.array(levels, float)))
        for name, values in groups.items()
    }
    assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize(
    ("values", "count"), [(range(1, 21), 10), ([0, 1, 2], 2), ([4, 5], 1)]
)
def test_bins_match_pandas_qcut(spark, values, count):
    df = create_dataframe(spark, [(float(value),) for value in values], "x DOUBLE")
    bins = QuantileBins.fit(df, "x", count)
    expected, edges = pd.qcut(list(values), count, labels=False, retbins=True)
    assert bins.edges == pytest.approx(edges)
    assert bins.sizes == np.bincount(expected, minlength=count).tolist()
    assert [
        row[0] for row in df.orderBy("x").select(bins.bin_of("x")).collect()
    ] == expected.tolist()


def test_value_on_bin_edge_is_assigned_to_lower_bin(spark):
    # The second inner edge is at index 6 * 2/3 = 4. Floating-point arithmetic, as in pandas, gives slightly less.
    bins = QuantileBins.fit(
        create_dataframe(
            spark, [(x,) for x in (1.0, 2.0, 2.0, 2.0, 3.0, 9.0, 9.5)], "x DOUBLE"
        ),
        "x",
        3,
    )
    assert (bins.edges, bins.sizes) == ([1, 2, 3, 9.5], [4, 1, 2])


def assert_within_rank_error(values, q, estimate, relative_error):
    values = np.array(values)
    max_rank_error = relative_error * len(values) + 1
    tolerance = abs(estimate) * 1e-9
    assert (values < estimate - tolerance).sum() <= q * len(values) + max_rank_error
    assert (values <= estimate + tolerance).sum() >= q * len(values) - max_rank_error


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_approx_salary_deciles_are_within_rank_error(spark, request, folder, empty_dir):
    data_dir = request.getfixturevalue(folder)
    salaries = run_sql(f"SELECT salary FROM ({preparation_sql.CLEAN_ROWS})", data_dir)[
        "salary"
    ]
    edges = postings.approx_salary_deciles(spark, data_dir).collect()
    assert [(row.decile, row.row_count) for row in edges] == [
        (k, len(salaries)) for k in range(1, 10)
    ]
    for row in edges:
        assert_within_rank_error(salaries, row.decile / 10, row.edge, 0.001)
    assert postings.approx_salary_deciles(spark, empty_dir).isEmpty()


def test_approx_pay_bands_are_within_rank_error(spark, data_dir):
    groups = {
        row[:2]: row[2]
        for row in to_sorted_tuples(
            run_sql(postings_sql.MONTHLY_ROLE_SALARIES, data_dir)
        )
    }
    bands = postings.approx_monthly_pay_bands(spark, data_dir).collect()
    assert {row[:2]: row.postings for row in bands} == {
        key: len(values) for key, values in groups.items()
    }
    for row in bands:
        for q, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert_within_rank_error(groups[row[:2]], q, estimate, 0.005)


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_approx_error_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT run, list(abs(error)) FROM ({monitoring_sql.USABLE_SCORES}) GROUP BY run"
    errors = dict(to_sorted_tuples(run_sql(sql, data_dir)))
    actual = monitoring.approx_error_quantiles(spark, data_dir).collect()
    assert {row.run: row.row_count for row in actual} == {
        run: len(values) for run, values in errors.items()
    }
    for row in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert_within_rank_error(errors[row.run], q, estimate, 0.002)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_each_epoch_reshuffles_rows_into_full_batches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train = run_sql(
        f"SELECT row_id FROM ({sampling_sql.USABLE_ROWS}) WHERE split = 'train'",
        data_dir,
    )
    batches_pdf = sampling.training_batches(spark, data_dir).toPandas()
    positions = batches_pdf.pivot(index="row_id", columns="epoch", values="position")
    assert positions.index.tolist() == sorted(train["row_id"].to_pylist())
    assert positions.columns.tolist() == list(range(1, 16))
    assert (np.sort(positions, axis=0).T == np.arange(len(train))).all()
    assert (
        np.abs(np.corrcoef(positions.reset_index().T) - np.eye(16)).max()
        < 4.5 / len(train) ** 0.5
    )
    in_full_batch = batches_pdf["position"] < len(train) // 64 * 64
    assert batches_pdf["batch_no"].equals(
        (batches_pdf["position"] // 64).where(in_full_batch)
    )


def test_evaluation_batches_include_final_partial_batch(spark, odd_dir):
    assignments = sampling.evaluation_batches(spark, odd_dir).collect()
    count = len(
        run_sql(f"FROM ({sampling_sql.USABLE_ROWS}) WHERE split = 'test'", odd_dir)
    )
    assert sorted(row.position for row in assignments) == list(range(count))
    sizes = Counter(position // 64 for position in range(count))
    assert all(
        (row.batch_no, row.batch_rows) == (row.position // 64, sizes[row.batch_no])
        for row in assignments
    )
