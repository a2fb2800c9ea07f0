"""Test that shards cover all rows, are balanced by byte size and match the leaves of a k-d tree."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import pytest

from paygauge.llm.queries import balanced_shards
from paygauge.llm.sharding import assign_shards, write_shards
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import make_edge_case_documents, generate_text


def assert_balanced(assignment_pdf, num_shards):
    sizes = (
        assignment_pdf.groupby("shard")["size"]
        .sum()
        .reindex(range(num_shards), fill_value=0)
    )
    assert sizes.sum() == assignment_pdf["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= max(
        assignment_pdf["size"].max(), sizes.mean() / 100
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment_pdf.groupby("shard")["slot"]
    )


def test_edge_case_rows_are_sharded_without_python_udfs(spark, odd_corpus, capsys):
    result_df = balanced_shards(spark, odd_corpus)
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    expected = Counter(
        (doc_id, len(content) + 8, zlib.crc32(content), "bytes")
        for doc_id, content in contents
    )
    actual = result_df.toArrow()
    assert Counter(row[:4] for row in to_sorted_tuples(actual)) == expected
    assert_balanced(actual.to_pandas(), 24)
    assert actual.to_pandas().groupby("text_crc32")["shard"].nunique().max() == 1
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_splits_widest_dimension_until_leaves_reach_target_size(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "string(id + 10) AS text", "id DIV 8 AS x", "id % 8 AS y"
    )
    actual = assign_shards(grid_df, ["x", "y"], target_bytes=160).collect()
    assert {row.doc_id: row.shard for row in actual} == {
        n: 2 * (n // 8 >= 4) + (n % 8 >= 4) for n in range(64)
    }


def test_skewed_group_is_split_across_shards_and_written(
    spark, large_corpus_plans, tmp_path
):
    rows = [
        (
            n // 2,
            "same" if n < 300 else "x" * (n % 37) + str(n),
            float("nan") if n % 5 else n,
        )
        for n in range(900)
    ]
    docs_df = create_dataframe(spark, rows, "doc_id BIGINT, text STRING, shard DOUBLE")
    assignment_df = assign_shards(docs_df, ["shard"], shards=7, tolerance=0.01)
    assert_balanced(assignment_df.toPandas(), 7)
    write_shards(docs_df, assignment_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_sorted_tuples(
        written_df.select("document.doc_id", "shard", "slot")
    ) == to_sorted_tuples(assignment_df.drop("text_hash", "size"))
    assert repr(to_sorted_tuples(written_df.select("document.*"))) == repr(
        to_sorted_tuples(docs_df)
    )


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(
            create_dataframe(spark, [(1, "x")], "doc_id BIGINT, text STRING"),
            [],
            shards=0,
        )


def reference_kd_tree_shards(points, start_shard, end_shard, byte_offset, shard_bytes):
    """Assign each ``(id, size, *coordinates)`` point a shard by recursively splitting cells along their widest axis."""
    if end_shard - start_shard == 1:
        return {point[0]: start_shard for point in points}
    widths = [max(axis) - min(axis) for axis in list(zip(*points))[2:]]
    points, mid_shard = (
        sorted(points, key=lambda point: point[2 + widths.index(max(widths))]),
        (start_shard + end_shard) // 2,
    )
    offsets = list(accumulate((point[1] for point in points), initial=byte_offset))
    split_index = min(
        range(len(offsets)),
        key=lambda index: (abs(offsets[index] - mid_shard * shard_bytes), -index),
    )
    left_shards = reference_kd_tree_shards(
        points[:split_index], start_shard, mid_shard, byte_offset, shard_bytes
    )
    return left_shards | reference_kd_tree_shards(
        points[split_index:], mid_shard, end_shard, offsets[split_index], shard_bytes
    )


def test_unsplit_groups_match_reference_kd_tree_shards(spark, large_corpus_plans):
    rng = random.Random(0)
    texts = [
        f"{group_id} {generate_text(group_id, rng.randint(1, 60))}"
        for group_id in range(400)
    ]
    axes = [[rng.random() ** power * 1000 for _ in texts] for power in (1, 3, 9)]
    rows = [
        (5 * group_id + copy_index, *row)
        for group_id, row in enumerate(zip(texts, *axes))
        for copy_index in range(5)
    ]
    docs_df = create_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, x DOUBLE, y DOUBLE, z DOUBLE"
    )
    actual = {
        (row.doc_id // 5, row.shard)
        for row in assign_shards(docs_df, ["x", "y", "z"], shards=24).collect()
    }

    log_axes = [list(map(math.log1p, axis)) for axis in axes]
    scaled_axes = [
        [(value - min(axis)) / (max(axis) - min(axis)) for value in axis]
        for axis in log_axes
    ]
    sizes = [5 * (len(text) + 8) for text in texts]
    assert actual == set(
        reference_kd_tree_shards(
            list(zip(range(400), sizes, *scaled_axes)), 0, 24, 0, sum(sizes) / 24
        ).items()
    )


@pytest.mark.parametrize(("copies", "sizes"), [(54, [54, 46]), (56, [50, 50])])
def test_group_is_split_only_if_it_would_exceed_tolerance(spark, copies, sizes):
    docs_df = spark.range(100).selectExpr(
        "id AS doc_id", f"IF(id < {copies}, 'xx', string(id)) AS text"
    )
    assert (
        assign_shards(docs_df, ["doc_id"], shards=2)
        .toPandas()
        .groupby("shard")
        .size()
        .tolist()
        == sizes
    )
