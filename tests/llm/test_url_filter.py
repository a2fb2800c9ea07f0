"""Test URL rules against reference SQL and the GBT classifier on held-out URLs. All URLs are synthetic."""

import math
import random
import re

import pytest

from paygauge.llm import url_filter
from paygauge.llm.queries import url_verdicts
from paygauge.llm.queries_sql import URL_RULES_SQL
from paygauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from tests.compare import create_dataframe
from tests.llm.corpus import assert_matches_sql, write_table

URLS = [
    "https://www.example.com/en/1",
    "https://WWW.Example.COM/en/",
    "https://awww.example.com/en/1?to=http://x.net/es/",
    "https://example.com/EN/1",
    "https://notexample.com/en/1",
    "https://example.com",
    "https://example.com?/en/",
    "https://example.com:80/en/",
    "https://É.net/es/#/fr/",
    "://net/fr/\nline",
    "https://x.net/de/" + "long/" * 20_000,
    "example.com/en/",
    "",
    None,
]
PAGE_SCHEMA = "page_id BIGINT, url STRING"


def test_rules_match_sql_and_all_edge_case_urls_get_a_verdict(spark, tmp_path):
    rows = [*enumerate(URLS), (0, URLS[0]), (None, URLS[2])]
    data_dir = write_table(tmp_path, "pages", [(*row, None) for row in rows])
    verdicts_df = spark.createDataFrame(url_verdicts(spark, data_dir).toArrow())
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, URL_RULES_SQL, data_dir, "pages")
    unmatched_rows = verdicts_df.where("rule IS NULL").collect()
    assert all(
        row.verdict == (BLOCK if row.block_probability > row.block_threshold else ALLOW)
        for row in unmatched_rows
    )


def test_classifies_unseen_urls_by_lexical_features_and_domain(spark):
    rng = random.Random(0)

    def make_url(index):
        site = f"site{rng.randrange(10)}"
        word = "".join(rng.choices("aeilnrst", k=6))
        return [
            f"https://{site}a.test/{word}/{index}",
            f"https://{site}b.test/{word}/{index}",
            f"https://{word}.test/{word}",
            f"https://{rng.getrandbits(60):x}.test/{word}?a=1&b={index}&c=3",
        ][index % 4]

    labeled_df = create_dataframe(
        spark,
        [(make_url(n), n % 2 == 1) for n in range(600)],
        "url STRING, blocked BOOLEAN",
    )
    results = classify_urls(
        create_dataframe(
            spark, [(n, make_url(n)) for n in range(600, 800)], PAGE_SCHEMA
        ),
        [],
        labeled_df,
    ).collect()
    assert (
        sum((row.verdict == BLOCK) == row.page_id % 2 for row in results) >= 0.97 * 200
    )


def test_training_on_rule_labels_blocks_similar_urls_and_allows_others(spark):
    rng = random.Random(0)
    # Neither path's letters appear elsewhere in the URL, so even the entropy feature cannot distinguish them.
    tracking_urls, similar_urls = (
        [
            f"https://{rng.randrange(10)}f3a9.ads.test/{path}?a=1&b={rng.randrange(3)}&c=3"
            for _ in range(count)
        ]
        for path, count in (("go", 200), ("on", 10))
    )
    content_urls = [
        f"https://site{n % 7}.test/{('en', 'de', 'fr', 'es')[n % 4]}/{n}"
        for n in range(600)
    ]
    rules = [Rule(BLOCK, "ads.test", "/go"), Rule(BLOCK, "test", "/es/")]
    verdicts_df = classify_urls(
        create_dataframe(
            spark, enumerate(tracking_urls + content_urls + similar_urls), PAGE_SCHEMA
        ),
        rules,
    )
    blocked_by_model = {
        row.url
        for row in verdicts_df.collect()
        if row.rule is None and row.verdict == BLOCK
    }
    assert sum(url in blocked_by_model for url in similar_urls) >= 0.8 * len(
        similar_urls
    )
    assert sum(url in blocked_by_model for url in content_urls) <= 0.05 * len(
        content_urls
    )


def test_allows_all_urls_without_labels(spark):
    assert {
        row.verdict
        for row in classify_urls(
            create_dataframe(spark, enumerate(URLS), PAGE_SCHEMA), []
        ).collect()
    } == {ALLOW}


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule(BLOCK, "test", "/ab"),
        Rule(ALLOW, "a.test"),
        Rule(ALLOW, "b.test"),
        Rule(BLOCK, "b.test"),
    ]
    results = apply_rules(
        create_dataframe(
            spark, enumerate(["http://a.test/ab", "http://b.test/"]), PAGE_SCHEMA
        ),
        rules,
    ).collect()
    assert [(row.rule, row.verdict) for row in results] == [
        ("a.test/", ALLOW),
        ("b.test/", BLOCK),
    ]


def test_lexical_features(spark):
    url = "http://a1-b.test/x//y.html?p=1&q=🚀#f"
    features = [column.alias(name) for name, column in lexical_features().items()]
    actual = (
        apply_rules(create_dataframe(spark, [(1, url)], PAGE_SCHEMA), [])
        .select(features)
        .first()
    )
    entropy = -sum(
        url.count(c) / len(url) * math.log2(url.count(c) / len(url)) for c in set(url)
    )
    assert (actual.length, actual.host_depth, actual.path_depth, actual.parameters) == (
        len(url),
        2,
        2,
        2,
    )
    assert (actual.digit_ratio, actual.entropy) == pytest.approx(
        (2 / len(url), entropy)
    )


def predict_from_tree_string(tree, features):
    """Predict by traversing the tree's debug string, where each level is indented by one more space."""
    lines = iter(tree.toDebugString.splitlines()[1:])
    depth = 2
    for line in lines:
        if leaf := re.fullmatch(rf" {{{depth}}}Predict: (.*)", line):
            return float(leaf[1])
        if branch := re.fullmatch(
            rf" {{{depth}}}(If|Else) \(feature (\d+) \S+ (.*)\)", line
        ):
            depth += branch[1] == "Else" or features[int(branch[2])] <= float(branch[3])


def test_suffix_statistics_tree_scores_and_threshold_match_reference(spark):
    rng, rows = random.Random(1), []
    for index in range(300):
        suffixes = (
            rng.choice(["org", "test"]),
            rng.choice("abcd"),
            rng.choice(["", ".exe", ".html"]),
        )
        blocked = rng.random() < (
            0.95 if suffixes[2] == ".exe" else 0.6 if suffixes[1] == "a" else 0.05
        )
        url = f"http://www.{suffixes[1]}.{suffixes[0]}/{index}{suffixes[2]}"
        rows += [(url, blocked, *suffixes)] * (1 + index % 2)
    labeled_df = create_dataframe(
        spark, [row[:2] for row in rows], "url STRING, blocked BOOLEAN"
    )
    classifier = UrlClassifier.fit(labeled_df, trees=3, depth=2)
    block_rate = sum(row[1] for row in rows) / len(rows)
    features_df = classifier._with_features(
        url_filter._with_suffixes(url_filter._with_host_and_path(labeled_df))
    )
    rows_by_url = {row.url: row for row in features_df.collect()}
    probabilities = dict(classifier.score(labeled_df.select("url")).collect())
    for url, _, *url_suffixes in rows:
        out_of_fold_rows, expected = [
            row for row in rows if rows_by_url[row[0]].fold != rows_by_url[url].fold
        ], []
        for part in (slice(0, 1), slice(0, 2), slice(2, 3)):
            labels = [
                blocked
                for _, blocked, *other_suffixes in out_of_fold_rows
                if other_suffixes[part] == url_suffixes[part]
            ]
            expected += [
                math.log1p(len(labels)),
                (sum(labels) + 10 * block_rate) / (len(labels) + 10),
            ]
        assert list(rows_by_url[url].features[-6:]) == pytest.approx(expected)
    for url in list(rows_by_url)[:25]:
        ensemble = classifier.ensembles[rows_by_url[url].fold % 2]
        leaf_values = [
            predict_from_tree_string(tree, rows_by_url[url].features)
            for tree in ensemble.trees
        ]
        assert probabilities[url] == pytest.approx(
            1 / (1 + math.exp(-2 * math.sumprod(leaf_values, ensemble.treeWeights)))
        )

    point = classifier.operating_point(0.85)
    flagged_labels = [
        blocked for url, blocked, *_ in rows if probabilities[url] > point.threshold
    ]
    assert (point.precision, point.recall) == pytest.approx(
        (
            sum(flagged_labels) / len(flagged_labels),
            sum(flagged_labels) / block_rate / len(rows),
        )
    )
    candidates = (
        [row[1] for row in rows if probabilities[row[0]] >= threshold]
        for threshold in set(probabilities.values())
        if threshold > 0.5
    )
    assert len(flagged_labels) == max(
        len(candidate)
        for candidate in candidates
        if sum(candidate) >= 0.85 * (len(candidate) + 1)
    )
    assert classifier.operating_point(1.0).threshold == 1


def test_weighted_sample_preserves_hot_key_weight(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS url", "id % 3 = 0 AS blocked"
    )
    sample_pdf = url_filter._weighted_sample(skewed_df, 1000).toPandas()
    assert len(sample_pdf) == 1000
    assert dict(sample_pdf.groupby("blocked")["weight"].sum()) == {
        True: 10_000,
        False: pytest.approx(20_000, rel=0.1),
    }


def make_labeled_urls(spark):
    url_expr = "concat('http://a.test/', id, IF(id % 3 = 0, '.exe', '')) AS url"
    return spark.range(300).selectExpr(
        url_expr, "(id % 3 = 0) != (id % 29 = 0) AS blocked"
    )


def test_threshold_uses_all_urls_when_training_on_a_sample(spark):
    labeled_df = make_labeled_urls(spark)
    classifier = UrlClassifier.fit(labeled_df, trees=2, depth=1, max_urls=60)
    point = classifier.operating_point(0.8)
    rows = classifier.score(labeled_df).collect()
    flagged_labels = [
        row.blocked for row in rows if row.block_probability > point.threshold
    ]
    assert point.precision == pytest.approx(sum(flagged_labels) / len(flagged_labels))
    assert point.recall == pytest.approx(
        sum(flagged_labels) / sum(row.blocked for row in rows)
    )


def test_fit_uses_all_urls_across_multiple_partitions(spark, monkeypatch):
    training_dfs = []
    monkeypatch.setattr(url_filter, "URLS_PER_TASK", 100)
    monkeypatch.delattr(url_filter, "_weighted_sample")
    monkeypatch.setattr(
        url_filter.GBTClassifier, "fit", lambda _, df: training_dfs.append(df)
    )
    UrlClassifier.fit(make_labeled_urls(spark))
    assert sum(train_df.count() for train_df in training_dfs) == 300
    assert [train_df.rdd.getNumPartitions() for train_df in training_dfs] == [3, 3]
