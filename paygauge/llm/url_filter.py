"""Filtering URLs by rules, and by gradient-boosted trees on their lexical features where no rule fits.

Features are built-in expressions and the trees are MLlib's, so no URL leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygauge.llm.frames import skew_safe_join, stored, sanitize_text

ALLOW, BLOCK = "allow", "block"
# Rules become part of the query plan.
MAX_RULES = 2_000
MIN_PRECISION = 0.9
URLS_PER_TASK = 100_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"regexp_extract(path, '\\.[^./]*+\\z', 0)",
}
_FOLDS = 4
_PRIOR_WEIGHT = 10
_PROBABILITY_BANDS = 16_384


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For every row its ``page_id``, ``url``, ``host``, ``path``, and the fitting ``rule`` and its ``verdict``, if any.

    The host follows the first ``://``, with A to Z in lower case. A null URL or one without ``://`` has an empty
    host and path. The longest rule wins, then the one with the longer host, then the one that blocks.
    """
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"expected at most {MAX_RULES:,} rules, each to {ALLOW} or to {BLOCK}"
        )
    outcomes = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
        )
    ]
    outcome = F.coalesce(
        *outcomes, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parts = _with_host_and_path(pages.select("page_id", "url"))
    return parts.withColumn("outcome", outcome).select(
        *parts.columns, "outcome.rule", "outcome.verdict"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame | None = None,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """``apply_rules``, with the trees' verdict where no rule fits, their ``block_probability`` and ``block_threshold``.

    The trees learn from ``labelled``, which has ``url`` and a boolean ``blocked``. Without it they learn to tell the
    pages that a rule blocks from all the others. The pages that no rule fits count as allowed there, since rules name
    mostly what is unwanted; so such a page is blocked only if ``min_precision`` of the pages like it are.

    Trees that have no labels or never reach that precision allow everything. A null URL is judged like an empty one, a
    probability equal to the threshold allows, and null or repeated ids pass through. A repeated labelled URL counts
    each time. Other columns are ignored, URLs of any length are read whole, and no pages give no rows.
    """
    ruled = apply_rules(pages, rules)
    if labelled is None:
        labelled = ruled.select(
            "url", F.col("verdict").eqNullSafe(BLOCK).alias("blocked")
        )
    classifier = UrlClassifier.fit(labelled)
    threshold = classifier.operating_point(min_precision).threshold
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return classifier.score(ruled).withColumns(
        {"verdict": verdict, "block_threshold": F.lit(threshold)}
    )


@dataclass(frozen=True)
class OperatingPoint:
    """What blocking above a ``threshold`` achieves on held-out URLs. There is no precision if nothing is blocked."""

    threshold: float = 1.0
    precision: float | None = None
    recall: float = 0.0


@dataclass(frozen=True)
class UrlClassifier:
    """The trees, and for each kind of suffix how often each value was labelled and blocked.

    A hash deals all URLs into two halves. Each half is judged by the ensemble that learned from the other, so a
    labelled URL gets no echo of its own label, unless the other half had none.
    """

    ensembles: list[GBTClassificationModel]
    suffix_counts: dict[str, DataFrame]
    block_rate: float
    examples: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        trees: int = 12,
        depth: int = 4,
        max_urls: int | None = None,
    ) -> UrlClassifier:
        """Count suffixes and fit the trees on all labelled URLs, each weighted by its repeats.

        For a quick trial, ``max_urls`` fits the trees alone on a weighted sample. ``examples`` always has every URL.
        """
        rows = stored(
            _with_suffixes(
                _with_host_and_path(
                    labelled.select("url", "blocked").dropna(subset="blocked")
                )
            ),
            "labels",
        )
        total, blocked = rows.agg(F.count("*"), F.count_if("blocked")).first()
        if not total:
            return cls([], {}, 0.0)
        counted = cls(
            [],
            {suffix: _count_suffixes(rows, suffix) for suffix in _SUFFIXES},
            blocked / total,
        )
        distinct = rows.groupBy(rows.columns).agg(
            F.count("*").cast("double").alias("weight")
        )
        examples = counted._as_examples(distinct, total)
        lessons = (
            examples
            if max_urls is None
            else counted._as_examples(_weighted_sample(rows, max_urls), max_urls)
        )
        # MLlib's choice of thresholds follows the partitions and the order of the rows, so the rows alone decide both.
        tasks = math.ceil(lessons.count() / URLS_PER_TASK)
        lessons = (
            lessons.repartition(tasks, "url")
            .sortWithinPartitions("url", "label")
            .drop("url")
        )
        booster = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.3,
            seed=0,
            checkpointInterval=-1,
            weightCol="weight",
        )
        other_halves = (lessons.filter(F.col("fold") % 2 != half) for half in range(2))
        ensembles = [
            booster.fit(lessons if half.isEmpty() else half) for half in other_halves
        ]
        return replace(counted, ensembles=ensembles, examples=examples)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to rows with ``url``, whatever their other columns are called."""
        if not self.ensembles:
            return urls.withColumn("block_probability", F.lit(self.block_rate))
        rows = self._with_features(
            _with_suffixes(
                _with_host_and_path(urls.select(F.struct("*").alias("row"), "url"))
            )
        )
        others = [
            F.col("row")[name].alias(name)
            for name in urls.columns
            if name != "block_probability"
        ]
        return self._with_probability(rows).select(*others, "block_probability")

    def operating_point(self, min_precision: float = MIN_PRECISION) -> OperatingPoint:
        """The lowest threshold from one half up at which all labelled URLs, each held out, reach that precision.

        One more false alarm than was seen is assumed, so that a few lucky hits prove nothing.
        """
        if not self.ensembles:
            return OperatingPoint()
        by_chance = self._with_probability(self.examples).groupBy(
            F.col("block_probability").alias("chance")
        )
        levels = stored(
            by_chance.agg(
                F.expr("sum(weight * label) AS hits"), F.expr("sum(weight) AS alarms")
            ),
            "levels",
        )
        is_precise = F.col("hits") >= min_precision * (F.col("alarms") + 1)
        last = (
            _cumulative_counts_desc(levels.filter("chance > 0.5"), "hits", "alarms")
            .filter(is_precise)
            .orderBy("chance")
            .first()
        )
        if last is None:
            return OperatingPoint()
        below, blocked = levels.agg(
            F.max(F.when(levels.chance < last.chance, levels.chance)), F.sum("hits")
        ).first()
        threshold = 0.5 if below is None else max(0.5, (last.chance + below) / 2)
        return OperatingPoint(threshold, last.hits / last.alarms, last.hits / blocked)

    def _as_examples(self, weighted: DataFrame, most_rows: int) -> DataFrame:
        tasks = max(
            weighted.sparkSession.sparkContext.defaultParallelism,
            most_rows // URLS_PER_TASK,
        )
        described = self._with_features(weighted.repartition(tasks, "url"))
        return stored(
            described.selectExpr(
                "url", "fold", "features", "weight", "double(blocked) AS label"
            ),
            "features",
        )

    def _with_probability(self, rows: DataFrame) -> DataFrame:
        chances = []
        for half, trees in enumerate(self.ensembles):
            outputs = {
                trees.probabilityCol: f"by_{half}",
                trees.rawPredictionCol: "",
                trees.predictionCol: "",
            }
            rows = trees.transform(rows, outputs)
            chances.append(
                F.when(F.col("fold") % 2 == half, vector_to_array(f"by_{half}")[1])
            )
        return rows.withColumn("block_probability", F.coalesce(*chances))

    def _with_features(self, rows: DataFrame) -> DataFrame:
        """A URL sees the suffix counts of the folds other than its own, so its own label never reaches its features."""
        features = list(lexical_features().values())
        for suffix, counts in self.suffix_counts.items():
            rows = skew_safe_join(rows, counts, [suffix, "fold"], ["url"], "left")
            labelled, blocked = (
                F.coalesce(f"{suffix}_{name}", F.lit(0))
                for name in ("labelled", "blocked")
            )
            features += [
                F.log1p(labelled),
                (blocked + _PRIOR_WEIGHT * self.block_rate)
                / (labelled + _PRIOR_WEIGHT),
            ]
        return rows.withColumn(
            "features",
            array_to_vector(F.array(*(value.cast("double") for value in features))),
        )


def lexical_features() -> dict[str, Column]:
    """What the characters of ``url``, ``host`` and ``path`` tell."""
    url = sanitize_text("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)

    def share(text: Column, characters: str) -> Column:
        return F.regexp_count(text, F.lit(characters)) / F.greatest(
            F.length(text), F.lit(1)
        )

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "digit_ratio": share(url, "[0-9]"),
        "host_digit_ratio": share(host, "[0-9]"),
        "host_hyphen_ratio": share(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _entropy(text: Column) -> Column:
    """Bits per character."""

    def add(bits: Column, character: Column) -> Column:
        share = 1 - F.length(F.replace(text, character)) / F.length(text)
        return bits - share * F.log2(share)

    return F.when(text == "", 0.0).otherwise(
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)
    )


def _with_host_and_path(rows: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return rows.withColumns(
        {"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path}
    )


def _with_suffixes(rows: DataFrame) -> DataFrame:
    suffixes = {name: F.expr(expression) for name, expression in _SUFFIXES.items()}
    return rows.withColumns(
        suffixes | {"fold": F.pmod(F.xxhash64("url"), F.lit(_FOLDS))}
    )


def _cumulative_counts_desc(levels: DataFrame, *counts: str) -> DataFrame:
    """For each ``chance``, the ``counts`` of it and all higher ones. Only a row per band passes through one task."""
    banded = levels.withColumn("band", F.floor(F.col("chance") * _PROBABILITY_BANDS))
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    totals = banded.groupBy("band").agg(*(F.sum(name).alias(name) for name in counts))
    above = totals.select(
        "band",
        *(
            F.zeroifnull(F.sum(name).over(higher)).alias(f"{name}_above")
            for name in counts
        ),
    )
    within = Window.partitionBy("band").orderBy(F.desc("chance"))
    sums = (
        (F.col(f"{name}_above") + F.sum(name).over(within)).alias(name)
        for name in counts
    )
    return banded.join(F.broadcast(above), "band").select("chance", *sums)


def _weighted_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` distinct rows, each with the ``weight`` of the rows that it stands for.

    A row's chance grows with its repeats, so a frequent one is always taken and keeps its true count (Duffield, Lund
    and Thorup, "Priority sampling for estimation of arbitrary subset sums", JACM 2007).
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "url", "blocked"), 11) + 1
    ) / 2**53
    counted = (
        rows.groupBy(rows.columns)
        .count()
        .withColumn("priority", F.col("count") / uniform)
    )
    leading = stored(counted.orderBy(F.desc("priority")).limit(limit + 1), "url-sample")
    size, lowest = leading.agg(F.count("*"), F.min("priority")).first()
    bar = lowest if size > limit else 0.0
    return leading.filter(F.col("priority") > bar).select(
        *rows.columns, F.greatest("count", F.lit(bar)).alias("weight")
    )


def _count_suffixes(rows: DataFrame, suffix: str) -> DataFrame:
    """For each value of a suffix and each fold, the counts in all the other folds."""
    own = rows.groupBy(suffix, "fold").agg(
        F.count("*").alias("labelled"), F.count_if("blocked").alias("blocked")
    )
    others = own.withColumn(
        "fold", F.explode(F.expr(f"array_remove(sequence(0L, {_FOLDS - 1}L), fold)"))
    )
    sums = [F.sum(name).alias(f"{suffix}_{name}") for name in ("labelled", "blocked")]
    return stored(others.groupBy(suffix, "fold").agg(*sums), "suffix-counts")
