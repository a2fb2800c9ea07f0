"""Salary estimates for raw postings, with the same cleaning and encoding as in training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.functions.salary import from_target
from paygauge.models.model import SalaryModel
from paygauge.operators.cleaning import POSTING_FEATURES, Cleaner, convert_salaries
from paygauge.operators.examples import is_scorable
from paygauge.operators.snapshot import RoleLinks
from paygauge.schemas import TEXT_COLUMNS


@dataclass(frozen=True)
class Estimator:
    """Pairs a salary model with the cleaner that preprocesses its inputs."""

    cleaner: Cleaner
    model: SalaryModel

    def __post_init__(self) -> None:
        if self.cleaner.vocabulary.widths != self.model.data.widths:
            raise ValueError(
                f"the model expects {self.model.data.widths} labels, not {self.cleaner.vocabulary.widths}"
            )

    def estimate(
        self, postings: DataFrame, links: RoleLinks, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per posting with ``id``, the ``keep`` columns, ``roles_scored`` and ``estimate``.

        The estimate is the mean prediction over the posting's distinct role codes. Postings missing text,
        experience, employment or role get zero roles scored and a null estimate. Text is encoded once per posting,
        before the role join, to avoid shuffling it.
        """
        settings = self.model.data
        regressor = self.model.regressor
        cleaned_df = self.cleaner.clean_fields(postings).withColumn("role", F.lit(0))
        flagged_df = cleaned_df.withColumn(
            "scorable", F.coalesce(is_scorable(settings), F.lit(False))
        )
        # Keep unscorable postings with placeholder values; joining them back later would clean every text twice.
        masked_df = flagged_df.selectExpr(
            "id",
            *keep,
            "scorable",
            *(f"IF(scorable, {name}, '') AS {name}" for name in TEXT_COLUMNS),
            *(f"IF(scorable, {name}, 0) AS {name}" for name in POSTING_FEATURES),
        )
        encoded_df = regressor.condense_text(masked_df, self.model.encoder)
        posting_roles_df = (
            encoded_df.join(links.code_sets(self.cleaner.vocabulary), "id", "left")
            .withColumn("role", F.explode_outer("roles"))
            .withColumns(
                {
                    "scorable": F.expr("scorable AND role IS NOT NULL"),
                    "role": F.expr("coalesce(role, 0)"),
                }
            )
        )
        estimate = F.when(
            F.col("scorable"), from_target(F.col("prediction"), settings.log_target)
        )
        return (
            regressor.predict_condensed(posting_roles_df, settings.widths)
            .groupBy("id", *keep)
            .agg(
                F.count_if("scorable").cast("int").alias("roles_scored"),
                F.avg(estimate).alias("estimate"),
            )
        )

    def compare_offers(self, dated_postings: DataFrame, links: RoleLinks) -> DataFrame:
        """Return the ``offered`` salary, ``estimate`` and their ``ratio`` for postings with a convertible salary."""
        converted_df = convert_salaries(
            dated_postings.filter("salary IS NOT NULL"), self.cleaner.settings
        )
        offers_df = converted_df.filter("status = 'ok'").withColumnRenamed(
            "salary", "offered"
        )
        scored_df = self.estimate(offers_df, links, keep=["date", "offered"])
        return scored_df.select(
            "id",
            "date",
            "offered",
            "estimate",
            F.try_divide("offered", "estimate").alias("ratio"),
        )
