"""Streaming jobs that process incoming postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paygauge import schemas
from paygauge.cluster import spread
from paygauge.operators.cleaning import Cleaner, convert_salaries
from paygauge.operators.estimates import Estimator
from paygauge.operators.snapshot import (
    RoleLinks,
    filter_by_publication_date,
    salaried,
    with_date,
)
from paygauge.operators.validation import with_errors
from paygauge.plans.incremental import FETCH_ORDER
from paygauge.settings import CleaningSettings
from paygauge.sources.by_id import IdFilter, IdTable
from paygauge.sources.files import Location
from paygauge.sources.stored import AppendOnlyTable, UniqueKeyTable, get_latest_records
from paygauge.streaming.job import StreamJob


class SnapshotStream(StreamJob):
    """Builds the raw stage from separate streams of postings and role links.

    A link can arrive arbitrarily late, so a stream-stream join would have to keep every posting's text in state
    indefinitely. Instead, postings and links are stored separately, keyed by id. Each micro-batch looks up stored links
    for its postings and stored postings for its links, and appends only the new rows. The placeholder row for a posting
    without links is filtered out on read once a link arrives.
    """

    sources = ("vacancy", "vacancy_roles")

    def __init__(
        self, spark: SparkSession, folder: str, job_role: DataFrame, cutoff: dt.date
    ) -> None:
        super().__init__(spark, folder)
        if Location(spark, f"{folder}/raw").exists():
            raise ValueError(
                f"{folder} does not keep its history by id; start the stream in a new folder"
            )
        self.job_role = job_role
        self.cutoff = cutoff
        self.postings = IdTable(
            spark,
            f"{folder}/postings",
            f"{schemas.TABLE_SCHEMAS['vacancy']}, date DATE",
        )
        self.links = IdTable(spark, f"{folder}/links", "id BIGINT, role_id BIGINT")
        self.rows = AppendOnlyTable(
            spark, f"{folder}/rows", f"{schemas.RAW_SCHEMA}, link STRING"
        )

    def writer(self, postings: DataFrame, links: DataFrame) -> DataStreamWriter:
        tagged_postings = salaried(
            filter_by_publication_date(postings, self.cutoff)
        ).withColumn("is_link", F.lit(False))
        tagged_links = links.filter("vacancy_id IS NOT NULL").selectExpr(
            "vacancy_id AS id", "role_id", "true AS is_link"
        )
        return tagged_postings.unionByName(
            tagged_links, allowMissingColumns=True
        ).writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        df = self.rows.read()
        late_linked_ids = df.filter("link = 'late'").select("id").distinct()
        unlinked_df = df.filter("link = 'none'").join(
            late_linked_ids, "id", "left_anti"
        )
        return df.filter("link != 'none'").union(unlinked_df).drop("link")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the joined rows before updating the history, so lookups only ever see earlier batches."""
        postings = batch_df.filter("NOT is_link").select(self.postings.schema.names)
        links = batch_df.filter("is_link").select(self.links.schema.names)
        known_links = self._with_names(
            self.links.rows_of(IdFilter.of(postings)).union(links)
        )
        with_counts_df = postings.join(known_links.counts(), "id", "left")
        new_df = (
            known_links.attach(with_counts_df)
            .withColumn("link", F.expr("nvl2(links, 'in time', 'none')"))
            .drop("links")
        )
        late_df = (
            self._with_names(links)
            .attach(self.postings.rows_of(IdFilter.of(links)))
            .withColumn("link", F.lit("late"))
        )
        self.rows.append(new_df.unionByName(late_df), position=batch_id)
        self.postings.append(postings, position=batch_id)
        self.links.append(links, position=batch_id)

    def _with_names(self, links: DataFrame) -> RoleLinks:
        return RoleLinks(links.withColumnRenamed("id", "vacancy_id"), self.job_role)


class CleanStream(StreamJob):
    """Cleans and validates postings with any parseable date, and quarantines invalid records.

    Missing salaries and outliers are not errors to fix, so those postings are dropped rather than quarantined.
    """

    sources = ("vacancy",)

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: Cleaner, links: RoleLinks
    ) -> None:
        super().__init__(spark, folder)
        self.cleaner = cleaner
        self.links = links
        schema = f"{schemas.CLEAN_SCHEMA}, date DATE"
        self.valid = AppendOnlyTable(spark, f"{folder}/valid", schema)
        error_fields = "published_at STRING, salary_text STRING, reason STRING, errors ARRAY<STRING>"
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", f"{schema}, {error_fields}"
        )

    def writer(self, postings: DataFrame) -> DataStreamWriter:
        reason = F.expr(
            "CASE WHEN date IS NULL THEN 'bad_date' WHEN status NOT IN ('ok', 'missing') THEN status END"
        )
        flagged_df = convert_salaries(
            with_date(postings), self.cleaner.settings
        ).withColumn("reason", reason)
        return flagged_df.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self.valid.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        in_range_df = spread(batch_df, "id").filter("in_range AND reason IS NULL")
        validated_df = with_errors(
            self.cleaner.clean_priced(in_range_df, self.links.of(batch_df))
        ).persist()
        try:
            self.valid.append(validated_df.filter("valid"), position=batch_id)
            invalid_df = validated_df.filter("NOT valid").withColumn(
                "reason", F.lit("invalid")
            )
            rejected_df = batch_df.filter("reason IS NOT NULL").select(
                "id", "date", "published_at", "salary_text", "reason"
            )
            self.quarantine.append(
                invalid_df.unionByName(rejected_df, allowMissingColumns=True),
                position=batch_id,
            )
        finally:
            validated_df.unpersist()


class EstimateStream(StreamJob):
    """Estimates the salary for the latest version of each fetched posting."""

    sources = ("vacancy_updates",)

    def __init__(
        self, spark: SparkSession, folder: str, estimator: Estimator, links: RoleLinks
    ) -> None:
        super().__init__(spark, folder)
        self.estimator = estimator
        self.links = links
        schema = "id BIGINT, fetched_at TIMESTAMP, fetch_id BIGINT, roles_scored INT, estimate DOUBLE"
        self.estimates = UniqueKeyTable(
            spark, f"{folder}/estimates", schema, ["id"], FETCH_ORDER
        )

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self.estimates.read().drop("fetched_at")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_records(batch_df, ["id"], FETCH_ORDER)
        estimates = self.estimator.estimate(
            latest_df, self.links.of(batch_df), keep=FETCH_ORDER
        )
        self.estimates.append(estimates, position=batch_id)


class DailyIntakeStream(StreamJob):
    """Aggregates salary status counts and the mean salary by publication date. Keeps one state row per day."""

    sources = ("vacancy",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: CleaningSettings = CleaningSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        schema = (
            "date DATE, postings BIGINT, missing BIGINT, unconvertible BIGINT, out_of_range BIGINT, "
            "in_range BIGINT, mean_salary DOUBLE"
        )
        self.days = UniqueKeyTable(spark, f"{folder}/days", schema, ["date"])

    def writer(self, postings: DataFrame) -> DataStreamWriter:
        daily_stats = (
            convert_salaries(with_date(postings), self.settings)
            .groupBy("date")
            .agg(
                F.count("*").alias("postings"),
                F.expr("count_if(status = 'missing') AS missing"),
                F.expr(
                    "count_if(status IN ('malformed', 'unknown_currency')) AS unconvertible"
                ),
                F.expr("count_if(status = 'ok' AND NOT in_range) AS out_of_range"),
                F.expr("count_if(in_range) AS in_range"),
                F.expr("avg(IF(in_range, salary, NULL)) AS mean_salary"),
            )
        )
        return daily_stats.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.days.append(df)
        )

    def read(self) -> DataFrame:
        return self.days.read()
