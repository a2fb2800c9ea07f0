"""Incrementally updated tables. Updates process only the changed data instead of rebuilding from full history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge import schemas
from paygauge.operators.cleaning import Cleaner
from paygauge.operators.history import RUN_KEY
from paygauge.operators.snapshot import RoleLinks, filter_by_publication_date, snapshot
from paygauge.sources.stored import (
    AppendOnlyTable,
    UpsertTable,
    UniqueKeyTable,
    get_latest_records,
)

# Sort key for posting versions. These columns are null in the initial load, so any fetch is newer.
FETCH_ORDER = ("fetched_at", "fetch_id")


def _as_initial_version(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "CAST(NULL AS BIGINT) AS fetch_id", "CAST(NULL AS TIMESTAMP) AS fetched_at", "*"
    )


class SnapshotStore:
    """A raw stage loaded incrementally by cutoff date. ``added_at`` records the cutoff at which each row was added."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendOnlyTable(
            spark, path, f"{schemas.RAW_SCHEMA}, added_at DATE", max_loads=None
        )

    @property
    def cutoff(self) -> dt.date | None:
        watermark = self.table.position
        return dt.date.fromisoformat(watermark) if watermark else None

    def advance(self, postings: DataFrame, links: RoleLinks, cutoff: dt.date) -> None:
        """Append the rows dated from the stored cutoff up to the new one. An earlier cutoff is a no-op."""
        new_df = snapshot(postings, links, cutoff, since=self.cutoff)
        self.table.append(
            new_df.withColumn("added_at", F.lit(cutoff)), position=cutoff.isoformat()
        )

    def read(self) -> DataFrame:
        return self.table.read()


class PostingStore:
    """Stores the latest version of each posting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UniqueKeyTable(
            spark, path, schemas.TABLE_SCHEMAS["vacancy_updates"], ["id"], FETCH_ORDER
        )

    def start_from(self, postings: DataFrame) -> None:
        """Write the initial load of postings, unless it has already been written."""
        self.table.append(_as_initial_version(postings), position=0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of fetched postings. Idempotent and safe for out-of-order batches."""
        self.table.upsert(updates)

    def read(self) -> DataFrame:
        id_col, *value_cols = schemas.column_names(schemas.TABLE_SCHEMAS["vacancy"])
        return self.table.read().select(id_col, "fetch_id", *value_cols)


class CleanStore:
    """A clean stage that replaces all rows of a posting when it is refetched."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cleaner: Cleaner,
        links: RoleLinks,
        cutoff: dt.date,
    ) -> None:
        schema = f"{schemas.CLEAN_SCHEMA}, fetched_at TIMESTAMP, fetch_id BIGINT"
        self.table = UpsertTable(spark, path, schema, ["id"], FETCH_ORDER)
        if self.table.position not in (None, cutoff.isoformat()):
            raise ValueError(
                f"the clean stage at {path} has the cutoff {self.table.position}"
            )
        self.cleaner = cleaner
        self.links = links
        self.cutoff = cutoff

    def start_from(self, postings: DataFrame) -> None:
        """Clean and write the initial load of postings, unless it has already been written."""
        self.table.append(
            self._clean(_as_initial_version(postings), self.links),
            position=self.cutoff.isoformat(),
        )

    def refresh(self, updates: DataFrame) -> None:
        """Clean only the fetched postings, inserting, updating or deleting their rows as needed."""
        latest_df = get_latest_records(updates, ["id"], FETCH_ORDER)
        # Each fetch gets a tombstone (a null-salary row) that supersedes the old rows if the posting no longer qualifies.
        tombstones = latest_df.select("id", *FETCH_ORDER)
        self.table.append(
            self._clean(latest_df, self.links.of(updates)).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    def read(self) -> DataFrame:
        """Return the clean rows with a ``refreshed`` flag."""
        df = self.table.read().filter("salary IS NOT NULL")
        return df.selectExpr(
            *schemas.column_names(schemas.CLEAN_SCHEMA),
            "fetch_id IS NOT NULL AS refreshed",
        )

    def _clean(self, postings: DataFrame, links: RoleLinks) -> DataFrame:
        return self.cleaner.clean_postings(
            filter_by_publication_date(postings, self.cutoff), links
        )


class RunHistory:
    """Stores the latest value of each logged metric step and the parameters of each run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.metrics = UniqueKeyTable(
            spark,
            f"{folder}/metrics",
            schemas.TABLE_SCHEMAS["run_metrics"],
            [*RUN_KEY, "metric", "step"],
            ["logged_at", "value"],
        )
        self.params = UniqueKeyTable(
            spark,
            f"{folder}/params",
            schemas.TABLE_SCHEMAS["run_params"],
            [*RUN_KEY, "name"],
        )

    def merge_metrics(self, run_metrics: DataFrame) -> None:
        """Upsert metrics, keeping the latest entry. Ties go to the greatest value, with NaN highest and null lowest."""
        self.metrics.upsert(run_metrics)

    def merge_params(self, run_params: DataFrame) -> None:
        self.params.upsert(run_params)

    def read_metrics(self) -> DataFrame:
        return self.metrics.read().drop("logged_at")

    def read_params(self) -> DataFrame:
        return self.params.read()
