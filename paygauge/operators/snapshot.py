"""Snapshot of postings with a salary as of a cutoff date, joined with their role links."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge import schemas
from paygauge.cluster import broadcast_if_small, collect_if_small
from paygauge.functions.categories import encode
from paygauge.functions.dates import publication_date
from paygauge.operators.columns import serialize_row
from paygauge.sources.tables import Tables
from paygauge.sources.vocabulary import Vocabulary

# A posting with more links than one task should process is a skewed join key. The most skewed postings are
# broadcast; any others each account for under 0.1% of the links and use the regular join.
LINKS_PER_TASK = 20_000
MAX_BROADCAST_POSTINGS = 1_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_DELIVERY_IDS = 100_000
_SAMPLE_SIZE_PER_TASK = 1_000


class RoleLinks:
    """Links from postings to roles. Links may be duplicated, orphaned or missing."""

    def __init__(self, vacancy_roles: DataFrame, job_role: DataFrame) -> None:
        self.links = vacancy_roles.selectExpr("vacancy_id AS id", "role_id").filter(
            "id IS NOT NULL"
        )
        self._job_role = job_role

    @classmethod
    def from_tables(cls, tables: Tables) -> RoleLinks:
        return cls(tables.read("vacancy_roles"), tables.read("job_role"))

    @cached_property
    def _names(self) -> DataFrame:
        return broadcast_if_small(
            self._job_role.selectExpr("id AS role_id", "name AS role")
        )

    @cached_property
    def _crowded(self) -> dict[int, int]:
        """Link counts by skewed posting id, estimated from a sample since they only affect the join strategy."""
        fraction = min(1.0, _SAMPLE_SIZE_PER_TASK / LINKS_PER_TASK)
        counts_df = (
            self.links.sample(fraction, seed=0)
            .groupBy("id")
            .agg(F.ceil(F.count("*") / fraction).alias("links"))
        )
        skewed_df = counts_df.filter(F.col("links") > LINKS_PER_TASK).orderBy(
            F.desc("links"), "id"
        )
        return dict(skewed_df.take(MAX_BROADCAST_POSTINGS))

    def among(self, postings: DataFrame) -> RoleLinks:
        """Filter the links to the given postings with a semi join. Supports any number of postings."""
        links = self.links.join(postings.select("id"), "id", "left_semi")
        return RoleLinks(links.withColumnRenamed("id", "vacancy_id"), self._job_role)

    def of(self, postings: DataFrame) -> RoleLinks:
        """Filter the links to a small batch of postings with a broadcast semi join, to avoid shuffling all links.

        If the batch is too large to broadcast, the links are left unfiltered; joins on id give the same result.
        """
        ids = collect_if_small(postings.select("id"), MAX_DELIVERY_IDS)
        if ids is None:
            return self
        ids_df = F.broadcast(self.links.sparkSession.createDataFrame(ids))
        links = self.links.filter(
            F.col("id").between(*pc.min_max(ids["id"]).as_py().values())
        )
        return RoleLinks(
            links.join(ids_df, "id", "left_semi").withColumnRenamed("id", "vacancy_id"),
            self._job_role,
        )

    def named(self) -> DataFrame:
        """Return every link as ``(role_id, id, role)``; ``role`` is null if no role name is found."""
        return self.links.join(self._names, "role_id", "left")

    def coded(self, vocabulary: Vocabulary) -> DataFrame:
        """Like ``named``, with the role's code in place of its name."""
        return self.links.join(
            self._names.withColumn("role", encode("role", vocabulary)),
            "role_id",
            "left",
        )

    def counts(self) -> DataFrame:
        """Return the link count as ``(id, links)`` for every posting with at least one link."""
        return self.links.groupBy("id").agg(F.count("*").alias("links"))

    def code_sets(self, vocabulary: Vocabulary) -> DataFrame:
        """Return ``(id, roles)`` with each posting's sorted, distinct role codes, bounded by the vocabulary size."""
        return (
            self.coded(vocabulary)
            .groupBy("id")
            .agg(F.sort_array(F.collect_set("role")).alias("roles"))
        )

    def with_row_count(self, postings: DataFrame) -> DataFrame:
        """Add ``row_count``, the number of rows that ``attach`` would produce for each posting."""
        joined_df = postings.join(self.counts(), "id", "left")
        return joined_df.withColumn("row_count", F.coalesce("links", F.lit(1))).drop(
            "links"
        )

    def attach_ids(self, postings: DataFrame) -> DataFrame:
        """Left join postings to their links, adding ``role_id``. A posting without links yields one row.

        Adaptive query execution (AQE) cannot split skewed partitions on the right side of a left join, so the
        links of skewed postings are repartitioned evenly and those postings are broadcast. If they are too large
        to broadcast, they fall back to an inner join, which AQE can split.
        """
        if not self._crowded:
            return postings.join(self.links, "id", "left")
        is_skewed = F.col("id").isin(*self._crowded)
        non_skewed_df = postings.filter(~is_skewed).join(
            self.links.filter(~is_skewed), "id", "left"
        )
        parallelism = self.links.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            sum(self._crowded.values()) // LINKS_PER_TASK + 1, 16 * parallelism
        )
        skewed_df = postings.filter(is_skewed)
        skewed_links_df = self.links.filter(is_skewed)
        if (
            skewed_df.agg(F.sum(F.octet_length(serialize_row(skewed_df)))).first()[0]
            or 0
        ) > MAX_BROADCAST_BYTES:
            return non_skewed_df.unionByName(skewed_links_df.join(skewed_df, "id"))
        return non_skewed_df.unionByName(
            skewed_links_df.repartition(num_partitions).join(
                F.broadcast(skewed_df), "id"
            )
        )

    def attach(self, postings: DataFrame) -> DataFrame:
        """Like ``attach_ids``, with the role's name in ``role``."""
        return self.attach_ids(postings).join(self._names, "role_id", "left")


def with_date(postings: DataFrame) -> DataFrame:
    """Add ``date``, which is null where ``published_at`` cannot be parsed."""
    return postings.withColumn("date", publication_date(F.col("published_at")))


def filter_by_publication_date(
    postings: DataFrame, before: dt.date | None = None, since: dt.date | None = None
) -> DataFrame:
    """Keep postings with a valid ``date`` between ``since`` (inclusive) and ``before`` (exclusive).

    ISO dates sort lexicographically, so the filters are applied to the raw string column, where they can be
    pushed down to the scan and skip row groups.
    """
    if before is not None:
        postings = postings.filter(F.col("published_at") < before.isoformat())
    if since is not None:
        postings = postings.filter(F.col("published_at") >= since.isoformat())
    return with_date(postings).filter("date IS NOT NULL")


def salaried(postings: DataFrame) -> DataFrame:
    """Keep postings with a non-null salary, whether or not it can be parsed."""
    return postings.filter("salary IS NOT NULL")


def snapshot(
    postings: DataFrame, links: RoleLinks, cutoff: dt.date, since: dt.date | None = None
) -> DataFrame:
    """Build the raw stage: one row per role link for each posting with a salary published before ``cutoff``."""
    return links.attach(
        salaried(filter_by_publication_date(postings, cutoff, since))
    ).select(schemas.column_names(schemas.RAW_SCHEMA))
