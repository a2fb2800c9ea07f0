"""Incrementally updated Parquet tables that remain readable during writes.

Each batch is written to a new folder, called a *load*, and is committed only once a new manifest lists it.
Nothing is overwritten or deleted, so an interrupted write leaves the previous table state intact.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paygauge.sources.files import Location

# A writer's high-water mark: a micro-batch ID or an ISO date.
Position = int | str

MAX_LOADS = 32


class AppendOnlyTable:
    """An append-only Parquet table.

    When there are more than ``max_loads`` loads, recent small loads are compacted so that a long-running
    stream does not accumulate small files. Pass None to disable automatic compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_loads: int | None = MAX_LOADS,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.max_loads = max_loads
        self._root = Location(spark, path)
        self._last_seen = {"number": 0, "loads": [], "position": None}

    @property
    def position(self) -> Position | None:
        """The most recently committed position, if any."""
        return self._manifest()["position"]

    def append(self, df: DataFrame, position: Position | None = None) -> None:
        """Append a load unless the table has already reached ``position``, which makes replays idempotent."""
        manifest = self._manifest()
        if (
            position is not None
            and manifest["position"] is not None
            and manifest["position"] >= position
        ):
            return
        loads = [*manifest["loads"], self._write(df, manifest)]
        self._commit(manifest, loads, position)
        if self.max_loads and len(loads) > self.max_loads:
            # Rewrite a load only when later loads total more than half its size, to amortize the compaction cost.
            candidates = (
                index for index in range(len(loads)) if _needs_compaction(loads[index:])
            )
            self.compact(skip=next(candidates, len(loads)))

    def compact(self, skip: int = 0) -> None:
        """Compact all but the first ``skip`` loads into one. A single-load table is read with a plain scan."""
        manifest = self._manifest()
        retained = manifest["loads"][:skip]
        to_compact = manifest["loads"][skip:]
        if len(to_compact) > 1:
            self._commit(
                manifest, [*retained, self._write(self._resolve(to_compact), manifest)]
            )

    def read(self) -> DataFrame:
        return self._resolve(self._manifest()["loads"]).select(self.schema.names)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted load folders. Safe to delete when there are no active readers or writers."""
        active_folders = {load["folder"] for load in self._manifest()["loads"]}
        load_folders = (name for name in self._root.names() if name.startswith("load-"))
        return [
            (self._root / name).path
            for name in load_folders
            if name not in active_folders
        ]

    def _manifest_file(self, number: int) -> Location:
        return self._root / f"_manifests/{number:012d}.json"

    def _manifest(self) -> dict:
        """Return the latest manifest. Numbers are contiguous, so exponential search avoids a directory listing."""
        number, step = self._last_seen["number"], 1
        while step:
            found = self._manifest_file(number + step).exists()
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number > self._last_seen["number"]:
            self._last_seen = self._manifest_file(number).read_json()
        return self._last_seen

    def _write(self, df: DataFrame, prev_manifest: dict) -> dict:
        folder = f"load-{uuid.uuid4().hex}"
        location = self._root / folder
        load_df = df.to(self.schema).selectExpr(
            "*", f"{prev_manifest['number'] + 1}L AS _load"
        )
        self._writer(load_df).parquet(location.path)
        return {"folder": folder, "bytes": location.size()}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _commit(
        self, prev_manifest: dict, loads: list[dict], position: Position | None = None
    ) -> None:
        number = prev_manifest["number"] + 1
        manifest_file = self._manifest_file(number)
        if manifest_file.exists():
            raise RuntimeError(
                f"another writer changed {self._root.path}; run this delivery again"
            )
        position = prev_manifest["position"] if position is None else position
        manifest_file.write_json(
            {"number": number, "loads": loads, "position": position}
        )

    def _scan(self, loads: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_load", "long")
        )
        return reader.parquet(*((self._root / load["folder"]).path for load in loads))

    def _resolve(self, loads: Sequence[dict]) -> DataFrame:
        """Return the merged contents of consecutive loads."""
        return self._scan(loads)


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table that keeps only the rows with the highest ``version`` for each key.

    For each of its keys, a load must contain all rows of a single version. Write cost scales with the load
    rather than the table, since loads are only appended and superseded rows are filtered out on read. Version
    ties are resolved in favor of the later load. Keys are compared null-safely, and null is the lowest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.version = list(version)

    def _resolve(self, loads: Sequence[dict]) -> DataFrame:
        """Merge the loads, filtering the large base load with a single anti join against only the changed keys."""
        if len(loads) <= 1:
            return self._scan(loads)
        base_df = self._stamped(loads[:1])
        changes_df = self._stamped(loads[1:])
        latest_df = self._latest_stamps(changes_df).alias("latest")
        unchanged_df = base_df.alias("own").join(
            latest_df, self._same_key_and_stamp("<"), "left_anti"
        )
        if self.version:
            # Late-arriving data can have an older version than the base load.
            latest_df = latest_df.join(
                self._latest_stamps(base_df).alias("own"),
                self._same_key_and_stamp(">"),
                "left_anti",
            )
        upserted_df = changes_df.alias("own").join(
            latest_df, self._same_key_and_stamp("="), "left_semi"
        )
        return unchanged_df.union(upserted_df)

    def _stamped(self, loads: Sequence[dict]) -> DataFrame:
        """Scan the loads and add a ``_stamp`` column that orders rows by version, then by load."""
        stamp = F.struct(*self.version, "_load") if self.version else F.col("_load")
        return self._scan(loads).withColumn("_stamp", stamp)

    def _latest_stamps(self, stamped_df: DataFrame) -> DataFrame:
        return stamped_df.groupBy(self.key).agg(F.expr("max(_stamp) AS _stamp"))

    def _same_key_and_stamp(self, comparison: str) -> Column:
        key_condition = " AND ".join(
            f"own.{name} <=> latest.{name}" for name in self.key
        )
        return F.expr(f"{key_condition} AND own._stamp {comparison} latest._stamp")


class UniqueKeyTable(UpsertTable):
    """An ``UpsertTable`` with one row per key."""

    def upsert(self, df: DataFrame, position: Position | None = None) -> None:
        """Upsert a batch that may contain duplicates or multiple versions of a key."""
        self.append(get_latest_records(df, self.key, self.version), position)

    def _resolve(self, loads: Sequence[dict]) -> DataFrame:
        if _needs_compaction(loads):
            # Avoiding a shuffle of the base load saves little here, so use one shuffle instead of the joins.
            return get_latest_records(
                self._scan(loads), self.key, [*self.version, "_load"]
            )
        return super()._resolve(loads)


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key. Spark deduplicates within each task first, so key skew is not an issue."""
    if not version:
        return df.dropDuplicates(list(key))
    window = Window.partitionBy(*key).orderBy(*(F.desc(name) for name in version))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def _needs_compaction(loads: Sequence[dict]) -> bool:
    return (
        len(loads) > 1
        and 2 * sum(load["bytes"] for load in loads[1:]) > loads[0]["bytes"]
    )
