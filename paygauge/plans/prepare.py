"""Data preparation: ingest, preprocess, split and validate, as individual steps or one restartable job."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paygauge import schemas
from paygauge.operators.cleaning import Cleaner, require_convertible_salaries
from paygauge.operators.columns import serialize_row
from paygauge.operators.snapshot import RoleLinks, salaried, snapshot
from paygauge.operators.splitting import SalarySplit
from paygauge.operators.validation import (
    VALIDATED_FIELDS,
    count_failures,
    is_valid,
    cast_fields,
    with_errors,
)
from paygauge.plans.stages import run_stage
from paygauge.settings import Settings, SplitSettings
from paygauge.sources.csv_files import (
    read_csv_as_text,
    read_csv_by_name,
    read_header,
    read_csv_with_record_numbers,
    get_split_paths,
    write_csv,
    write_splits,
)
from paygauge.sources.files import Location
from paygauge.sources.sqlite_files import read_sqlite
from paygauge.sources.tables import (
    Tables,
    create_local_dataframe,
    materialize_to_parquet,
)
from paygauge.sources.vocabulary import (
    Vocabulary,
    read_vocabulary_json,
    standard_stop_words,
)

# A directory of Parquet tables, a SQLite file or a directory of them, or an existing raw or clean CSV stage.
SOURCE_KINDS = ("tables", "databases", "raw", "clean")

_COUNT_COLUMNS = (
    "row_count",
    "invalid_rows",
    *(f"bad_{name}" for name in VALIDATED_FIELDS),
)

log = logging.getLogger(__name__)


def ingest(tables: Tables, cutoff: dt.date, raw_path: str) -> None:
    """Write the snapshot before ``cutoff`` as the raw stage."""
    write_csv(
        snapshot(tables.read_spread("vacancy"), RoleLinks.from_tables(tables), cutoff),
        raw_path,
    )


def ingest_databases(
    spark: SparkSession, database_path: str, cutoff: dt.date, raw_path: str
) -> None:
    """Like ``ingest``, but read SQLite files with both filters pushed down. A link and its posting may be in different files."""
    postings = salaried(read_sqlite(spark, database_path, "vacancy"))
    links = RoleLinks(
        *(
            read_sqlite(spark, database_path, table)
            for table in ("vacancy_roles", "job_role")
        )
    )
    write_csv(snapshot(postings, links, cutoff), raw_path)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read a raw stage written by any tool. IDs are omitted here and downstream unless both ``id`` and ``role_id`` exist."""
    return read_csv_by_name(
        spark,
        raw_path,
        schemas.RAW_SCHEMA,
        optional=schemas.ID_COLUMNS,
        keep_empty_text=True,
    )


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read a clean stage or split written by any tool. ID columns are optional."""
    return read_csv_by_name(
        spark, clean_path, schemas.CLEAN_SCHEMA, optional=schemas.ID_COLUMNS
    )


def read_splits(spark: SparkSession, splits_dir: str) -> DataFrame:
    """Read and union the three splits as clean rows with a ``split`` column."""
    split_dfs = (
        read_clean(spark, path).withColumn("split", F.lit(name))
        for name, path in get_split_paths(splits_dir).items()
    )
    return reduce(DataFrame.union, split_dfs)


def import_stage(spark: SparkSession, file_path: str, table_path: str) -> DataFrame:
    """Import a raw, clean or split file as a Parquet table, overwriting any previous import, and return the table.

    Each record becomes a row, and ``record_no`` is its position in the file. A file with a ``date`` column is treated
    as a raw stage. Each ID column is kept if present, and empty strings become null. The file is read in parallel
    across all cores and is not modified.
    """
    schema = (
        schemas.RAW_SCHEMA
        if "date" in read_header(spark, file_path)
        else schemas.CLEAN_SCHEMA
    )
    return materialize_to_parquet(
        read_csv_with_record_numbers(
            spark, file_path, schema, optional=schemas.ID_COLUMNS
        ),
        table_path,
    )


def preprocess(
    spark: SparkSession, raw_path: str, cleaner: Cleaner, clean_path: str
) -> dict[str, int]:
    """Transform the raw stage into the clean stage, collecting row and column counts for both in the same pass."""
    raw_df = read_raw(spark, raw_path)
    if cleaner.settings.strict:
        require_convertible_salaries(raw_df, cleaner.settings)
    raw_observation = Observation()
    clean_observation = Observation()
    row_count = F.count("*").alias("rows")
    clean_df = cleaner.clean_raw(raw_df.observe(raw_observation, row_count))
    write_csv(clean_df.observe(clean_observation, row_count), clean_path)
    counts = {
        "raw_rows": raw_observation.get["rows"],
        "raw_columns": len(raw_df.columns),
        "clean_rows": clean_observation.get["rows"],
        "clean_columns": len(clean_df.columns),
    }
    log.info("preprocessed %s: %s", raw_path, counts)
    (Location(spark, clean_path) / "_counts.json").write_json(counts)
    return counts


def split(
    spark: SparkSession, clean_path: str, settings: SplitSettings, splits_dir: str
) -> DataFrame:
    """Write the clean stage as three splits. Return each row's IDs (if any), ``salary``, ``salary_bin`` and ``split``.

    Rows without IDs are hashed by content. The stage is scanned twice: to find the cut points and to write the splits.
    A third scan is needed only when a cut falls inside a group of duplicate rows, to number them.
    """
    clean_df = read_clean(spark, clean_path)
    id_cols = [name for name in schemas.ID_COLUMNS if name in clean_df.columns]
    salary_split = SalarySplit.fit(
        clean_df, id_cols or [serialize_row(clean_df)], settings, carry=id_cols
    )
    write_splits(salary_split.assign(clean_df).drop("salary_bin"), splits_dir)
    return salary_split.summary()


def validate(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return one row per named CSV split, with per-field failure counts and a ``passed`` flag.

    Splits are validated concurrently. A split that is missing a column or is unreadable fails without stopping
    the others. The counts for an unreadable split are null.
    """
    with ThreadPoolExecutor(len(schemas.SPLITS)) as pool:
        results = list(
            pool.map(
                lambda name: {"split": name, **_validate_split(spark, paths[name])},
                paths,
            )
        )
    for result in results:
        log.info("validated %s", result)
    counts_ddl = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    return create_local_dataframe(
        spark,
        (result.values() for result in results),
        f"split STRING, {counts_ddl}, passed BOOLEAN",
    )


def _validate_split(spark: SparkSession, path: str) -> dict[str, object]:
    try:
        df = read_csv_as_text(spark, path)
        counts = count_failures(cast_fields(df)).first().asDict()
    except (AnalysisException, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and "FAILED_READ_FILE" not in str(error):
            raise
        log.warning("cannot read %s: %s", path, error)
        return dict.fromkeys(_COUNT_COLUMNS) | {"passed": False}
    return counts | {
        "passed": counts["invalid_rows"] == 0
        and set(VALIDATED_FIELDS) <= set(df.columns)
    }


def quarantine_invalid(df: DataFrame, output_dir: str) -> DataFrame:
    """In one pass, write each row by split under ``outcome=valid`` or, with its errors, ``outcome=quarantine``."""
    return materialize_to_parquet(
        with_errors(df),
        output_dir,
        outcome="IF(valid, 'valid', 'quarantine')",
        set="split",
    )


@dataclass(frozen=True)
class Source:
    """A dataset's input: a ``path`` of one of the ``SOURCE_KINDS``, plus the vocabulary and stop words for cleaning."""

    spark: SparkSession
    kind: str
    path: str
    vocabulary: Vocabulary
    stop_words: Sequence[str]

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_KINDS:
            raise ValueError(f"kind must be one of {SOURCE_KINDS}")

    @classmethod
    def from_tables(cls, tables: Tables) -> Source:
        cleaner = Cleaner.from_tables(tables)
        return cls(
            tables.spark,
            "tables",
            tables.folder.path,
            cleaner.vocabulary,
            cleaner.stop_words,
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        kind: str,
        path: str,
        vocabulary_file: str,
        stop_words: Sequence[str] | None = None,
    ) -> Source:
        """Create a source with a JSON vocabulary. ``stop_words`` defaults to the standard list."""
        vocabulary = Vocabulary.from_table(read_vocabulary_json(spark, vocabulary_file))
        return cls(
            spark,
            kind,
            path,
            vocabulary,
            standard_stop_words() if stop_words is None else stop_words,
        )

    def version(self) -> list:
        """Return a fingerprint for change detection. Databases are modified in place, so every file is checked."""
        if self.kind == "tables":
            return Tables(self.spark, self.path).versions(
                "vacancy", "vacancy_roles", "job_role"
            )
        return sorted(
            (file.uri, file.size, file.modified)
            for file in Location(self.spark, self.path).files()
        )

    def ingest(self, cutoff: dt.date, raw_path: str) -> None:
        if self.kind == "tables":
            ingest(Tables(self.spark, self.path), cutoff, raw_path)
        else:
            ingest_databases(self.spark, self.path, cutoff, raw_path)


@dataclass(frozen=True)
class PreparedDataset:
    """The rows of all three splits (with ``split`` and ``valid``), the split stage's token, and the vocabulary."""

    rows: DataFrame
    token: str
    vocabulary: Vocabulary


def prepare(
    source: Source, cutoff: dt.date | None, output: str, settings: Settings = Settings()
) -> PreparedDataset:
    """Write ``raw``, ``clean``, ``sets`` and ``validation`` under ``output``, skipping up-to-date stages.

    If the source is an existing raw or clean stage, it is used as is, with no cutoff, and only downstream stages are written.
    """
    if (cutoff is None) != (source.kind in ("raw", "clean")):
        raise ValueError(
            "tables and databases need a cutoff, and an existing stage takes none"
        )
    spark = source.spark
    cleaner = Cleaner(source.vocabulary, source.stop_words, settings.cleaning)
    raw, clean, splits, report = (
        Location(spark, source.path if name == source.kind else f"{output}/{name}")
        for name in ("raw", "clean", "sets", "validation")
    )
    token = source.version()
    if cutoff is not None:
        token = run_stage(raw, [token, cutoff], lambda: source.ingest(cutoff, raw.path))
    if source.kind != "clean":
        token = run_stage(
            clean,
            [token, asdict(cleaner)],
            lambda: preprocess(spark, raw.path, cleaner, clean.path),
        )
    token = run_stage(
        splits,
        [token, settings.split],
        lambda: split(spark, clean.path, settings.split, splits.path),
    )
    run_stage(
        report,
        token,
        lambda: write_csv(
            validate(spark, get_split_paths(splits.path)).coalesce(1), report.path
        ),
    )
    return PreparedDataset(
        read_splits(spark, splits.path).withColumn("valid", is_valid()),
        token,
        source.vocabulary,
    )
