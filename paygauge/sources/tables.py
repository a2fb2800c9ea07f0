"""A folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygauge import schemas
from paygauge.cluster import spread
from paygauge.sources.files import Location, create_overwrite_writer


class Tables:
    """Reads the tables in ``schemas.TABLE_SCHEMAS`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for text processing to use every core."""
        return spread(
            self.read(name), key=schemas.column_names(schemas.TABLE_SCHEMAS[name])[0]
        )

    def versions(self, *names: str) -> list[Any]:
        """Return version tokens that let a restartable job detect input changes."""
        return [self.location(name).version() for name in names]


def read_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``table`` from Parquet files arriving in ``input_dir``, creating the folder if needed.

    Overrides ``maxFileAge``, since by default Spark skips files more than a week older than the newest one.
    """
    Location(spark, input_dir).make_folder()
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def materialize_to_parquet(
    df: DataFrame, path: str, **partition_exprs: str
) -> DataFrame:
    """Write a DataFrame to Parquet, overwriting existing output, and read it back.

    ``partition_exprs`` maps partition column names to SQL expressions. The source columns stay in the files,
    since partition paths cannot distinguish an empty string from null.
    """
    output_df = df.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in partition_exprs.items())
    )
    create_overwrite_writer(output_df, path).save(
        format="parquet", partitionBy=list(partition_exprs) or None
    )
    return (
        df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .drop(*partition_exprs)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
