"""Lossless CSV reading and writing for exports and manually maintained lookup tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martforge.errors import ConcurrentWriteError, ValidationFailed
from martforge.operators.skew import row_salt
from martforge.sources import files
from martforge.sources.schemas import Schema, as_ddl
from martforge.sources.tables import FileFormat

_DIALECT = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}

# Nulls are written as empty fields and empty strings as "". Spark's reader conflates the two
# unless nullValue is non-empty, so it is set to a sentinel that never appears in the files.
CSV = FileFormat(
    "csv",
    write_options={
        **_DIALECT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable (one task per file), so cap their size.
        "maxRecordsPerFile": 1_000_000,
    },
    read_options={
        **_DIALECT,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    },
)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV with an explicit schema. A header mismatch or malformed row fails the job."""
    return spark.read.schema(as_ddl(schema)).options(**CSV.read_options).csv(path)


@dataclass(frozen=True)
class CsvExport:
    """A directory of exported CSV files and the schema they were written with."""

    spark: SparkSession
    folder: str
    schema: Schema

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.folder, self.schema)


def export_csv(df: DataFrame, location: str, order_by: Sequence[str] = ()) -> CsvExport:
    """Export ``df`` for external tools, replacing the CSV files in ``<location>/current``.

    Rows are sorted by ``order_by`` within and across files, in filename order. Ties are broken
    arbitrarily by a salt, so a skewed key can be spread over several tasks.

    The previous export stays in place until the new one is complete. It is then renamed to
    ``_replaced_<id>``, which Spark's readers ignore, and left for a retention policy to expire.
    """
    if len(df.columns) == 1 and not df.filter(df[0].isNull()).isEmpty():
        raise ValidationFailed(
            "a lone null would be a blank line, which CSV readers skip"
        )
    if order_by:
        df = df.withColumn("_spread", row_salt(df))
        df = df.orderBy(*order_by, "_spread").drop("_spread")
    spark = df.sparkSession
    current_path = f"{location}/current"
    export_id = uuid.uuid4().hex
    df.write.options(**CSV.write_options).csv(f"{location}/_draft_{export_id}")
    files.move(spark, current_path, f"{location}/_replaced_{export_id}")
    if not files.move(spark, f"{location}/_draft_{export_id}", current_path):
        raise ConcurrentWriteError(f"another export took the place of {current_path}")
    return CsvExport(spark, current_path, dict(df.dtypes))
