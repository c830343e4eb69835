"""Load manually maintained lookup files (seeds) into typed tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martforge.session import run_concurrently
from martforge.sources.csv_files import read_csv
from martforge.sources.schemas import LOOKUPS
from martforge.sources.tables import Table


def read_seeds(spark: SparkSession, seed_dir: str) -> dict[str, DataFrame]:
    """Read each lookup from ``<seed_dir>/<name>.csv``. Explicit schemas keep '07' a string."""
    return {
        name: read_csv(spark, f"{seed_dir}/{name}.csv", schema)
        for name, schema in LOOKUPS.items()
    }


def store_seeds(
    spark: SparkSession,
    lookups: Mapping[str, DataFrame],
    location: str,
    catalog_names: Mapping[str, str] | None = None,
) -> dict[str, Table]:
    """Overwrite each lookup table under ``location``. An invalid file leaves its table intact."""
    views = {
        name: {catalog_names[name]: "*"} if catalog_names else {} for name in lookups
    }
    tables = {
        name: Table(spark, f"{location}/{name}", views=views[name]) for name in lookups
    }
    run_concurrently(
        spark, (partial(tables[name].replace, df) for name, df in lookups.items())
    )
    return tables


def union_seeds(tables: Mapping[str, Table]) -> DataFrame:
    """Union the stored lookups by column name, adding a ``seed`` column with the lookup name."""
    seed_dfs = (
        table.read().select(lit(name).alias("seed"), "*")
        for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), seed_dfs
    )
