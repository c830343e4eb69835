"""Project configuration: a migration's sources and output locations.

See ``examples/project.toml`` for all settings. ``${NAME}`` in a string is replaced by that
environment variable, which keeps passwords out of the file.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martforge.errors import ConfigurationError
from martforge.migration.extract import LegacyDatabase
from martforge.outcome import Outcome
from martforge.plans.migration import Migration
from martforge.quality.checks import Check
from martforge.quality.declarations import parse_checks, warehouse_checks
from martforge.reconcile.counts import TOLERANCE_PCT, table_counts
from martforge.sources.catalog import format_path_relation
from martforge.sources.jdbc import Database, extract_table, read_jdbc
from martforge.sources.readers import lowercase_column_names
from martforge.sources.tables import Table
from martforge.warehouse.build import Warehouse
from martforge.warehouse.environments import Sources, Target
from martforge.warehouse.names import STAGING, CatalogSchemas
from martforge.warehouse.seeds import read_seeds


@dataclass(frozen=True)
class SourceSettings:
    """Settings for one source: a directory, catalog table, published table or database table."""

    path: str | None = None
    format: str = "parquet"
    catalog_table: str | None = None
    published: str | None = None
    database_table: str | None = None
    split_column: str | None = None
    ranges: int = 8

    def __post_init__(self):
        locations = (self.path, self.catalog_table, self.published, self.database_table)
        if sum(location is not None for location in locations) != 1:
            raise TypeError(
                "give exactly one of path, catalog_table, published and database_table"
            )
        if self.database_table and not self.split_column:
            raise TypeError("a database_table needs a split_column")

    def read(self, spark: SparkSession, database: Database | None) -> DataFrame:
        if self.path:
            return spark.read.format(self.format).load(self.path)
        if self.catalog_table:
            return spark.table(self.catalog_table)
        if self.published:
            return lowercase_column_names(Table(spark, self.published).read())
        return read_jdbc(
            spark, database, self.database_table, self.split_column, self.ranges
        )

    def in_sql(self, spark: SparkSession, view_name: str) -> str | None:
        """Return a table reference that any session can use in a FROM clause, if there is one.

        A published table is registered as ``view_name``. Returns None for temporary views, and
        for database tables, whose credentials must stay out of the catalog.
        """
        if self.path:
            return format_path_relation(self.format, self.path)
        if self.published:
            Table(spark, self.published, views={view_name: "*"}).refresh_views()
            return view_name
        if (
            self.catalog_table
            and not spark.catalog.getTable(self.catalog_table).isTemporary
        ):
            return self.catalog_table
        return None


@dataclass(frozen=True)
class EnvironmentSettings:
    """Source, mart storage and catalog settings for one environment."""

    sources: Mapping[str, SourceSettings]
    database: Database | None = None
    file_format: str = "parquet"
    catalog: CatalogSchemas | None = None
    dictionary: LegacyDatabase | None = None

    def __post_init__(self):
        if set(self.sources) != set(Sources._fields):
            raise TypeError(f"the sources must be {', '.join(Sources._fields)}")
        if not self.database and any(
            source.database_table for source in self.sources.values()
        ):
            raise TypeError("a database_table needs a database")
        if self.dictionary and not self.database:
            raise TypeError("a dictionary needs a database")


@dataclass(frozen=True)
class Project:
    """Validated settings from a project file."""

    location: str
    seeds: str
    legacy: EnvironmentSettings
    lakehouse: EnvironmentSettings
    checks: list[Check] = field(default_factory=warehouse_checks)
    tolerance_pct: float = TOLERANCE_PCT

    def warehouse(self, spark: SparkSession, target: Target) -> Warehouse:
        env = self.legacy if target == Target.LEGACY else self.lakehouse
        source_dfs = {
            name: source.read(spark, env.database)
            for name, source in env.sources.items()
        }
        sources = Sources(**source_dfs)
        warehouse = Warehouse(
            target, sources, self.location, env.file_format, env.catalog
        )
        if not env.catalog:
            return warehouse
        warehouse.prepare_names(STAGING)
        sql_refs = {
            name: source.in_sql(spark, env.catalog.source_name(name))
            for name, source in env.sources.items()
        }
        return replace(
            warehouse,
            sources_in_sql={name: sql for name, sql in sql_refs.items() if sql},
        )

    def migration(self, spark: SparkSession) -> Migration:
        return Migration(
            self.warehouse(spark, Target.LEGACY),
            self.warehouse(spark, Target.LAKEHOUSE),
            read_seeds(spark, self.seeds),
            Table(spark, f"{self.location}/stage_log"),
            self.checks,
            self.tolerance_pct,
        )

    def extract(self, spark: SparkSession) -> Outcome | DataFrame:
        """Extract each legacy database table to its published lakehouse location.

        With a data dictionary, migrate the whole database, apply the type mappings, and return
        the validation report. Otherwise, return the row counts of the extracted tables.
        """
        extracts = {
            name: (source, Table(spark, destination))
            for name, source in self.legacy.sources.items()
            if source.database_table
            and (destination := self.lakehouse.sources[name].published)
        }
        connection = self.legacy.database
        legacy_db = self.legacy.dictionary
        if legacy_db:
            requested_tables = {
                _unqualified_name(source.database_table): table
                for source, table in extracts.values()
            }
            table_names = connection.table_names(spark, legacy_db.name)
            existing_names = {name.lower(): name for name in table_names}
            if missing := sorted(requested_tables.keys() - existing_names):
                raise ConfigurationError(
                    f"{legacy_db.name} has no table {', '.join(missing)}"
                )
            destinations = {
                existing_names[name]: table for name, table in requested_tables.items()
            }
            return legacy_db.migrate(
                spark, connection, f"{self.location}/extracted", destinations
            )
        if not extracts:
            raise ConfigurationError(
                "no legacy database_table has a published lakehouse source"
            )
        for source, table in extracts.values():
            partition_args = source.split_column, source.ranges
            extract_table(connection, source.database_table, *partition_args, table)
        extracted_dfs = {name: table.read() for name, (_, table) in extracts.items()}
        return table_counts(extracted_dfs, Target.LAKEHOUSE.value)


def load_project(path: str | Path) -> Project:
    """Load and validate a project file. The ``checks`` path is resolved relative to the file."""
    path = Path(path)
    settings = _expand_env_vars(tomllib.loads(path.read_text()))
    if "checks" in settings:
        settings["checks"] = parse_checks(
            (path.parent / settings["checks"]).read_text()
        )
    for target in Target:
        env = settings.get(target, {})
        catalog_factory = partial(CatalogSchemas.of, target)
        factories = {
            "database": Database,
            "dictionary": LegacyDatabase,
            "catalog": catalog_factory,
        }
        for name in factories.keys() & env:
            env[name] = _parse_section(factories[name], env[name], f"{target}.{name}")
        env["sources"] = {
            name: _parse_section(SourceSettings, source, f"{target}.sources.{name}")
            for name, source in env.get("sources", {}).items()
        }
        settings[target] = _parse_section(EnvironmentSettings, env, target)
    return _parse_section(Project, settings, path.name)


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2].strip('"').lower()


def _parse_section(factory: Callable, settings: dict, section_name: str):
    try:
        return factory(**settings)
    except TypeError as error:
        raise ConfigurationError(f"{section_name}: {error}") from error


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ConfigurationError(f"the environment variable {match[1]} is not set")
    return os.environ[match[1]]
