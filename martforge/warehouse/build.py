"""Build and publish the warehouse models for one environment."""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martforge.errors import ConfigurationError
from martforge.functions.dates import MONTH_PARTITION_COLUMNS
from martforge.history.snapshot import Snapshot
from martforge.outcome import Outcome
from martforge.quality.checks import Check
from martforge.quality.suite import PassthroughView, run_suite
from martforge.session import run_concurrently
from martforge.sources import schemas
from martforge.sources.catalog import create_schema, create_view, publish_view
from martforge.sources.tables import FileFormat, Table
from martforge.warehouse import models
from martforge.warehouse.environments import Sources, Target
from martforge.warehouse.names import (
    CORE_MARTS,
    MARKETING_MARTS,
    MARTS,
    SNAPSHOT,
    STAGING,
    CatalogSchemas,
)
from martforge.warehouse.seeds import store_seeds

log = logging.getLogger(__name__)

MODEL_GROUPS = {
    "all": (*STAGING, *MARTS),
    "staging": STAGING,
    "marts": MARTS,
    "core": CORE_MARTS,
    "marketing": MARKETING_MARTS,
}


@dataclass(frozen=True)
class Warehouse:
    """The warehouse for one environment, stored under ``<root>/<target>``.

    If ``catalog`` is set, lookups, marts and the customer history are registered as persistent
    views that are refreshed on every write. Staging views are also registered for the sources in
    ``sources_in_sql``, which maps each one to a FROM clause expression valid in any session.
    """

    target: Target
    sources: Sources
    root: str
    file_format: str = "parquet"
    catalog: CatalogSchemas | None = None
    sources_in_sql: Mapping[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.sources.orders.sparkSession

    @property
    def location(self) -> str:
        return f"{self.root}/{self.target}"

    @property
    def check_results(self) -> Table:
        return Table(self.spark, f"{self.location}/check_results")

    def mart(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.location}/marts/{name}",
            partition_by=MONTH_PARTITION_COLUMNS if name == "fact_orders" else (),
            file_format=FileFormat(self.file_format),
            views={self.catalog.name_of(name): "*"} if self.catalog else {},
        )

    def snapshot(self) -> Snapshot:
        """Return the customer history snapshot."""
        name = self.prepare_names([SNAPSHOT]).get(SNAPSHOT)
        return Snapshot(
            self.spark, f"{self.location}/snapshots/customers", catalog_name=name
        )

    def lookup(self, name: str) -> DataFrame | None:
        """Read a lookup table, or return None for the legacy environment, which uses no lookups."""
        if self.target == Target.LEGACY:
            return None
        return Table(self.spark, f"{self.location}/seeds/{name}").read()

    def relation(self, name: str) -> DataFrame:
        """Resolve a name to a source, a staging view, the ephemeral customer rollup or a mart.

        Resolving a staging model also publishes it as the view ``<target>_<name>``.
        """
        layer, _, entity = name.partition("_")
        if name in MARTS:
            return self.mart(name).read()
        if name in STAGING:
            source_name = f"src_{entity}"
            df = models.stage(
                self.relation(source_name),
                schemas.DECLARED[source_name],
                self.target.value,
            )
            return publish_view(df, f"{self.target}_{name}")
        if name == "int_customer_orders":
            return models.int_customer_orders(
                *map(self.relation, ("stg_customers", "stg_orders"))
            )
        if layer == "src" and entity in Sources._fields:
            return getattr(self.sources, entity)
        raise ConfigurationError(f"the warehouse has no relation named {name!r}")

    def seed(self, lookups: Mapping[str, DataFrame]) -> dict[str, Table]:
        """Write the lookup tables used by the dimensions."""
        names = self.prepare_names(lookups)
        return store_seeds(self.spark, lookups, f"{self.location}/seeds", names)

    def check(self, checks: Sequence[Check]) -> Outcome:
        """Run checks and publish the results. A staging view shares its source's scans."""
        changed_columns = {"data_source", *schemas.AUDIT_TIMESTAMPS}
        passthrough_views = {
            name: PassthroughView(name.replace("stg_", "src_"), changed_columns)
            for name in STAGING
        }
        return run_suite(self.relation, checks, self.check_results, passthrough_views)

    def build(
        self,
        selection: Iterable[str] = ("all",),
        run_id: str | None = None,
        now: datetime | None = None,
    ) -> "Warehouse":
        """Build the selected models or model groups.

        Each mart is committed atomically with the ID of the run that built it, so retrying a
        failed build with the same ``run_id`` skips the marts that already completed.
        """
        selected_models = {
            model for name in selection for model in MODEL_GROUPS.get(name, [name])
        }
        if unknown := selected_models.difference(MODEL_GROUPS["all"]):
            raise ConfigurationError(f"unknown models: {', '.join(sorted(unknown))}")
        run_id, now = run_id or uuid.uuid4().hex, now or datetime.now(UTC)
        log.info("building the %s warehouse as run %s", self.target, run_id)
        self.prepare_names(selected_models)
        for name in selected_models.intersection(STAGING):
            self._stage(name)
        for layer in (CORE_MARTS, MARKETING_MARTS):
            names = [name for name in layer if name in selected_models]
            run_concurrently(
                self.spark, (partial(self._store, name, run_id, now) for name in names)
            )
        return self

    def prepare_names(self, relations: Iterable[str]) -> dict[str, str]:
        """Create the relations' schemas and return their catalog names, if a catalog is set."""
        if not self.catalog:
            return {}
        for schema in set(map(self.catalog.schema_of, relations)):
            create_schema(self.spark, schema, f"{self.location}/schemas/{schema}")
        return {relation: self.catalog.name_of(relation) for relation in relations}

    def _stage(self, name: str) -> None:
        self.relation(name)
        entity = name.removeprefix("stg_")
        if self.catalog and entity in self.sources_in_sql:
            source_df = getattr(self.sources, entity)
            declared_schema = schemas.DECLARED[f"src_{entity}"]
            select_list = models.build_staging_select_list(
                source_df, declared_schema, self.target.value
            )
            query = f"SELECT {select_list} FROM {self.sources_in_sql[entity]}"
            create_view(self.spark, self.catalog.name_of(name), query)
        elif self.catalog:
            log.warning(
                "%s lasts only for this session: others cannot read its source", name
            )

    def _store(self, name: str, run_id: str, now: datetime) -> None:
        table = self.mart(name)
        if table.notes.get("run_id") == run_id:
            log.info("%s was already built by this run", name)
            table.refresh_views()
        else:
            table.replace(self._mart_rows(name, now), {"run_id": run_id})

    def _mart_rows(self, name: str, now: datetime) -> DataFrame:
        read = self.relation
        if name == "dim_customers":
            regions_df = self.lookup("region_mapping")
            rollup_df = read("int_customer_orders")
            return models.dim_customers(
                read("stg_customers"), rollup_df, regions_df, now
            )
        if name == "dim_products":
            categories_df = self.lookup("product_category_mapping")
            return models.dim_products(read("stg_products"), categories_df, now)
        if name == "fact_orders":
            return models.fact_orders(read("stg_orders"), now)
        return models.customer_sales_summary(
            read("dim_customers"), read("fact_orders"), now
        )
