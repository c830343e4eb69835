"""Incrementally maintain an SCD Type 2 history table, one full extract at a time.

Merge rules, shared with ``martforge.history.replay``:

* Each extract is deduplicated by key, keeping the row with the latest ``updated_at``.
* That row opens a version at its ``updated_at`` if the key has no open version, or if it is
  newer than the open version. Changed values with an equal or older timestamp are ignored.
* A row with a null ``updated_at`` marks its key as present but changes nothing.
* With hard deletes, an open version whose key is missing is closed at the extract timestamp.
* A validity boundary never precedes the key's previous one, so versions cannot overlap.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from martforge.errors import ValidationFailed
from martforge.functions.dates import wall_clock
from martforge.functions.text import quoted
from martforge.operators.rows import get_latest_per_key
from martforge.sources.scratch import staged
from martforge.sources.tables import Table

log = logging.getLogger(__name__)

_VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", "is_latest")


def build_initial_versions(extract: DataFrame, key: str) -> DataFrame:
    """Build the initial history from the first extract."""
    latest = get_latest_per_key(
        extract.filter(isnotnull("updated_at")), [key], "updated_at"
    )
    scd_values = (lit(1), col("updated_at"), wall_clock(None), lit(True))
    return latest.withColumns(dict(zip(_VERSION_COLUMNS, scd_values, strict=True)))


def build_next_versions(
    latest: DataFrame, extract: DataFrame, key: str, deleted_at: datetime | None
) -> DataFrame:
    """Return the ``latest`` versions after merging an extract, plus any newly opened versions.

    Keys missing from the extract are closed at ``deleted_at``; ``None`` leaves them open.
    """
    old = latest.alias("old")
    new = get_latest_per_key(extract, [key], "updated_at").alias("new")
    is_open = old[key].isNotNull() & old.valid_to.isNull()
    opens_version = new.updated_at.isNotNull() & (
        ~is_open | (new.updated_at > old.updated_at)
    )
    new_valid_from = greatest(new.updated_at, old.valid_from, old.valid_to)
    old_valid_to = when(~is_open, old.valid_to).when(opens_version, new_valid_from)
    if deleted_at:
        old_valid_to = old_valid_to.when(
            new[key].isNull(), greatest(wall_clock(deleted_at), old.valid_from)
        )

    def build_version(df: DataFrame, *scd_values: Column) -> Column:
        values = [*(df[column] for column in extract.columns), *scd_values]
        names = [*extract.columns, *_VERSION_COLUMNS]
        return struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    old_version = build_version(
        old, old.version_no, old.valid_from, old_valid_to, ~opens_version
    )
    new_version = build_version(
        new, zeroifnull(old.version_no) + 1, new_valid_from, wall_clock(None), lit(True)
    )
    return (
        old.join(new, old[key] == new[key], "full")
        .select(inline(array(old_version, when(opens_version, new_version))))
        .filter(isnotnull("version_no"))
    )


@dataclass(frozen=True)
class Snapshot:
    """The SCD Type 2 history of one table, stored at ``location``.

    Latest and superseded versions are stored in separate partitions. A run reads and rewrites
    only the former and appends to the latter, so its cost does not grow with the history.
    Set ``catalog_name`` to expose the result of ``read`` to other sessions as a view.
    """

    spark: SparkSession
    location: str
    key: str = "customer_id"
    hard_deletes: bool = True
    catalog_name: str | None = None

    @property
    def table(self) -> Table:
        views = {self.catalog_name: ", ".join(self._shown)} if self.catalog_name else {}
        location = f"{self.location}/history"
        return Table(self.spark, location, ["is_latest"], rebalance=False, views=views)

    @property
    def _shown(self) -> list[str]:
        scd_id = f"md5(concat_ws('|', {quoted(self.key)}, version_no)) AS scd_id"
        return ["* EXCEPT (is_latest)", scd_id]

    @property
    def set_aside(self) -> Table:
        """Quarantine table for rows with a null key or ``updated_at``, partitioned by run."""
        return Table(
            self.spark, f"{self.location}/set_aside", ["run_no"], rebalance=False
        )

    @property
    def merged_extracts(self) -> list[datetime]:
        """Timestamps of the extracts already merged, in ascending order."""
        return [
            datetime.fromisoformat(text)
            for text in self.table.notes.get("extracts", [])
        ]

    def read(self) -> DataFrame:
        """Read all versions, each with a stable ``scd_id`` surrogate key."""
        return self.table.read().selectExpr(*self._shown)

    def create_if_missing(self, template_df: DataFrame) -> None:
        """Create an empty, readable history for the schema of ``template_df`` if none exists."""
        if not self.table.exists():
            self.table.replace(build_initial_versions(template_df.limit(0), self.key))

    def apply(
        self, extract: DataFrame, extracted_at: datetime, metadata: dict | None = None
    ) -> None:
        """Merge one full extract. Skip it if already merged; raise if it is out of order."""
        for run_no in self._runs_for([extracted_at]):
            audit_columns = {
                "extracted_at": wall_clock(extracted_at),
                "run_no": lit(run_no),
            }
            self._set_unusable_aside(extract.withColumns(audit_columns), [run_no])
            self._merge(extract, extracted_at, metadata or {})

    def apply_all(self, extracts: DataFrame, extract_times: Sequence[datetime]) -> None:
        """Merge the extracts whose ``extracted_at`` is in ``extract_times``, oldest first.

        One scan stages the pending extracts partitioned by run, so each merge reads only its own.
        """
        columns = extracts.drop("extracted_at").columns
        if not (runs := self._runs_for(extract_times)):
            return self.create_if_missing(extracts.select(*columns))
        run_times = {
            run_no: wall_clock(timestamp) for run_no, timestamp in runs.items()
        }
        run_no_col = coalesce(
            *(when(col("extracted_at") == run_times[n], n) for n in run_times)
        )
        pending_df = extracts.filter(col("extracted_at").isin(*run_times.values()))
        with staged(
            pending_df.withColumn("run_no", run_no_col), partition_by=["run_no"]
        ) as staged_df:
            self._set_unusable_aside(
                staged_df.select(*columns, "extracted_at", "run_no"), runs
            )
            for run_no, timestamp in runs.items():
                self._merge(
                    staged_df.filter(col("run_no") == run_no).select(*columns),
                    timestamp,
                    {},
                )

    def _runs_for(self, extract_times: Sequence[datetime]) -> dict[int, datetime]:
        """Return the timestamps of unmerged extracts, keyed by their assigned run number."""
        applied = self.merged_extracts
        pending = sorted(set(extract_times).difference(applied))
        if applied and pending and pending[0] < applied[-1]:
            raise ValidationFailed(
                f"the extract of {pending[0]} is older than the history"
            )
        if applied and not pending:
            log.info("the history already holds every given extract")
            self.table.refresh_views()
        return dict(enumerate(pending, len(applied) + 1))

    def _set_unusable_aside(self, df: DataFrame, run_numbers: Iterable[int]) -> None:
        invalid_df = df.filter(isnull("updated_at") | isnull(self.key))
        self.set_aside.replace_partitions(
            invalid_df, [(run_no,) for run_no in run_numbers]
        )

    def _merge(
        self, extract: DataFrame, extracted_at: datetime, metadata: dict
    ) -> None:
        applied = self.merged_extracts
        extract = extract.filter(isnotnull(self.key))
        if applied:
            latest = self.table.read().filter("is_latest")
            deleted_at = extracted_at if self.hard_deletes else None
            versions = build_next_versions(latest, extract, self.key, deleted_at)
        else:
            versions = build_initial_versions(extract, self.key)
        extract_times = [
            timestamp.isoformat() for timestamp in (*applied, extracted_at)
        ]
        self.table.replace_partitions(
            versions, [(True,)], {**metadata, "extracts": extract_times}
        )
