"""Migration pipeline: seed, build and test each environment, then compare the two."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martforge.errors import ConfigurationError
from martforge.operators.rows import union_all
from martforge.outcome import Outcome, pass_if
from martforge.plans.verify import compare_warehouses
from martforge.quality.checks import Check
from martforge.quality.declarations import warehouse_checks
from martforge.reconcile.counts import TOLERANCE_PCT
from martforge.session import create_literal_df
from martforge.sources.tables import Table
from martforge.warehouse.build import Warehouse
from martforge.warehouse.names import MARTS

log = logging.getLogger(__name__)

STAGES = (
    "legacy_seed",
    "legacy_build",
    "legacy_test",
    "lakehouse_seed",
    "lakehouse_build",
    "lakehouse_test",
    "compare",
)

_StageCounts = tuple[int, int]


@dataclass(frozen=True)
class Migration:
    """A resumable pipeline that builds, tests and compares both warehouses, logging each stage."""

    legacy: Warehouse
    lakehouse: Warehouse
    lookups: Mapping[str, DataFrame]
    stage_log: Table
    checks: Sequence[Check] = field(default_factory=warehouse_checks)
    tolerance_pct: float = TOLERANCE_PCT

    def run(
        self,
        run_id: str,
        stages: Collection[str] = STAGES,
        continue_on_failure: bool = False,
    ) -> Outcome:
        """Run the selected stages in order and return a report with one row per stage.

        A stage with failures stops the run unless ``continue_on_failure`` is set. Completed
        stages are logged under ``run_id`` and skipped when the run is resumed.
        """
        if unknown_stages := set(stages).difference(STAGES):
            raise ConfigurationError(
                f"unknown stages: {', '.join(sorted(unknown_stages))}"
            )
        if not stages:
            raise ConfigurationError("a run needs at least one stage")
        log_entries = self._logged(run_id).collect() if self.stage_log.exists() else []
        failures_by_stage = {row.stage: row.failures for row in log_entries}
        for stage in (stage for stage in STAGES if stage in stages):
            if stage not in failures_by_stage:
                failures_by_stage[stage] = self._run_stage(stage, run_id)
            if failures_by_stage[stage] and not continue_on_failure:
                break
        return Outcome(
            f"migration run {run_id}", self._logged(run_id).orderBy("stage_no")
        )

    def _run_stage(self, stage: str, run_id: str) -> int:
        item_count, failure_count = self._actions(run_id)[stage]()
        log.info("%s: %d items, %d failures", stage, item_count, failure_count)
        entry_df = create_literal_df(
            self.stage_log.spark,
            [(run_id, STAGES.index(stage) + 1, stage, item_count, failure_count)],
            "run_id string, stage_no int, stage string, items long, failures long",
        )
        self.stage_log.append(
            entry_df.withColumn("status", pass_if(col("failures") == 0))
        )
        return failure_count

    def _actions(self, run_id: str) -> dict[str, Callable[[], _StageCounts]]:
        actions = {"compare": self._compare}
        for warehouse in (self.legacy, self.lakehouse):
            actions[f"{warehouse.target}_seed"] = partial(self._seed, warehouse)
            actions[f"{warehouse.target}_build"] = partial(
                self._build, warehouse, run_id
            )
            actions[f"{warehouse.target}_test"] = partial(self._test, warehouse)
        return actions

    def _seed(self, warehouse: Warehouse) -> _StageCounts:
        return _count_total_rows(warehouse.seed(self.lookups).values()), 0

    def _build(self, warehouse: Warehouse, run_id: str) -> _StageCounts:
        warehouse.build(run_id=run_id)
        return _count_total_rows([warehouse.mart(name) for name in MARTS]), 0

    def _test(self, warehouse: Warehouse) -> _StageCounts:
        return len(self.checks), warehouse.check(self.checks).failures

    def _compare(self) -> _StageCounts:
        comparison = compare_warehouses(self.legacy, self.lakehouse, self.tolerance_pct)
        return comparison.rows.count(), comparison.failures

    def _logged(self, run_id: str) -> DataFrame:
        return self.stage_log.read().filter(col("run_id") == run_id).drop("run_id")


def _count_total_rows(tables: Collection[Table]) -> int:
    return union_all(table.read().select() for table in tables).count()
