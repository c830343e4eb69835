"""Sync a target table with its source by merging only the mismatched keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from martforge.errors import ValidationFailed
from martforge.operators.bags import count_row_occurrences, fingerprints_match
from martforge.operators.joins import KeySet
from martforge.operators.merge import replace_keys
from martforge.reconcile.values import diff_rows
from martforge.sources.scratch import materialize
from martforge.sources.tables import Table


def get_repair_log(target: Table) -> Table:
    """Return the table that logs repair actions for ``target``, partitioned by ``repair_no``."""
    return Table(
        target.spark, f"{target.location}_repairs", ["repair_no"], rebalance=False
    )


def repair(source: DataFrame, target: Table, key: str, grouped_by: str) -> DataFrame:
    """Insert, replace and delete rows by key so ``target`` matches ``source``; return the actions.

    Actions are logged before they are applied, and the repaired table is published only after
    validation against the source. An interrupted repair therefore leaves the target unchanged,
    and a rerun overwrites the same log entry. See ``diff_rows`` for ``grouped_by``.
    """
    target_df = target.read()
    sides = {"source": source.select(*target_df.columns), "target": target_df}
    repair_no = target.notes.get("repair_no", 0) + 1
    keys = KeySet(materialize(diff_rows(sides, grouped_by).select(key).distinct()), key)
    planned_actions = _actions(sides, keys).withColumn("repair_no", lit(repair_no))
    log_df = (
        get_repair_log(target)
        .replace_partitions(planned_actions, [(repair_no,)])
        .read()
    )

    def validate_against_source(repaired_df: DataFrame) -> None:
        if not fingerprints_match(repaired_df, source):
            raise ValidationFailed(
                f"{target.location} would still differ from its source"
            )

    updates = keys.within(sides["source"])
    replace_keys(
        target, keys, updates, {"repair_no": repair_no}, audit=validate_against_source
    )
    repaired_keys = keys.within(target.read().select(key))
    counts_after = repaired_keys.groupBy(key).agg(count("*").alias("rows_after"))
    actions = log_df.filter(col("repair_no") == repair_no).drop("repair_no")
    return actions.join(counts_after, key, "left").fillna(0, ["rows_after"])


def _actions(sides: dict[str, DataFrame], keys: KeySet) -> DataFrame:
    action = (
        when(col("target_copies") == 0, "insert")
        .when(col("source_copies") == 0, "delete")
        .otherwise("replace")
    )
    keys_by_side = {
        side: keys.within(df.select(keys.key)) for side, df in sides.items()
    }
    rows_before = col("target_copies").alias("rows_before")
    return count_row_occurrences(keys_by_side).select(
        keys.key, action.alias("action"), rows_before
    )
