"""Route orders that fail validation to a quarantine table instead of the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from martforge.functions.business import has_invalid_status, has_invalid_total
from martforge.operators.joins import join_lookup
from martforge.outcome import Outcome
from martforge.quality.checks import PositiveTotal, Relationship, Unique
from martforge.quality.declarations import warehouse_checks
from martforge.quality.suite import count_failures
from martforge.sources.scratch import cached, staged
from martforge.sources.tables import Table


def broken_row_rules() -> list[Column]:
    """Return one expression per row-level rule: its name if the order violates it, else null."""
    return [
        when(isnull("order_date"), "null_date"),
        when(isnull("order_total"), "null_total"),
        when(has_invalid_status(), "bad_status"),
        when(has_invalid_total(), "bad_total"),
    ]


def quarantine_orders(
    orders: DataFrame, customers: DataFrame, clean: Table, quarantine: Table
) -> None:
    """Overwrite ``clean`` with valid orders and ``quarantine`` with the rest and their ``reasons``.

    Orders are joined only to the invalid ids, which are normally few enough to broadcast.
    The clean table is published only if the written data passes the declared order checks.
    """
    read_relation = {"src_orders": orders, "src_customers": customers}.get
    customer_fk_check = Relationship(
        "src_orders", "customer_id", "src_customers", "customer_id"
    )
    duplicate_ids = (
        Unique("src_orders", "order_id").violations(read_relation).select("order_id")
    )
    orphan_keys = customer_fk_check.missing_values(read_relation)

    def audit_clean_orders(written_df: DataFrame) -> None:
        checks = [check for check in warehouse_checks() if check.table == "src_orders"]
        checks.append(PositiveTotal("src_orders", "order_total"))
        results = count_failures(
            {"src_orders": written_df, "src_customers": customers}.get, checks
        )
        Outcome("checks of the clean orders", results).raise_on_failure()

    with (
        staged(
            duplicate_ids.withColumn("id_fault", lit("repeated_id"))
        ) as duplicate_ids,
        staged(
            orphan_keys.withColumn("customer_fault", lit("unknown_customer"))
        ) as orphan_keys,
    ):
        flagged = join_lookup(
            join_lookup(orders, orphan_keys, ["customer_id"]),
            duplicate_ids,
            ["order_id"],
        )
        reasons = concat_ws(",", "id_fault", "customer_fault", *broken_row_rules())
        with cached(
            flagged.select(*orders.columns, reasons.alias("reasons"))
        ) as validated:
            clean.replace(
                validated.filter(col("reasons") == "").drop("reasons"),
                audit=audit_clean_orders,
            )
            quarantine.replace(validated.filter(col("reasons") != ""))
