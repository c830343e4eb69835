"""Customer deduplication jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martforge.identity import contacts, matching, names
from martforge.sources.readers import read_source
from martforge.sources.scratch import scratch_folder
from martforge.sources.tables import Table


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are transitively linked by shared emails or phone numbers."""
    customers = read_source(spark, data_dir, "src_customers")
    return contacts.group_customers(customers, contacts.build_contact_edges(customers))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers with similar names in the same postal code."""
    return names.find_similar_customers(read_source(spark, data_dir, "src_customers"))


def customer_match_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge customers into one record per person using learned per-field match weights.

    Also saves the weights and the crosswalk table from customer id to person id.
    """
    location = location or scratch_folder(spark)
    records = matching.prepare_match_records(
        read_source(spark, data_dir, "src_customers")
    )
    person_ids = matching.assign_person_ids(
        records, Table(spark, f"{location}/match_weights")
    )
    crosswalk = Table(spark, f"{location}/customer_persons").replace(person_ids)
    return matching.merge_records(records, crosswalk.read())
