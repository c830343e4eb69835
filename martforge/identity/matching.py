"""Match customer records that belong to the same person and merge them into a golden record."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    nullif,
    pmod,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    trim,
    when,
    xxhash64,
)

from martforge.functions.text import ascii_lower
from martforge.identity import contacts, names
from martforge.identity.weights import AGREEMENT_LEVELS, MatchWeights, fit_match_weights
from martforge.operators.joins import join_lookup, join_skewed
from martforge.operators.ranking import add_window_columns
from martforge.operators.rows import union_all
from martforge.operators.similarity import find_similar_pairs
from martforge.sources.scratch import materialize
from martforge.sources.tables import Table

MATCH_FIELDS = ("name", "email", "phone", "address")
# Larger blocks are split into consecutive sorted runs, so no single task sorts the whole block.
_RECORDS_PER_SORTED_RUN = 1_000_000
_POSTAL_COLUMNS = ("address", "city", "state", "zip_code", "country", "region_code")


def prepare_match_records(customers: DataFrame) -> DataFrame:
    """Add a normalized ``<field>_key`` for each match field, with placeholders set to null.

    Older rows are kept for matching. An id's rows with equal match values share one ``record``.
    """
    address = ascii_lower(trim(regexp_replace("address", r"\s+", " ")))
    keys = {
        "name_key": nullif(names.normalize_name(), lit("")),
        "email_key": contacts.normalize_email(),
        "phone_key": contacts.normalize_phone(),
        "address_key": nullif(address, lit("")),
    }
    records = normalized = materialize(customers.distinct().withColumns(keys))
    for key in ("email_key", "phone_key"):
        customer_counts = normalized.groupBy(key).agg(
            count_distinct("customer_id").alias("count")
        )
        placeholders = customer_counts.filter(
            col("count") > contacts.MAX_CUSTOMERS_PER_CONTACT
        )
        flagged = join_lookup(records, materialize(placeholders), [key])
        records = flagged.withColumn(key, when(isnull("count"), col(key))).drop("count")
    content_hash = xxhash64(to_json(struct(*keys, "zip_code"))).alias("content")
    return materialize(
        records.withColumn("record", struct("customer_id", content_hash))
    )


def assign_person_ids(
    records: DataFrame, model_table: Table, threshold: float = 0.5
) -> DataFrame:
    """Fit the match weights, save them to ``model_table`` and map each id to a ``person_id``."""
    match_columns = [
        "record",
        "customer_id",
        *(f"{field}_key" for field in MATCH_FIELDS),
        "zip_code",
    ]
    records = materialize(records.select(*match_columns).distinct())
    count = records.count()
    candidates = materialize(_compare(_generate_candidate_pairs(records), records))
    random_pairs = _compare(_sample_random_pairs(records, count), records)
    fit_match_weights(candidates, random_pairs, MATCH_FIELDS, count).save(model_table)
    matches = candidates.filter(
        MatchWeights.load(model_table).probability() >= threshold
    )
    edges = matches.selectExpr("src.customer_id AS src", "dst.customer_id AS dst")
    groups = contacts.group_customers(records, edges)
    return groups.select("customer_id", col("group_id").alias("person_id"))


def merge_records(records: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Return one record per person, with the latest valid name, email, phone and postal address."""

    def get_latest_valid(field: str, *columns: str) -> Column:
        sort_key = struct("updated_at", "customer_id", *columns)
        return F.max(when(isnotnull(f"{field}_key"), sort_key))

    postal_address = get_latest_valid("address", *_POSTAL_COLUMNS)
    by_person = join_skewed(records, person_ids, ["customer_id"]).groupBy("person_id")
    return by_person.agg(
        count_distinct("customer_id").alias("merged_ids"),
        get_latest_valid("name", "customer_name")["customer_name"].alias(
            "customer_name"
        ),
        get_latest_valid("email", "email")["email"].alias("email"),
        get_latest_valid("phone", "phone")["phone"].alias("phone"),
        *(postal_address[column].alias(column) for column in _POSTAL_COLUMNS),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate pairs, whose number scales with record count rather than block size.

    Each record is paired with the first record of its block and with its predecessor sorted by
    match fields, so similar records are compared even if the block's first record is unrelated.
    """
    blocking_rules = [
        ("email_key",),
        ("phone_key",),
        ("name_key", "zip_code"),
        ("address_key", "zip_code"),
        *(
            (f"{first}_key", f"{second}_key")
            for first, second in combinations(MATCH_FIELDS, 2)
        ),
    ]
    block_keys = [
        when(isnotnull(rule[0]) & isnotnull(rule[-1]), xxhash64(lit(rule_id), *rule))
        for rule_id, rule in enumerate(blocking_rules)
    ]
    block = explode(array_compact(array(*block_keys))).alias("block")
    sort_key = struct(*(f"{field}_key" for field in MATCH_FIELDS)).alias("spelling")
    members = records.select(block, col("record").alias("dst"), sort_key)
    block_stats = members.groupBy("block").agg(
        F.min("dst").alias("head"), F.count("*").alias("size")
    )
    pairable_members = join_skewed(
        members, block_stats.filter(col("size") > 1), ["block"]
    )
    src_records = array("head", coalesce("previous", "head"))
    block_pairs = _with_previous_record(pairable_members).withColumn(
        "src", explode(src_records)
    )

    name_records = records.selectExpr(
        "zip_code", "name_key AS customer_name", "record AS customer_id"
    )
    variants = materialize(
        names.get_name_variants(name_records)
        .groupBy("block", "text")
        .agg(F.min("customer_id"))
    )
    similar_name_pairs = (
        find_similar_pairs(variants.select("block", "text"), names.MAX_EDIT_DISTANCE)
        .join(variants.toDF("block", "text", "src"), ["block", "text"])
        .join(variants.toDF("block", "other_text", "dst"), ["block", "other_text"])
    )
    ordered_pair = [
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
    ]
    pairs = union_all(
        df.select(*ordered_pair) for df in (block_pairs, similar_name_pairs)
    )
    return pairs.filter("src.customer_id != dst.customer_id").distinct()


def _with_previous_record(members: DataFrame) -> DataFrame:
    """Add the block's ``previous`` record in match field order, including across sorted runs."""
    with_sort_key = members.select(
        "block", "size", "head", "dst", struct("spelling", "dst").alias("at")
    )
    run_id = when(col("size") > _RECORDS_PER_SORTED_RUN, spark_partition_id())
    # Range partition boundaries are sampled, so materialize the runs before reading them twice.
    runs = materialize(
        with_sort_key.repartitionByRange("block", "at").withColumn("run", run_id)
    )
    return add_window_columns(runs, "block", "at", col("run"), col("dst"), lit(1))


def _sample_random_pairs(records: DataFrame, count: int) -> DataFrame:
    """Sample presumed non-matching pairs by taking two records per customer id hash bucket."""
    bucket = pmod(xxhash64("customer_id"), lit(count // 2 + 1))
    pairs = records.groupBy(bucket).agg(
        F.min("record").alias("src"), F.max("record").alias("dst")
    )
    return pairs.filter("src.customer_id != dst.customer_id").select("src", "dst")


def _compare(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each pair's agreement level per field, or null if either value is missing."""
    match_values = struct(*(f"{field}_key" for field in MATCH_FIELDS), "zip_code")
    record_values = records.select("record", match_values)
    pairs = join_skewed(materialize(pairs), record_values.toDF("src", "one"), ["src"])
    pairs = pairs.join(record_values.toDF("dst", "other"), "dst")
    levels = (
        _agreement_level(field, col("one"), col("other")).alias(field)
        for field in MATCH_FIELDS
    )
    return pairs.select("src", "dst", *levels)


def _agreement_level(field: str, record: Column, other: Column) -> Column:
    a = record[f"{field}_key"]
    b = other[f"{field}_key"]
    is_close = {
        "name": levenshtein(a, b, names.MAX_EDIT_DISTANCE) >= 0,
        "email": substring_index(a, "@", 1) == substring_index(b, "@", 1),
        "phone": a.endswith(b) | b.endswith(a),
        "address": record.zip_code.eqNullSafe(other.zip_code),
    }[field]
    # Match addresses by prefix to tolerate appended notes such as "rear door".
    is_equal = a.startswith(b) | b.startswith(a) if field == "address" else a == b
    return (
        when(a.isNull() | b.isNull(), None)
        .when(is_close & is_equal, AGREEMENT_LEVELS.index("equal"))
        .when(is_close, AGREEMENT_LEVELS.index("close"))
        .otherwise(AGREEMENT_LEVELS.index("different"))
    )
