"""Mix sources to target sizes by entropy balancing (Hainmueller, 2012).

Among all document sampling rates that meet each source's target, the method picks those closest,
in relative entropy, to sampling every document once. They have the form
``min(max_copies, exp(tilt * size))``, with one tilt per source, so mostly long documents are
upsampled or downsampled. The tilts minimise a convex dual, whose gradient and curvature are
aggregated in Spark at each Newton step.

Rows require ``doc_id``, ``source`` and a size. Null is treated as its own source, a null size is 0,
and duplicate rows are all counted. Sources are never collected to the driver, so there may be any
number of them. Rounding ties are broken by a hash of the id, making reruns deterministic. Empty
input returns no rows, and other columns are passed through regardless of name.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from martforge.errors import ConfigurationError
from martforge.llm.corpus import document_id
from martforge.operators.joins import join_lookup
from martforge.operators.ranking import add_row_number
from martforge.operators.skew import find_hot_keys, key_hash
from martforge.sources.scratch import materialize, staged

Weights = Callable[[DataFrame], DataFrame]

# Each source is rounded in buckets of ``LOT_ROWS`` rows, or 1 / ``LOTS`` of the corpus if larger.
LOT_ROWS, LOTS = 1000, 50_000
_TOLERANCE = 1e-5
_ROUNDING_PASSES = 4
# Low enough that the sampling rate underflows to 0 even for a one-word document.
_MIN_TILT = -1000.0


def weights_by_name(weights: dict[str, float], default_weight: float = 0.0) -> Weights:
    """Weight sources by name. Unlisted sources, including null, get ``default_weight``."""
    names = lit(list(weights)).cast("array<string>")
    weight_map = map_from_arrays(names, lit(list(map(float, weights.values()))))
    weight = coalesce(try_element_at(weight_map, "group.source"), lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = add_row_number(
            sources.withColumn("all", lit(0)), ["all"], "group", "place"
        )
        weight = lit(list(map(float, weights)))[(col("place") - 1) % len(weights)]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class SourceMixer:
    """Resamples sources by weight to a total of ``scale`` times the corpus size.

    No document is sampled more than ``max_copies`` times. Any resulting shortfall in a source is
    redistributed among the other sources by weight.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 2

    def __post_init__(self):
        if self.scale < 0 or self.max_copies < 1:
            raise ConfigurationError(
                "a mix needs a scale of 0 or more, and at least one copy"
            )

    def copies(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return each row as a ``doc`` struct with its number of copies in the mix.

        The other columns are ``size``, the source's ``source_size`` and ``target``, the sampling
        ``rate``, and ``copies``: the rate rounded up or down. An empty document has one copy.
        """
        df = _prepare_sampling_rows(docs, size)
        rounded_df = _round_within_buckets(
            _assign_rounding_priority(df, self._sources(df), self.max_copies)
        )
        return rounded_df.select(
            "doc", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return the mixed corpus, with each row emitted unchanged ``copies`` times.

        Rounding uses only the sizes and reduces to a few cutoffs per bucket, so texts are
        replicated or dropped without a shuffle. A cutoff cannot separate two tied rows when only
        one is rounded up, so buckets containing such ties are shuffled.
        """
        df = _prepare_sampling_rows(docs, size)
        with staged(df.drop("doc")) as sizes_df:
            sources = self._sources(sizes_df)
            cutoffs_df = materialize(
                _compute_rounding_cutoffs(
                    _round_within_buckets(
                        _assign_rounding_priority(sizes_df, sources, self.max_copies)
                    )
                )
            )
        df = join_lookup(
            _assign_rounding_priority(df, sources, self.max_copies),
            cutoffs_df,
            ["group", "lot"],
        )
        rounded_df = _round_by_cutoffs(df)
        has_tie = col("tied").eqNullSafe(True)
        if not cutoffs_df.filter(has_tie).isEmpty():
            tied_df = _round_within_buckets(df.filter(has_tie)).select(
                *rounded_df.columns
            )
            rounded_df = rounded_df.filter(~has_tie).unionByName(tied_df)
        replicas = array_repeat(lit(0), col("copies").cast("int"))
        return rounded_df.select("doc", explode(replicas)).select("doc.*")

    def _sources(self, df: DataFrame) -> DataFrame:
        """Return each source's ``source_size``, ``target``, ``tilt`` and bucket count ``lots``."""
        histogram_df = materialize(df.groupBy("group", "size").count())
        tilts_df = _solve_tilts(
            histogram_df, self._targets(histogram_df), self.max_copies
        )
        rows_per_bucket = max(
            LOT_ROWS, (tilts_df.agg(F.sum("source_rows")).first()[0] or 0) / LOTS
        )
        num_buckets = ceil(col("source_rows") / rows_per_bucket).alias("lots")
        return tilts_df.select("group", "source_size", "target", "tilt", num_buckets)

    def _targets(self, histogram_df: DataFrame) -> DataFrame:
        """Compute target sizes by water-filling, reallocating any shortfall to uncapped sources."""
        sources = histogram_df.groupBy("group").agg(
            F.sum("count").alias("source_rows"),
            expr("sum(count * size)").alias("source_size"),
        )
        sources = materialize(self.weights(sources))
        weight = greatest("weight", lit(0.0))
        size = col("source_size")
        limit = (self.max_copies * size).cast("double")
        size_per_weight, prev_num_capped = 0.0, -1
        while True:
            is_capped = weight * size_per_weight >= limit
            num_capped, remaining_size, uncapped_weight = sources.agg(
                count_if(is_capped),
                F.sum(size) * self.scale - F.sum(when(is_capped, limit).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                return sources.withColumn(
                    "target", least(weight * size_per_weight, limit)
                ).drop("weight")
            size_per_weight = remaining_size / uncapped_weight
            prev_num_capped = num_capped


def _prepare_sampling_rows(docs: DataFrame, size: Column) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add the columns that determine its number of copies."""
    source = col("source").cast("string")
    df = docs.select(
        struct("*").alias("doc"),
        struct(source.isNull().alias("last"), source.alias("source")).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        document_id(),
    )
    # Salt hot keys with the input partition id to avoid skew when millions of rows share an id.
    is_hot = key_hash(["doc_id"]).isin(
        list(find_hot_keys(df.select("doc_id"), ["doc_id"]))
    )
    return df.withColumn("salt", when(is_hot, spark_partition_id()))


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_tilts(
    histogram_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback.

    Each document has one source, so the dual's Hessian is diagonal. The root lies between 0 and
    ``log(target / size)``. This bracket narrows on every iteration, and a Newton step that would
    leave it is replaced by its midpoint, so all sources converge.
    """
    tilt, target, low, high = map(col, ("tilt", "target", "low", "high"))
    tilt_bound = coalesce(log(try_divide(target, "source_size")), lit(_MIN_TILT))
    is_capped = target >= max_copies * col("source_size")
    initial_tilt = (
        when(is_capped, math.log(max_copies) + 1)
        .when(target <= 0, _MIN_TILT)
        .otherwise(0.0)
    )
    state_df = targets_df.withColumns(
        {
            "tilt": initial_tilt,
            "low": least(tilt_bound, lit(0.0)),
            "high": greatest(tilt_bound, lit(0.0)),
        }
    )
    state_columns = state_df.columns

    sampled_size = col("count") * col("size") * _sampling_rate(max_copies)
    curvature_term = when(
        _sampling_rate(max_copies) < max_copies, sampled_size * col("size")
    )
    expected = col("expected")
    converged = F.abs(expected - target) <= _TOLERANCE * target
    updated_bounds = {
        "low": when(expected < target, tilt).otherwise(low),
        "high": when(expected > target, tilt).otherwise(high),
    }
    # Take the Newton step on the log of the constraint, which is far closer to linear in the tilt.
    newton_tilt = tilt - try_divide(
        log(try_divide(expected, target)) * expected, "curvature"
    )
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    while True:
        state_df = materialize(
            histogram_df.join(state_df, "group")
            .groupBy(*state_columns)
            .agg(
                F.sum(sampled_size).alias("expected"),
                F.sum(curvature_term).alias("curvature"),
            )
            .withColumns(updated_bounds)
            .withColumns(
                {
                    "tilt": when(converged, tilt).otherwise(next_tilt),
                    "solved": converged,
                }
            )
        )
        if state_df.filter(~col("solved")).isEmpty():
            # Drop the low-order digits: they depend on summation order and must not affect rounding.
            return state_df.withColumn("tilt", tilt.cast("float").cast("double"))


def _assign_rounding_priority(
    df: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each row's ``rate``, bucket within its source (``lot``) and priority (``place``).

    Rows are rounded up in Pareto sampling order (Rosén, 1997), so the probability of rounding up
    is approximately the fractional part of the rate. Rows with an integer rate have null priority.
    """
    fraction = col("rate") % 1
    row_hash = xxhash64("doc_id", "size")
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    priority = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    rates_df = join_lookup(df, sources, ["group"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return rates_df.withColumns(
        {"lot": pmod(xxhash64(row_hash, "salt"), "lots"), "place": priority}
    )


def _rounding_window() -> WindowSpec:
    return Window.partitionBy("group", "lot").orderBy("place", "doc_id")


def _round_within_buckets(prioritised_df: DataFrame) -> DataFrame:
    """Add ``copies`` so that each bucket's sampled size closely matches its expected size.

    Each pass rounds up rows in priority order, and ``raised_in`` records the pass index. Later
    passes skip rows that exceed the remaining budget, and the last pass rounds to nearest.
    """
    size = col("size")
    budget = col("gap")
    is_rounded_up = col("raised_in").isNotNull()
    fraction = col("rate") % 1
    running_window = _rounding_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_window = _rounding_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    df = prioritised_df.withColumn(
        "due", F.round(F.sum(fraction * size).over(bucket_window))
    )
    df = df.withColumns({"gap": col("due"), "raised_in": lit(None).cast("int")})
    for pass_index, overshoot in enumerate([0.0] * (_ROUNDING_PASSES - 1) + [0.5]):
        is_eligible = (
            ~is_rounded_up & (fraction > 0) & (size * (1 - overshoot) <= budget)
        )
        running_size = (
            F.sum(when(is_eligible, size).otherwise(0)).over(running_window)
            - size * overshoot
        )
        round_up_pass = when(is_eligible & (running_size <= budget), pass_index)
        df = df.withColumn("raised_in", coalesce("raised_in", round_up_pass))
        df = df.withColumn(
            "gap",
            col("due") - F.sum(is_rounded_up.cast("long") * size).over(bucket_window),
        )
    return df.withColumn("copies", floor("rate") + is_rounded_up.cast("long"))


def _compute_rounding_cutoffs(rounded_df: DataFrame) -> DataFrame:
    """Return, per bucket, the maximum ``size`` and ``place`` rounded up in each pass.

    A bucket is flagged as ``tied`` if two rows with the same priority were rounded differently.
    """

    def get_pass_max(pass_index: int, column: str) -> Column:
        return F.max(when(col("raised_in") == pass_index, col(column))).alias(column)

    cutoffs = (
        struct(get_pass_max(n, "size"), get_pass_max(n, "place"))
        for n in range(_ROUNDING_PASSES)
    )
    priority = col("place")
    is_rounded_up = col("raised_in").isNotNull()
    is_split_tie = (lead(priority).over(_rounding_window()) == priority) & (
        lead(is_rounded_up).over(_rounding_window()) != is_rounded_up
    )
    buckets = rounded_df.withColumn("parted", is_split_tie).groupBy("group", "lot")
    return buckets.agg(
        array(*cutoffs).alias("cutoffs"), bool_or("parted").alias("tied")
    )


def _round_by_cutoffs(prioritised_df: DataFrame) -> DataFrame:
    def is_within_cutoff(cutoff: Column) -> Column:
        return (col("size") <= cutoff["size"]) & (col("place") <= cutoff["place"])

    extra_copy = when(exists("cutoffs", is_within_cutoff), 1).otherwise(0)
    return prioritised_df.withColumn("copies", floor("rate") + extra_copy)
