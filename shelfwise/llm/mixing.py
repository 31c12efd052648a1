"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, this finds those closest, in
relative entropy, to sampling every document once. The convex dual has one multiplier per source,
its *tilt*, and the rate of a document with ``n`` tokens is ``min(max_copies, exp(tilt * n))``.
Newton's method solves for all tilts at once, with one aggregation per iteration.

Documents are scanned twice, and a third time if duplicates tie at a source's cutoff; only the tied
rows are ever shuffled. Every intermediate step is a per-source sum with map-side partial
aggregation, so skewed sources are not a problem.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    WORD_PATTERN,
    column,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
    join_lookup_table,
)
from shelfwise.operators.combine import null_safe_join
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.sources.scratch import Scratch

# Digit count and bits per digit of a sampling priority; each pass resolves one digit of the cutoff.
_DIGITS, _DIGIT_BITS = 3, 12


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. ``budget`` is the output size as a multiple of the corpus size.

    With ``length_power`` 1, documents are weighted equally in the entropy, so the rates of long
    documents change most. With 0, tokens are weighted equally, and all documents of a source get
    the same rate.
    """

    budget: float = 1.0
    max_copies: int = 2
    length_power: float = 1.0
    tolerance: float = 1e-3
    max_steps: int = 60
    seed: int = 1

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.length_power < 0:
            raise ValueError(
                "budget and length_power must be 0 or more, and max_copies 1 or more"
            )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
    source_col: str = "source",
    doc_id_col: str = "doc_id",
) -> DataFrame:
    """Add ``size``, the ``source_size`` and ``target`` of the source, ``rate`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and a
    source without a positive weight is excluded from the mix. ``size`` is the token count, by
    default the word count of ``text``. A document with no tokens gets zero copies. Duplicate rows
    are counted separately, and may differ by one copy if the target requires it. The result is
    deterministic regardless of partitioning. Every row is retained, even with zero copies, and an
    empty input gives an empty result.
    """
    size = (
        F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN))
        if size is None
        else size
    )
    rows = nest_input_columns(
        docs,
        source=column(source_col),
        id=column(doc_id_col),
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    rows = rows.withColumn("ticket", F.xxhash64(F.lit(config.seed), "id", "size"))

    scratch = Scratch(docs.sparkSession)
    doc_sizes = scratch.keep(rows.select("source", "size", "ticket"))
    histogram = scratch.keep(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    sources, num_sources = scratch.keep_counting(
        _join_source_weights(histogram, weights)
    )
    sources = _solve_tilts(
        histogram, _allocate_targets(sources, config), num_sources, config, scratch
    )
    sources, num_tied_sources = _find_cutoffs(
        doc_sizes, sources, num_sources, config, scratch
    )
    scratch.discard(doc_sizes, histogram)

    with_rates = join_lookup_table(rows, sources, "source", num_sources).withColumn(
        "rate", _sampling_rate(config)
    )
    ranked = (
        _rank_cutoff_ties(with_rates, scratch)
        if num_tied_sources
        else with_rates.withColumn("place", F.lit(1))
    )
    reduces_error = (F.col("place") - 0.5) * F.col("size") <= F.col("missing")
    rounds_up = (_sampling_priority() < F.col("cutoff")) | (
        _is_at_cutoff() & reduces_error
    )
    copies = F.floor("rate") + F.when(rounds_up, 1).otherwise(0)
    mixed = ranked.withColumn("copies", copies.cast("int"))
    return restore_input_columns(
        mixed, "size", "source_size", "target", "rate", "copies"
    )


def resample(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    text_col: str = "text",
    source_col: str = "source",
    doc_id_col: str = "doc_id",
) -> DataFrame:
    """Repeat each row, with its columns unchanged, by the ``copies`` that ``mix_sources`` assigns."""
    rows = nest_input_columns(
        docs,
        text=column(text_col),
        source=column(source_col),
        doc_id=column(doc_id_col),
    )
    mixed = mix_sources(rows, weights, config)
    return restore_input_columns(
        mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _join_source_weights(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = null_safe_join(source_sizes, weights, ["source"], "left")
    return weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the token budget by weight, iteratively redistributing the excess of capped sources."""
    capacity = F.col("source_size") * float(config.max_copies)
    weight = F.col("weight")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * tokens_per_weight
        corpus_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * tokens_per_weight)
            )
        tokens_per_weight = (
            config.budget * corpus_tokens - capped_tokens
        ) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(config: MixConfig) -> Column:
    uncapped_rate = F.exp(F.col("tilt") * F.pow("size", config.length_power))
    return F.when(
        F.col("size") > 0, F.least(uncapped_rate, F.lit(float(config.max_copies)))
    ).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame,
    sources: DataFrame,
    num_sources: int,
    config: MixConfig,
    scratch: Scratch,
) -> DataFrame:
    """Solve for each source's ``tilt``, and the tokens ``missing`` after rounding its rates down.

    The dual's gradient is expected minus target tokens, and its Hessian is diagonal because sources
    share no documents. Newton steps are taken on the logarithm of the expectation, which is closer
    to linear. A step that leaves the root's bracket falls back to bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    expected = F.col("expected")
    max_tilt = math.log(config.max_copies) + 1
    is_capped = target >= F.col("source_size") * config.max_copies
    state = sources.select(
        "source",
        "source_size",
        "target",
        F.when(is_capped, max_tilt)
        .when(target == 0, -math.inf)
        .otherwise(0.0)
        .alias("tilt"),
        (F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1).alias(
            "low"
        ),
        F.lit(max_tilt).alias("high"),
    )
    state_cols = state.columns

    expected_tokens = F.col("tokens") * F.col("rate")
    curvature = F.when(
        F.col("rate") < config.max_copies,
        expected_tokens * F.pow("size", config.length_power),
    )
    newton_tilt = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "curvature"
    )
    low, high = F.col("low"), F.col("high")
    bracketed_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    is_unconverged = F.abs(expected - target) > config.tolerance * target
    for _ in range(config.max_steps):
        source_totals = (
            join_lookup_table(
                histogram, state.select(*state_cols), "source", num_sources
            )
            .withColumn("rate", _sampling_rate(config))
            .groupBy(*state_cols)
            .agg(
                _exact_sum(expected_tokens).alias("expected"),
                _exact_sum(curvature).alias("curvature"),
                F.sum(F.col("tokens") * F.floor("rate")).alias("whole"),
            )
        )
        bracket = {
            "low": F.when(expected < target, tilt).otherwise(low),
            "high": F.when(expected > target, tilt).otherwise(high),
        }
        next_tilt = F.when(is_unconverged, bracketed_tilt).otherwise(tilt)
        next_state = source_totals.withColumns(bracket).withColumn("tilt", next_tilt)
        state, num_unconverged = scratch.keep_counting(next_state, is_unconverged)
        if not num_unconverged:
            missing = (target - F.col("whole")).alias("missing")
            return state.select("source", "source_size", "target", "tilt", missing)
    raise ArithmeticError(
        f"{num_unconverged} sources missed their target after {config.max_steps} steps"
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a sum of doubles, the result is independent of row order."""
    return F.sum(values.cast("decimal(38,12)")).cast("double")


def _sampling_priority() -> Column:
    """Return a document's priority for rounding up (lowest first), or null for an integer rate.

    This is Pareto sampling (Rosen, 1997): the larger the fractional part of the rate, the more
    likely the document is to rank early.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.shiftrightunsigned("ticket", 12) + 0.5) / 2**52
    odds_numerator = uniform * (1 - fraction)
    odds_denominator = fraction * (1 - uniform)
    max_priority = 2 ** (_DIGITS * _DIGIT_BITS) - 1
    return F.when(
        fraction > 0,
        F.floor(odds_numerator / (odds_numerator + odds_denominator) * max_priority),
    )


def _find_cutoffs(
    doc_sizes: DataFrame,
    sources: DataFrame,
    num_sources: int,
    config: MixConfig,
    scratch: Scratch,
) -> tuple[DataFrame, int]:
    """Find each source's ``cutoff``: the first priority at which rounding up overshoots the target.

    Rows exactly at the cutoff share the tokens still ``missing``, so a source misses its target by
    at most half a document. Also returns the number of sources with several rows tied there.

    The cutoff is resolved digit by digit from histograms (radix selection), because a running sum
    would sort a whole source in one task.
    """
    state = sources.withColumn("cutoff", F.lit(0).cast("long"))
    cutoff, tokens = F.col("cutoff"), F.col("tokens")
    cumulative_tokens = F.sum(tokens).over(Window.partitionBy("source").orderBy("band"))
    state_cols = state.columns
    overflow_bucket = F.when(~F.col("fits"), F.col("band"))
    for digit in reversed(range(_DIGITS)):
        bucket_width = 2 ** (digit * _DIGIT_BITS)
        upper_bound = cutoff + bucket_width * 2**_DIGIT_BITS
        cutoff_stats = (
            join_lookup_table(doc_sizes, state, "source", num_sources)
            .withColumn("rate", _sampling_rate(config))
            .withColumn(
                "band", _sampling_priority() - _sampling_priority() % bucket_width
            )
            .filter((F.col("band") >= cutoff) & (F.col("band") < upper_bound))
            .groupBy("source", "missing", "band")
            .agg(F.sum("size").alias("tokens"), F.count("*").alias("rows"))
            .withColumn("fits", cumulative_tokens <= F.col("missing"))
            .groupBy("source")
            .agg(
                F.sum(F.when(F.col("fits"), tokens)).alias("spent"),
                F.min(overflow_bucket).alias("first_out"),
                F.min_by("rows", overflow_bucket).alias("rows_at_cutoff"),
            )
        )
        next_state = null_safe_join(
            state, cutoff_stats, ["source"], "left"
        ).withColumns(
            {
                "cutoff": F.coalesce("first_out", upper_bound),
                "missing": F.col("missing") - F.coalesce("spent", F.lit(0)),
            }
        )
        next_state, num_tied_sources = scratch.keep_counting(
            next_state, F.col("rows_at_cutoff") > 1
        )
        state = next_state.select(*state_cols)
    return state, num_tied_sources


def _is_at_cutoff() -> Column:
    return _sampling_priority().eqNullSafe(F.col("cutoff"))


def _rank_cutoff_ties(with_rates: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``place``, a 1-based row number among the rows tied at each source's cutoff.

    Rows with the same id and size share a priority, and may make up most of a source. They are
    ordered by content hash, with a unique id that spreads even identical rows across tasks.
    """
    tied = with_rates.filter(_is_at_cutoff()).withColumns(
        {
            "queue": F.to_json(F.struct("source")),
            "content": F.xxhash64(F.to_json("row")),
            "serial": F.monotonically_increasing_id(),
        }
    )
    tied, _ = add_row_numbers(
        scratch.keep(tied), "queue", ["content", "serial"], "place", scratch
    )
    return with_rates.filter(~_is_at_cutoff()).unionByName(
        tied, allowMissingColumns=True
    )
