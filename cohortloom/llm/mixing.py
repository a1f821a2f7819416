"""Mix data sources according to target weights that vary over training.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation in between. Its integral is the source's share of the whole mix.
Its cumulative integral gives the number of the source's words due by each point. Inverting that
curve gives every document its *position*, and sorting by position interleaves the sources.

Each source is read in a single seeded shuffle order, repeated for more epochs if its target
requires. Cumulative word counts are computed within blocks of about the square root of the corpus
size, and then across those blocks, so no task ever holds a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.corpus import Corpus
from cohortloom.operators.ordering import with_exclusive_prefix_sum
from cohortloom.sources.locations import materialise

MAX_REPEATS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_schedules(
    docs: DataFrame, patterns: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign the patterns to the sources round-robin, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = with_exclusive_prefix_sum(
        sources, "no", F.lit(1), [F.asc_nulls_last("source")]
    )
    pattern_array = F.lit(
        [[float(weight) for weight in pattern] for pattern in patterns]
    )
    return numbered.select(
        "source", pattern_array[F.col("no") % len(patterns)].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often, and when in training, each document is sampled.

    ``schedules`` has a ``source`` and its ``schedule``, an array of one or more weights. A total of
    ``budget`` times the corpus word count is allocated to the sources by mean weight. Each target
    is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight
    to the other sources, up to their own caps. Documents are never split, so each source ends
    within half a document of its target.

    Returns every row with its ``size`` in words, its source's ``source_size`` and ``target``, the
    number of words ``taken`` from it, and its ``positions`` between 0 and 1, one for each time it
    is sampled. Null is treated as a regular source. Sources without a schedule and texts without
    words are never sampled. Duplicate rows are counted and positioned separately. The plan is
    deterministic for a given seed, regardless of partitioning.
    """
    corpus = Corpus(docs, origin=_source_join_key(), **_text_metric_columns(seed))
    return _build_plan(corpus, docs.count(), schedules, budget, max_repeats)


def report_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return the ``plan_mix`` plan with only ``doc_id`` and ``source`` of the input columns.

    The texts are scanned only once.
    """
    metrics = _text_metric_columns(seed)
    doc_metrics = materialise(
        docs.select("doc_id", "source", *(m.alias(n) for n, m in metrics.items()))
    )
    metric_columns = {name: F.col(name) for name in metrics}
    corpus = Corpus(
        doc_metrics.withColumn("text", F.lit(None)),
        origin=_source_join_key(),
        **metric_columns,
    )
    return _build_plan(
        corpus, doc_metrics.count(), schedules, budget, max_repeats
    ).drop("text", "draw")


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``plan_mix`` samples, repeated as planned and range-sorted by position.

    The result has the columns of ``docs``. When written, its part files are in training order.
    """
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    plan = plan_mix(
        packed, schedules, budget=budget, max_repeats=max_repeats, seed=seed
    )
    return (
        plan.select("row", "source", F.explode("positions").alias("position"))
        .orderBy("position", "source")
        .select("row.*")
    )


def _text_metric_columns(seed: int) -> dict[str, Column]:
    """Return the only text-derived columns a plan needs: a random sort key and the word count."""
    return {
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
        "size": F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        ),
    }


def _build_plan(
    corpus: Corpus, n_rows: int, schedules: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    rows = corpus.rows.withColumn("block", F.pmod("draw", math.isqrt(n_rows) + 1))
    blocks = materialise(
        rows.groupBy("origin", "block").agg(F.sum("size").alias("size"))
    )
    source_sizes = blocks.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialise(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left")
    )
    offsets = blocks.select(
        "origin", "block", _cumulative_words_before(["origin"], "block").alias("offset")
    )
    plan = rows.join(
        offsets.join(_with_targets(sources, budget, max_repeats), "origin"),
        ["origin", "block"],
    )

    size, source_size, target = map(F.col, ("size", "source_size", "target"))
    words_before = F.col("offset") + _cumulative_words_before(
        ["origin", "block"], "draw"
    )
    plan = plan.withColumn("middle", words_before + size / 2)
    # A document is sampled each time its source's cumulative demand passes the document's midpoint.
    due_at = F.array(
        *(F.col("middle") + epoch * source_size for epoch in range(max_repeats))
    )
    plan = plan.withColumn(
        "due_at", F.filter(due_at, lambda due: (due <= target) & (size > 0))
    )
    return corpus.restore(
        plan,
        size=size,
        source_size=source_size,
        target=target,
        taken=F.size("due_at") * size,
        positions=F.transform("due_at", lambda due: _inverse_cdf(due / target)),
    )


def _source_join_key() -> Column:
    """Return the source as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _cumulative_words_before(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's schedule ``knots``, their cumulative ``areas`` and mean ``weight``."""
    by_source = schedules.groupBy(_source_join_key().alias("origin")).agg(
        F.max(F.col("schedule").cast("array<double>")).alias("knots"),
        F.count("*").alias("count"),
    )
    knots = F.col("knots")
    is_valid = (F.size(knots) > 0) & F.forall(
        knots, lambda w: (w >= 0) & (w < math.inf)
    )
    error_message = F.format_string(
        "source %s needs exactly one schedule, of finite weights from 0 up",
        "origin.source",
    )
    validated_knots = F.when(
        is_valid & (F.col("count") == 1),
        F.when(F.size(knots) == 1, F.concat(knots, knots)).otherwise(knots),
    ).otherwise(F.raise_error(error_message))
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(acc, acc[i - 1] + (knots[i - 1] + knots[i]) / 2),
    )
    return (
        by_source.select("origin", validated_knots.alias("knots"))
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / (F.size(knots) - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are raised until the uncapped sources use up the remaining budget.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    cap = (F.col("source_size") * max_repeats).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / remaining_weight


def _inverse_cdf(fraction: Column) -> Column:
    """Return the training position at which a schedule's normalised integral is ``fraction``."""
    knots, areas = F.col("knots"), F.col("areas")
    target_area = fraction * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[segment]
    weight = knots[segment]
    slope = knots[segment + 1] - weight
    # Solve weight * x + slope * x^2 / 2 = residual, in a form that also holds for zero slope.
    offset = (
        2
        * residual
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0)))
        )
    )
    return (segment + F.least(offset, F.lit(1.0))) / (F.size(knots) - 1)
