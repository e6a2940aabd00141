"""Mix data sources to target weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ledeline.llm.words import word_count
from ledeline.operators.ordering import with_range_blocks, running_totals
from ledeline.operators.skew import choose_join_hint
from ledeline.workspace import materialize_as_parquet

Weights = Sequence[float] | Mapping[str | None, float]

# Each source's documents are sorted within 4,096 blocks, keyed by the leading bits of the sampling hash (``draw``).
_DRAW_BLOCK_SHIFT = 52


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts sources in code point order, nulls last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            (_source_key(lit(source)), lit(float(weight)))
            for source, weight in weights.items()
        ]
        weight_map = create_map(*(part for entry in entries for part in entry))
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, col("key")), lit(0.0))
        )
    ordered = with_range_blocks(sources, ["key"], "part")
    numbered = running_totals(ordered, [], col("part"), ["key"], {"number": lit(1)})
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("key", "source_size", weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column that allocates ``budget * sum(source_size)`` in proportion to ``weight``.

    Targets are capped at ``max_epochs * source_size``, and the excess is redistributed until none exceeds its cap.
    If the budget cannot be used up, every source with a positive weight is capped. Each iteration is one aggregation.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _plan_sampling(
    draws: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, number of full ``epochs``, and sample for the fractional epoch.

    Documents whose ``draw`` is below ``cut`` or equal to ``filler`` are sampled one extra time.
    """
    sources = materialize_as_parquet(
        _assign_weights(
            draws.groupBy("key").agg(F.sum("size").alias("source_size")), weights
        )
    )
    hint = choose_join_hint(sources.select("key"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(sources, budget, max_epochs).withColumn("epochs", epochs)
    remainders = targets.select(
        "key", (col("target") - col("epochs") * col("source_size")).alias("rest")
    )

    size, gap = col("size"), col("gap")
    cumulative = running_totals(
        draws,
        ["key"],
        shiftright("draw", _DRAW_BLOCK_SHIFT),
        ["draw"],
        {"so_far": size},
    )
    overflow = cumulative.join(hint(remainders), "key").where(
        col("so_far") >= col("rest")
    )
    shortfall = F.max(col("rest") - col("so_far") + size)
    cutoffs = materialize_as_parquet(
        overflow.groupBy("key").agg(F.min("draw").alias("cut"), shortfall.alias("gap"))
    )
    candidates = draws.join(hint(cutoffs), "key").where(
        (col("draw") >= col("cut")) & (F.abs(size - gap) < gap)
    )
    fillers = candidates.groupBy("key").agg(
        min_by("draw", struct(F.abs(size - gap), "draw")).alias("filler")
    )
    return hint(
        targets.join(hint(cutoffs), "key", "left").join(hint(fillers), "key", "left")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many times to sample each document so that every ``source`` reaches its target share.

    ``weights`` is either a mapping from source to weight (0 if omitted) or a sequence cycled over the sources in code
    point order. See ``water_fill`` for how targets are computed. ``size`` defaults to the word count of ``text``.

    Adds ``size``, ``source_size``, the source's ``target``, ``repeats`` and ``taken`` (``repeats * size``).
    Every document is sampled once per full epoch of its source. For the fractional epoch, whole documents are sampled
    in seeded order while they fit, followed by the one that best fills the gap, so each source is within half a
    document of its target. Only sizes and sampling hashes are shuffled, and the result is independent of partitioning.

    A null source is a separate source that sorts last. Null text has size 0, and sources of size 0 are not sampled.
    Rows with the same id (including null) and size share a sampling hash, so duplicates are sampled identically.
    Existing columns with the added names are overwritten and all others are preserved. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "There must be a weight, and neither weights, budget nor max_epochs may be negative."
        )
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    sized = documents.withColumn("size", size)
    key = _source_key(sized["source"])
    draw = xxhash64(lit(seed), sized["doc_id"], sized["size"])
    draws = materialize_as_parquet(
        sized.groupBy(key.alias("key"), draw.alias("draw")).agg(
            F.sum("size").alias("size")
        )
    )

    keyed = sized.select(struct("*").alias("row"), key.alias("key"), draw.alias("draw"))
    has_extra_repeat = (col("draw") < col("cut")) | (col("draw") == col("filler"))
    repeats = col("epochs") + when(has_extra_repeat, 1).otherwise(0)
    planned = keyed.join(
        _plan_sampling(draws, weights, budget, max_epochs), "key"
    ).select(
        col("row").dropFields("source_size", "target", "repeats", "taken").alias("row"),
        "source_size",
        "target",
        repeats.alias("repeats"),
        (repeats * col("row.size")).alias("taken"),
    )
    return planned.select("row.*", *planned.columns[1:])


def sample_mix(documents: DataFrame, **mix_options) -> DataFrame:
    """Return each input row, unchanged, as many times as ``mix_sources`` samples it with the same options."""
    size = mix_options.pop("size", word_count("text"))
    nested = documents.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("document")
    )
    planned = mix_sources(nested, size=col("size"), **mix_options)
    copies = planned.select(
        "document", explode(array_repeat(lit(0), col("repeats").cast("int")))
    )
    return copies.select("document.*")
