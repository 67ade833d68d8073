"""Resample sources to target mixture weights, using only Spark's built-in functions.

Sizes are summed per source, the budget is allocated by weight, and each source gets a sampling rate
of target / size. A document is emitted floor(rate) times, plus once more if a seeded hash of its id
falls below the rate's fractional part, so sampling is deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import pack_row, null_to_empty, unpack_row
from skyledger.llm.groups import salted_join_groups, summarize_groups
from skyledger.operators.ranking import add_row_number
from skyledger.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_HASH_RANGE = 2**53


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Upsample or downsample `docs` (doc_id, source, ...) to match each source's target weight.

    `weights` is a mapping from source to weight (unlisted sources get 0), or a list that is cycled
    over the sources in code point order, nulls last. The total target size is `budget` times the
    corpus size. Each source's sampling rate is capped at `max_rate`, and any shortfall is
    redistributed to the other sources. `size` is the document size, by default its word count.

    Returns one row per copy: the columns of `docs`, then `size`, `source_size`, `target` and `copy`
    (0-based), which overwrite input columns with the same names. With `keep_unused`, each unsampled
    document gets one row with a null `copy`.

    Null is treated as its own source, and a null size counts as 0. Sources of size 0 are excluded.
    Duplicate rows are each counted and share a sampling hash, as do rows with a null id. Empty
    input produces empty output.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError("budget must not be negative, and max_rate must be positive")
    doc_size = F.coalesce(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    rows = pack_row(
        docs, doc_id=F.col("doc_id"), source=F.struct("source"), size=doc_size
    )
    sources = summarize_groups(rows, "source", F.sum("size").alias("source_size"))
    targets = materialize(
        _allocate_budget(_assign_weights(sources, weights), budget, max_rate)
    )

    rate = F.least(
        F.lit(max_rate), F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    )
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    num_copies = (
        F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")
    ).cast("int")
    copy_indices = F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))
    explode_fn = F.explode_outer if keep_unused else F.explode
    joined = salted_join_groups(rows, targets, "source", "doc_id")
    size_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(joined, **size_columns, copy=explode_fn(copy_indices))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if isinstance(weights, Mapping):
        names = F.array(
            *(F.struct(F.lit(key).cast("string").alias("source")) for key in weights)
        )
        position = F.array_position(names, F.col("source"))
        return sources.withColumn("weight", F.lit([0.0, *values])[position])
    indexed = add_row_number(
        sources, "place", F.asc_nulls_last("source.source"), start=0
    )
    return indexed.withColumn("weight", F.lit(values)[F.col("place") % len(values)])


def _allocate_budget(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add `target`: each source's weight times a common scale factor, limited to the source's cap.

    Uses water-filling: each iteration raises the scale factor to redistribute the shortfall from
    capped sources. It scans only the per-source table and collects four aggregates.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_rate)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
            * float(max_rate),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,12)"))).cast("double"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = F.least(weight * scale, cap).alias("target")
            return sources.select("source", "members", "source_size", target)
        scale = max(scale, (budget * total_size - capped_size) / uncapped_weight)
        prev_num_capped = num_capped
