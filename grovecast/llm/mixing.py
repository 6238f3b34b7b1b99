"""Mix sources to target weights using systematic sampling, without Python UDFs.

Neither a source's documents nor the list of sources is ever collected on a single node.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    build_row_key,
    replicate_rows,
    text_or_empty,
)
from grovecast.operators.ordering import with_row_index, with_prefix_sum
from grovecast.operators.skew import lookup_join
from grovecast.operators.splitting import DEFAULT_SEED
from grovecast.storage import store

# Decimal sums are exact, so sampling boundaries do not depend on summation order across tasks.
_DECIMAL_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class MixSettings:
    """Source weights and output size, given as a ``share`` of the total word count.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. No source is sampled more than
    ``max_repeats`` times over; any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_repeats: int = 3
    seed: int = DEFAULT_SEED


def _with_weight(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    source_name = F.col("origin.source")
    if isinstance(weights, Mapping):
        entries = chain.from_iterable(
            (source, float(weight)) for source, weight in weights.items()
        )
        weight = F.try_element_at(F.create_map(*map(F.lit, entries)), source_name)
        return sources.withColumn("weight", F.zeroifnull(weight))
    indexed = with_row_index(sources, "place", [], [source_name.asc_nulls_last()])
    weight_index = (F.col("place") % len(weights)).cast("int")
    return indexed.select(
        *sources.columns, F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _compute_target_size(sources: DataFrame, settings: MixSettings) -> Column:
    """Compute per-source word targets by scaling weights until the capped targets fill the mix."""
    weight = F.col("weight")
    cap = F.col("source_size") * settings.max_repeats
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        n_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (n_words * settings.share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(cap.cast("double"), weight * scale)
        scale = next_scale


def _build_sampling_plan(docs: DataFrame, settings: MixSettings) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("source")).alias("origin")
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "bigint"
    )
    doc_sizes = store(
        docs.select(build_row_key("source"), source_key, word_count.alias("size")),
        "word-counts",
    )
    source_sizes = store(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = store(_with_weight(source_sizes, settings.weights), "weighted-sources")
    targets = sources.select(
        "origin", "source_size", _compute_target_size(sources, settings).alias("target")
    )

    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _DECIMAL_TYPE
    )
    sampling_df = lookup_join(doc_sizes, targets, ["origin"], "inner").withColumns(
        {"expected": expected_copies, "lot": F.xxhash64(F.lit(settings.seed), ROW_KEY)}
    )
    cumulative_df = with_prefix_sum(
        sampling_df, "before", F.col("expected"), ["origin"], ["size", "lot"]
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "origin"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    )
    start = F.col("before") + offset.cast(_DECIMAL_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("bigint")
    return cumulative_df.select(
        ROW_KEY,
        F.col(ROW_KEY)["doc_id"].alias("doc_id"),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.col("origin.source").alias("source"),
    )


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Compute how many ``copies`` of each document to sample from its ``source``.

    A document's expected copy count is ``target / source_size``. A prefix sum of these counts per
    source, starting at a random offset, gives each document an interval, and the document is
    sampled once per integer in it. The sum is ordered by ``size`` in words, so short and long
    documents are sampled evenly, and a source's ``taken`` word count differs from its ``target``
    by at most the size of its longest document.

    Returns one row per input row, including duplicates and rows with a null id. Ties are broken by
    a seeded hash, so results are deterministic regardless of partitioning. Null text has size 0,
    null is treated as its own source, and sources with no words are not sampled.
    """
    return _build_sampling_plan(docs, settings).drop(ROW_KEY)


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving its id and all columns."""
    return replicate_rows(
        docs,
        build_row_key("source"),
        _build_sampling_plan(docs, settings),
        F.sum("copies"),
    )
