"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is first replicated in full as many times as its target allows. To fill the remainder, each
document is assigned an inclusion probability, and the sum of these determines the sample size. Documents are
ranked by the odds ratio of a uniform random number to their probability, and the lowest ranks are sampled.

Samples with the same document count still vary in word count, so several are drawn and each source uses
the one closest to its target. All random numbers are derived by hashing the seed and the document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.columns import (
    ROW_COLUMN,
    pack_row,
    text_or_empty,
    unpack_row,
    word_count,
)
from plantflow.operators.joins import lookup_join
from plantflow.operators.ordering import number_rows, running_totals
from plantflow.storage.scratch import materialize

_RANK_BINS = 256


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling parameters for a data mixture.

    Attributes:
        weights: A mapping of the sources to include to their weights, or a sequence of weights assigned
            round-robin to all sources, sorted by code point with nulls last.
        total_share: Total size budget as a multiple of the corpus size, allocated to sources by weight.
        max_copies: Cap on each target as a multiple of its source's size. Any excess is redistributed
            to the other sources.
        length_bias: Within a source, inclusion probability is proportional to `size ** length_bias`,
            capped at 1. Use 0 for uniform sampling and 1 for sampling proportional to size.
        draws: Number of candidate samples to compare.
        seed: Seed for the sampling hash.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 1
    length_bias: float = 0.25
    draws: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) <= 0:
            raise ValueError("weights must be positive")
        if self.total_share < 0 or self.max_copies < 1 or self.draws < 1:
            raise ValueError(
                "total_share must not be negative, and max_copies and draws must be at least 1"
            )


def sampling_key(docs: DataFrame) -> Column:
    """Return a deterministic sampling key: a hash of `doc_id`, falling back to `text` (if present) for null IDs."""
    fallback_cols = (
        [F.when(F.isnull("doc_id"), F.col("text"))] if "text" in docs.columns else []
    )
    return F.xxhash64("doc_id", *fallback_cols)


def plan_mix(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    sample_key: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Adds `size`, the per-source `source_size` and `target`, `copies`, and `taken` (`copies * size`).

    `size` defaults to the word count of `text`, and `sample_key` to `sampling_key(docs)`. A null source is
    treated as its own source. Documents with null or zero size, such as empty texts, get no copies. Rows with
    the same sampling key, source and size, such as duplicates, tie in rank and get the same number of copies.
    Results are deterministic regardless of input partitioning. Other columns are preserved unless an output
    column has the same name. Empty input returns no rows.
    """
    size = F.greatest(
        word_count(text_or_empty()) if size is None else size.cast("long"), F.lit(0)
    )
    sample_key = sampling_key(docs) if sample_key is None else sample_key
    packed = pack_row(
        docs,
        source=F.struct(F.col("source").alias("name")),
        size=size,
        ticket=sample_key,
    )
    doc_keys = materialize(packed.drop(ROW_COLUMN))
    # A source with n words has fewer than sqrt(2n) + 1 distinct document sizes, so this table is small.
    size_counts = materialize(
        doc_keys.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )

    sources = _with_inclusion_levels(
        _compute_source_targets(size_counts, config), size_counts, config
    )
    sampling_rules = materialize(
        sources.join(
            _compute_rank_cutoffs(doc_keys, size_counts, sources, config),
            "source",
            "left",
        )
    )

    # There is one rule per source, so no text is shuffled as long as the rules can be broadcast.
    plan = lookup_join(
        packed, sampling_rules, ["source"], sample_from=doc_keys
    ).withColumn("chance", _inclusion_probability(config))
    is_within_cutoff = F.coalesce(_pareto_rank(config) <= F.col("cutoff"), F.lit(False))
    is_sampled = F.when(F.col("chance").isin(0, 1), F.col("chance") == 1).otherwise(
        is_within_cutoff
    )
    copies = (
        F.when(F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return unpack_row(
        plan,
        "size",
        "source_size",
        "target",
        copies=copies,
        taken=copies * F.col("size"),
    )


def mix(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, with each row of `docs` repeated unchanged as many times as `plan_mix` specifies."""
    size = word_count(text_or_empty()) if size is None else size
    packed = pack_row(
        docs, source=F.col("source"), size=size, ticket=sampling_key(docs)
    )
    plan = plan_mix(packed, config, F.col("size"), F.col("ticket"))
    return unpack_row(
        plan.select(ROW_COLUMN, F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _compute_source_targets(size_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size and target, and split the target into `whole_copies` and a `remainder`."""
    sources = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    demands = _with_weights(sources, config.weights).withColumns(
        {
            "corpus": F.lit(0),
            "cap": F.when(
                F.col("weight") > 0, F.col("source_size") * config.max_copies
            ).otherwise(0),
            "budget": F.lit(float(config.total_share * corpus_size)),
        }
    )
    level = _water_filling_levels(demands, "corpus").agg(F.max("level")).scalar()
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    targets = demands.select("source", "source_size", target.alias("target"))
    whole_copies = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    remainder = F.greatest(
        F.col("target") - whole_copies * F.col("source_size"), F.lit(0.0)
    )
    return materialize(
        targets.withColumns({"whole_copies": whole_copies, "remainder": remainder})
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_name = F.col("source.name").cast("string")
    if isinstance(weights, Mapping):
        configured_names = F.array(
            *(
                F.struct(F.lit(source).cast("string").alias("name"))
                for source in weights
            )
        )
        weight_index = F.array_position(
            configured_names, F.struct(source_name.alias("name"))
        )
        return sources.withColumn(
            "weight", F.lit([0.0, *map(float, weights.values())])[weight_index]
        )
    numbered = number_rows(
        sources, [source_name.cast("binary").asc_nulls_last()], "number"
    )
    return numbered.withColumn(
        "weight", F.lit([*map(float, weights)])[(F.col("number") - 1) % len(weights)]
    )


def _with_inclusion_levels(
    targets: DataFrame, size_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add `level`, which scales a source's inclusion probabilities so the expected word count equals its remainder."""
    total_words = F.col("size") * F.col("documents")
    demands = lookup_join(size_counts, targets, ["source"]).select(
        "source",
        (total_words * _sampling_weight(config)).alias("weight"),
        total_words.alias("cap"),
        F.col("remainder").alias("budget"),
    )
    return materialize(targets.join(_water_filling_levels(demands, "source"), "source"))


def _sampling_weight(config: MixtureConfig) -> Column:
    """Return the unnormalized sampling weight, as an integer so that sums are order-independent and reproducible."""
    return F.ceil(
        F.pow(F.greatest("size", F.lit(1)), config.length_bias) * 2**16
    ).cast("decimal(18, 0)")


def _inclusion_probability(config: MixtureConfig) -> Column:
    """Return a document's inclusion probability, given its `size` and its source's `level`."""
    return F.when(
        F.col("size") > 0,
        F.least(F.col("level") * _sampling_weight(config), F.lit(1.0)),
    ).otherwise(0.0)


def _water_filling_levels(demands: DataFrame, group_key: str) -> DataFrame:
    """For each group, solve for the `level` at which `sum(min(cap, level * weight))` equals `budget`.

    Rows saturate in order of `cap / weight`. Each row yields a candidate level by assuming that exactly the
    preceding rows are capped. Every candidate is a lower bound and one is exact, so the maximum is the solution.
    """
    sort_keys = [
        F.try_divide(F.col("cap").cast("double"), F.col("weight").cast("double")),
        "cap",
    ]
    cumulative = running_totals(
        demands,
        [group_key],
        sort_keys,
        {"caps": F.col("cap"), "weights": F.col("weight")},
    )
    remaining_budget = F.col("budget") - (F.col("caps_so_far") - F.col("cap"))
    uncapped_weight = (
        F.col("weights_in_all") - F.col("weights_so_far") + F.col("weight")
    )
    return cumulative.groupBy(group_key).agg(
        F.max(F.try_divide(remaining_budget, uncapped_weight)).alias("level")
    )


def _pareto_rank(config: MixtureConfig) -> Column:
    """Return a document's Pareto rank in a `draw`: the odds ratio of a uniform random number to its `chance`."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64("ticket", "size", F.lit(config.seed), "draw"), 12
    )
    uniform = (hash_bits + 0.5) / 2**52
    probability = F.col("chance")
    return F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)


def _compute_rank_cutoffs(
    doc_keys: DataFrame,
    size_counts: DataFrame,
    sources: DataFrame,
    config: MixtureConfig,
) -> DataFrame:
    """Return each sampled source's selected `draw` and its `cutoff`, the largest rank included in the sample."""

    def filter_sampling_candidates(df: DataFrame) -> DataFrame:
        with_levels = lookup_join(df, sources.select("source", "level"), ["source"])
        return (
            with_levels.withColumn("chance", _inclusion_probability(config))
            .filter("chance > 0 AND chance < 1")
            .drop("level")
        )

    expected_docs = (F.col("chance") * F.col("documents")).cast("decimal(24, 6)")
    sample_targets = (
        filter_sampling_candidates(size_counts)
        .groupBy("source")
        .agg(
            F.round(F.sum(expected_docs)).cast("long").alias("sample_size"),
            F.sum(expected_docs * F.col("size")).alias("wanted"),
        )
    )
    candidates = materialize(filter_sampling_candidates(doc_keys))
    ranked = lookup_join(
        candidates,
        materialize(_select_best_draws(candidates, sample_targets, config)),
        ["source"],
    )
    ranked = ranked.select(
        "source", "draw", "sample_size", _pareto_rank(config).alias("cutoff")
    )
    cumulative = running_totals(ranked, ["source"], ["cutoff"], {"documents": F.lit(1)})
    return cumulative.filter("documents_so_far = sample_size").select(
        "source", "draw", "cutoff"
    )


def _select_best_draws(
    candidates: DataFrame, sample_targets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each source's `sample_size` and the `draw` closest to its target word count, `wanted`.

    Draws are compared using rank histograms, which are partially aggregated before the shuffle.
    """
    draw_id = F.explode(F.sequence(F.lit(1), F.lit(config.draws)))
    rank_bin = F.floor(_RANK_BINS - _RANK_BINS / (1 + _pareto_rank(config))).alias(
        "bin"
    )
    histograms = (
        candidates.withColumn("draw", draw_id)
        .groupBy("source", "draw", rank_bin)
        .agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
    )

    preceding_bins = (
        Window.partitionBy("source", "draw")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_docs = F.col("sample_size") - F.zeroifnull(
        F.sum("documents").over(preceding_bins)
    )
    sampled_words = F.round(
        F.greatest(F.least(remaining_docs / F.col("documents"), F.lit(1.0)), F.lit(0.0))
        * F.col("words")
    )
    bins_with_targets = histograms.join(
        sample_targets.withColumn("draw", draw_id), ["source", "draw"]
    )
    by_draw = bins_with_targets.withColumn("taken", sampled_words.cast("long")).groupBy(
        "source", "draw", "sample_size"
    )
    errors = by_draw.agg(F.abs(F.sum("taken") - F.max("wanted")).alias("error"))
    return errors.groupBy("source", "sample_size").agg(
        F.min(F.struct("error", "draw")).draw.alias("draw")
    )
