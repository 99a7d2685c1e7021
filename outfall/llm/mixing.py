"""Mix sources according to target weights using only DataFrame operations.

Each source's documents are shuffled and treated as a stream of words, which wraps around if the target exceeds the
source's size. The stream is split into blocks, and the target determines the source's block quota. A binary tree then
recursively halves the output shards, splitting each node's quotas with a multivariate hypergeometric sample. Shards
get the same distribution as a uniform shuffle of all blocks, with exact totals and no global sort.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.llm.documents import attach_rows, doc_id, row_key, get_partition_count
from outfall.workspace import materialize

# Maps a source's name and zero-based index to its weight.
WeightFunction = Callable[[Column, Column], Column]

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_PRIME = (1 << 61) - 1
# Truncate hypergeometric sampling at this many standard deviations; the remaining tail is below double precision.
_DEVIATIONS = 9
_LEVELS_PER_STAGE = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total`` times the corpus word count, with at most ``max_passes`` passes per source.

    Each shard holds ``shard_blocks`` blocks of ``block_words`` words. The source table is broadcast, so exceeding
    ``max_sources`` raises an error.
    """

    weigh: WeightFunction
    total: float = 1.0
    max_passes: float = 2.0
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0
    max_sources: int = 100_000


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Build a weight function that looks up sources by name. Unlisted and null sources get ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit(list(map(float, weights.values()))),
    )
    return lambda source, index: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Build a weight function that assigns weights round-robin to sources in code point order, nulls last."""
    return lambda source, index: F.lit(list(map(float, weights)))[index % len(weights)]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def _exclusive_cumsum(value: Column | str, order: Window) -> Column:
    return F.coalesce(
        F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``place`` (index), ``documents``, ``source_size``, ``target`` (words) and ``quota`` (blocks) per source.

    Uses water-filling: redistributing the excess until no source exceeds its cap gives every source the same number
    of words per unit weight, or its cap if that is lower. This level is the maximum of the levels obtained by
    assuming that the first 0, 1, 2, ... sources, in saturation order, are capped.
    """
    source_stats = materialize(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("size").alias("source_size")
        )
    )
    num_sources, total_words = source_stats.agg(
        F.count("*"), F.sum("source_size")
    ).first()
    if num_sources > config.max_sources:
        raise ValueError(
            f"There are {num_sources} sources, more than max_sources={config.max_sources}."
        )
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_passes)
    weighted = source_stats.withColumn(
        "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighted = weighted.withColumn(
        "weight", F.greatest(config.weigh(F.col("source"), F.col("place")), F.lit(0.0))
    )
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "place"
    )
    remaining_words = config.total * (total_words or 0) - _exclusive_cumsum(
        cap, saturation_order
    )
    level = F.try_divide(
        remaining_words,
        F.sum(weight).over(Window.partitionBy())
        - _exclusive_cumsum(weight, saturation_order),
    )
    return (
        weighted.withColumn("level", F.when(weight > 0, level).otherwise(0.0))
        .withColumn(
            "target", F.least(cap, weight * F.max("level").over(Window.partitionBy()))
        )
        .withColumn("quota", F.ceil(F.col("target") / config.block_words))
        .drop("weight", "level")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``successes`` items appear in ``draws`` draws from ``population``, seeded by ``key``.

    Uses weighted reservoir sampling over the possible counts: each replaces the current sample with probability
    equal to its share of the probability mass seen so far.
    """
    mean = successes.cast("double") * draws / F.greatest(population, F.lit(1))
    stddev = F.sqrt(
        mean * (population - successes) * (population - draws)
    ) / F.greatest(population, F.lit(1))
    radius = _DEVIATIONS * (stddev + 2)
    lower = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - radius))
    upper = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(sample: Column, mass: Column, total_mass: Column) -> Column:
        return F.struct(
            sample.alias("chosen"), mass.alias("mass"), total_mass.alias("seen")
        )

    def update_reservoir(acc: Column, count: Column) -> Column:
        total_mass = acc["seen"] + acc["mass"]
        uniform = F.shiftrightunsigned(F.xxhash64(key, count), 11) / float(1 << 53)
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        sample = F.when(uniform * total_mass < acc["mass"], count).otherwise(
            acc["chosen"]
        )
        return make_state(sample, acc["mass"] * pmf_ratio, total_mass)

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(lower, F.lit(1.0), F.lit(0.0)),
        update_reservoir,
    )["chosen"]


def _split_nodes(nodes: DataFrame, left_shards: int, config: MixConfig) -> DataFrame:
    """Split each node into a left child with its first ``left_shards`` shards and a right child with any remainder."""

    def sum_array(counts: Column) -> Column:
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            remaining_blocks.alias("blocks"),
            remaining_draws.alias("wanted"),
            counts.alias("taken"),
        )

    def sample_source(state: Column, quota: Column) -> Column:
        key = F.xxhash64(
            F.lit(config.seed), "shard", F.lit(left_shards), F.size(state["taken"])
        )
        sample = F.array(
            sample_hypergeometric(state["blocks"], quota, state["wanted"], key)
        )

        def update_state(count: Column) -> Column:
            return make_state(
                state["blocks"] - quota,
                state["wanted"] - count,
                F.array_append(state["taken"], count),
            )

        # Transform a single-element array so the sample is evaluated once even though it is used twice.
        return F.transform(sample, update_state)[0]

    def make_node(shard: Column, quotas: Column, offsets: Column) -> Column:
        return F.struct(
            shard.alias("shard"), quotas.alias("quotas"), offsets.alias("firsts")
        )

    quotas = F.col("quotas")
    offsets = F.col("firsts")
    left_quotas = F.col("taken")
    initial_state = make_state(
        sum_array(quotas),
        F.least(sum_array(quotas), F.lit(left_shards * config.shard_blocks)),
        F.array().cast("array<long>"),
    )
    right_child = make_node(
        F.col("shard") + left_shards,
        F.zip_with(quotas, left_quotas, operator.sub),
        F.zip_with(offsets, left_quotas, operator.add),
    )
    children = F.filter(
        F.array(make_node(F.col("shard"), left_quotas, offsets), right_child),
        lambda child: sum_array(child["quotas"]) > 0,
    )
    return nodes.withColumn(
        "taken", F.aggregate(quotas, initial_state, sample_source)["taken"]
    ).select(F.inline(children))


def assign_blocks_to_shards(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each source, identified by ``place``. All shards but the last are full.

    For each source, a node owns ``quotas`` positions starting at ``firsts`` in a permutation of that source's blocks,
    so shards get disjoint blocks without extra bookkeeping.
    """
    num_shards = -(
        -(targets.agg(F.sum("quota")).first()[0] or 0) // config.shard_blocks
    )
    root = targets.agg(
        F.sort_array(F.collect_list(F.struct("place", "quota")))["quota"].alias(
            "quotas"
        )
    )
    nodes = root.select(
        F.lit(0).cast("long").alias("shard"),
        "quotas",
        F.transform("quotas", lambda q: q * 0).alias("firsts"),
    )
    for depth, level in enumerate(
        reversed(range(max(num_shards - 1, 0).bit_length())), 1
    ):
        nodes = _split_nodes(nodes, 1 << level, config)
        if depth % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(1 << depth, nodes.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )

    shares = nodes.select(
        "shard", F.posexplode(F.arrays_zip("quotas", "firsts")).alias("place", "share")
    )
    positions = F.sequence(
        "share.firsts", F.col("share.firsts") + F.col("share.quotas") - 1
    )
    stride = F.pmod(F.lit(_PRIME), "quota").cast("decimal(19,0)")
    permuted = F.pmod(
        stride * F.col("position") + F.xxhash64(F.lit(config.seed), "place"), "quota"
    )
    return (
        shares.filter("share.quotas > 0")
        .join(F.broadcast(targets.select("place", "quota")), "place")
        .withColumn("position", F.explode(positions))
        .select("place", permuted.cast("long").alias("block"), "shard")
    )


def _with_stream_positions(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add the source targets and ``middle``, the offset of each document's midpoint in its source's word stream.

    A source with n documents is split into about sqrt(n) hash buckets, so no window partition holds a whole source.
    Rows are keyed by ``place`` (source index), ``stretch`` (bucket) and ``number`` (row number within the bucket).
    """
    broadcast_targets = F.broadcast(targets.withColumnRenamed("source", "name"))
    bucketed = (
        doc_sizes.join(broadcast_targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("stretch", F.pmod("lot", F.ceil(F.sqrt("documents"))))
    )
    bucket_sizes = bucketed.groupBy("place", "stretch").agg(
        F.sum("size").alias("words")
    )
    bucket_offsets = bucket_sizes.select(
        "place",
        "stretch",
        _exclusive_cumsum(
            "words", Window.partitionBy("place").orderBy("stretch")
        ).alias("start"),
    )
    window = Window.partitionBy("place", "stretch").orderBy(
        "lot", "doc_id", "size", "row_key"
    )
    return bucketed.join(bucket_offsets, ["place", "stretch"]).withColumns(
        {
            "middle": F.col("start")
            + _exclusive_cumsum("size", window)
            + F.col("size") / 2,
            "number": F.row_number().over(window),
        }
    )


def _with_blocks(doc_positions: DataFrame, block_words: int) -> DataFrame:
    """Emit a row with ``repeat`` and ``block`` for each pass in which a document's midpoint falls before the target.

    Unsampled documents keep one row with a negative block ID, salted to avoid a hot join key.
    """
    passes = F.ceil(F.try_divide(F.col("target") - F.col("middle"), "source_size"))
    repeats = F.when(
        (F.col("size") > 0) & (passes > 0), F.sequence(F.lit(0), passes.cast("int") - 1)
    )
    block = F.floor(
        (F.col("repeat") * F.col("source_size") + F.col("middle")) / block_words
    )
    repeated = doc_positions.withColumn("repeat", F.explode_outer(repeats))
    return repeated.withColumn("block", F.coalesce(block, -1 - F.col("stretch")))


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled occurrence with its ``shard``. Unsampled documents get one row with a null shard."""
    text = F.col("text").cast("string")
    source = F.col("source").cast("string")
    doc_sizes = materialize(
        docs.select(
            doc_id(),
            row_key(docs),
            source.alias("source"),
            word_count(text).alias("size"),
        )
    )
    targets = materialize(compute_source_targets(doc_sizes, config))
    samples = _with_blocks(
        _with_stream_positions(doc_sizes, targets, config.seed), config.block_words
    )
    return samples.join(
        assign_blocks_to_shards(targets, config), ["place", "block"], "left"
    )


def _shuffle_into_shards(
    samples: DataFrame, docs: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Partition sampled documents by shard and shuffle each shard, retaining the ``keep`` columns of ``samples``."""
    assigned = samples.filter(F.col("shard").isNotNull())
    sort_key = F.xxhash64("lot", "number", "repeat").alias("turn")
    mixed = attach_rows(
        assigned.select("doc_id", "row_key", "shard", "repeat", sort_key, *keep), docs
    )
    num_partitions = get_partition_count(docs)
    partitioned = mixed.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "turn").select(
        "shard", "repeat", "row", *keep
    )


def compute_mix_shares(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's contribution to the mix, measured on the texts sent to shards as in :func:`mix_sources`.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` (words sampled,
    including repeats), ``source``, and the ``shards`` the row is assigned to.

    Documents are sampled whole, so a source misses its target by at most half a document. Null is treated as a
    regular source. Rows with no words are never sampled, rows with null or duplicate IDs are sampled normally, other
    columns are ignored, and empty input returns no rows. The result depends only on the input rows and the config.
    """
    key_cols = ["place", "stretch", "number"]
    stat_cols = ["doc_id", "size", "source_size", "target"]
    samples = materialize(
        _sample_documents(docs, config).select(
            *key_cols, *stat_cols, "source", "row_key", "lot", "repeat", "shard"
        )
    )
    num_words = word_count(F.col("row.text").cast("string")).alias("words")
    contributions = (
        _shuffle_into_shards(samples, docs, keep=key_cols)
        .select(*key_cols, "shard", num_words)
        .groupBy(*key_cols)
        .agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
    )
    doc_stats = samples.filter(F.zeroifnull("repeat") == 0).join(
        contributions, key_cols, "left"
    )
    shards = F.coalesce("shards", F.array().cast("array<long>")).alias("shards")
    return doc_stats.select(
        *stat_cols, F.zeroifnull("taken").alias("taken"), "source", shards
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix: one row per sample with its ``shard``, zero-based ``repeat`` and the full document as ``row``.

    Each shard's rows are contiguous within one partition, in random order. See :func:`compute_mix_shares` for
    edge cases.
    """
    return _shuffle_into_shards(_sample_documents(docs, config), docs)
