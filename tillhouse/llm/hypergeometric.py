"""Allocate blocks from multiple sources to shards as a uniform random shuffle would, using only counts.

If all blocks were shuffled and split in two, the per-source counts in the first part would follow a
multivariate hypergeometric distribution. Sampling these counts recursively gives each shard its
allocation from each source without reading any blocks (Sanders et al., "Efficient parallel random
sampling", 2018). Per-source and per-shard totals are exact.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.sampling import uniform_from_seeds
from tillhouse.operators.rows import union_by_name

# Outcomes beyond this multiple of (standard deviation + 1) from the mean are too rare to sample in double precision.
_TAIL_CUTOFF = 12

# Number of tree levels to process before repartitioning the nodes.
_LEVELS_PER_STAGE = 3

# Maximum number of sources, or groups of sources, that a tree node samples from.
GROUP_SIZE = 128


def hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement.

    Log weights for outcomes near the mean are accumulated from the ratios of consecutive probabilities,
    and the Gumbel-max trick selects an outcome in the same pass.
    """
    population = F.greatest(successes + failures, F.lit(1)).cast("double")
    mean = successes / population * draws
    radius = _TAIL_CUTOFF * (
        F.sqrt(mean * (failures / population) * (1 - draws / population)) + 1
    )
    lower = F.greatest(F.floor(mean - radius), draws - failures, F.lit(0))
    upper = F.least(F.ceil(mean + radius), successes, draws)

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("weight"), score.alias("score"), outcome.alias("outcome")
        )

    def update_best(acc: Column, outcome: Column) -> Column:
        score = acc["weight"] - F.log(-F.log(uniform_from_seeds(seed, outcome)))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        best_outcome = F.when(score > acc["score"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["weight"] + F.log(pmf_ratio),
            F.greatest(score, acc["score"]),
            best_outcome,
        )

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(F.lit(0.0), F.lit(float("-inf")), lower),
        update_best,
    )["outcome"]


def multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for `draws` draws without replacement from `counts`, which sum to `total`."""

    def make_state(
        population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, category_size: Column) -> Column:
        remaining = acc["pool"] - category_size
        sampled = hypergeometric(
            category_size,
            remaining,
            acc["wanted"],
            F.xxhash64(seed, F.size(acc["taken"])),
        )
        # Wrap the sample in a single-element array so it is evaluated once despite being used twice.
        return F.transform(
            F.array(sampled),
            lambda k: make_state(
                remaining, acc["wanted"] - k, F.array_append(acc["taken"], k)
            ),
        )[0]

    return F.aggregate(
        counts,
        make_state(total, draws, F.array().cast("array<bigint>")),
        sample_category,
    )["taken"]


def _split_groups(
    members: DataFrame, capacities: DataFrame, num_shards: int, seed: Column
) -> DataFrame:
    """Allocate each `member`'s `blocks` to shards so its `group` exactly fills its per-shard capacity (`room`).

    Each node covers one group and a range of shards, and stores the members and capacities for that range.
    """
    shares_sql = (
        "sort_array(collect_list(struct(member, 0L AS first_ticket, blocks))) AS shares"
    )
    nodes = (
        members.groupBy("group")
        .agg(F.expr(shares_sql))
        .join(capacities, "group")
        .withColumn("shard", F.lit(0))
    )
    total, draws = (
        F.expr(f"aggregate({column}, 0L, (sum, count) -> sum + count)")
        for column in ("room", "low_room")
    )
    node_seed = F.xxhash64(seed, "group", "shard", F.size("room"))

    def build_child_sql(
        shard: str, capacity: str, first_ticket: str, blocks: str
    ) -> str:
        share_sql = f"named_struct('member', own.member, 'first_ticket', {first_ticket}, 'blocks', {blocks})"
        nonempty_sql = f"filter(zip_with(shares, drawn, (own, low) -> {share_sql}), share -> share.blocks > 0)"
        return f"named_struct('shard', {shard}, 'room', {capacity}, 'shares', {nonempty_sql})"

    left = build_child_sql("shard", "low_room", "own.first_ticket", "low")
    right = build_child_sql(
        "shard + half",
        "slice(room, half + 1, size(room))",
        "own.first_ticket + low",
        "own.blocks - low",
    )
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                members.sparkSession.sparkContext.defaultParallelism, "group", "shard"
            )
        nodes = (
            nodes.withColumn("half", F.expr("int(size(room) div 2)"))
            .withColumn("low_room", F.expr("slice(room, 1, half)"))
            .withColumn(
                "drawn",
                multivariate_hypergeometric(
                    F.col("shares.blocks"), total, draws, node_seed
                ),
            )
            .selectExpr("group", f"inline(array({left}, {right}))")
            .filter("size(shares) > 0")
        )
    return nodes.selectExpr("shard", "inline(shares)").filter("blocks > 0")


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each source's block `quota` across equal-sized shards. `source_no` must be contiguous from 0.

    Each source's blocks have zero-based ticket numbers. An output row assigns a `shard` a range of `blocks`
    tickets from one source, starting at `first_ticket`. Sources are grouped hierarchically and group totals
    are allocated first, which preserves the distribution and limits each node to GROUP_SIZE members.
    """
    num_sources, total = quotas.selectExpr(
        "count(*)", "coalesce(sum(quota), 0)"
    ).first()
    shards_sql = f"sequence(0, {num_shards - 1})"
    size_sql = (
        f"{total}L * (shard + 1) div {num_shards} - {total}L * shard div {num_shards}"
    )
    capacities = quotas.sparkSession.range(1).selectExpr(
        "id AS group", f"transform({shards_sql}, shard -> {size_sql}) AS room"
    )
    height = next(height for height in count(1) if GROUP_SIZE**height >= num_sources)
    for level in reversed(range(height)):
        member = F.expr(f"source_no div {GROUP_SIZE**level} AS member")
        members = quotas.groupBy(member).agg(F.expr("sum(quota) AS blocks"))
        grouped = members.withColumn("group", F.expr(f"member div {GROUP_SIZE}"))
        allocations = _split_groups(
            grouped, capacities.hint("merge"), num_shards, F.lit([seed, level])
        )
        zeros = members.selectExpr(
            "member", f"explode({shards_sql}) AS shard", "0L AS blocks"
        )
        per_shard = (
            union_by_name([allocations, zeros])
            .groupBy("member", "shard")
            .agg(F.expr("sum(blocks) AS blocks"))
        )
        capacity_by_shard = F.expr(
            "sort_array(collect_list(struct(shard, blocks))).blocks AS room"
        )
        capacities = per_shard.groupBy(F.expr("member AS group")).agg(capacity_by_shard)
    return allocations.selectExpr(
        "shard", "member AS source_no", "first_ticket", "blocks"
    )
