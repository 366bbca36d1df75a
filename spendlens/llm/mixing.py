"""Mixing sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.expressions import broadcast_if_small
from spendlens.session import checkpointed

BLOCK_TOKENS = 200_000
_POINTS = 31
_STEPS = 6


def token_estimate(text: Column) -> Column:
    """Size of a text in tokens, at four bytes a token and an end mark."""
    return F.floor(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


def fit_temperature(sources: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The largest exponent for source shares that meets a target.

    ``sources`` has one row per source with its ``tokens``.  With exponent 1 a
    source weighs what it holds; towards 0 all weigh the same, so small sources
    repeat more and the entropy of the weights grows.  ``min_entropy`` (0 to 1, a
    share of the entropy of equal weights) asks for the largest exponent that
    reaches it; ``max_repeats`` for the smallest one at which no source is
    repeated more often than that for one pass over the least repeated source.

    Each job halves the interval five times at once by trying 31 exponents.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give max_repeats or min_entropy")
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        points = [low + (high - low) * (k + 1) / (_POINTS + 1) for k in range(_POINTS)]
        exprs = []
        for k, a in enumerate(points):
            weight = F.pow("share", F.lit(a))
            if max_repeats is not None:
                repeats = weight / F.col("share")
                exprs.append((F.max(repeats) / F.min(repeats)).alias(f"p{k}"))
            else:
                # The entropy of w / sum(w) is log(sum(w)) - sum(w log w) / sum(w).
                entropy = F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)
                exprs.append((entropy / F.log(F.greatest(F.count("*"), F.lit(2)))).alias(f"p{k}"))
        found = sources.agg(*exprs).first()
        if found[0] is None:
            return 1.0
        if max_repeats is not None:
            met = [value <= max_repeats for value in found]  # false, then true
            k = met.index(True) if True in met else _POINTS
        else:
            met = [value >= min_entropy for value in found]  # true, then false
            k = met.index(False) if False in met else _POINTS
        low, high = ([low, *points][k], [*points, high][k])
    return high if max_repeats is not None else low


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    min_entropy: float | None = None,
    budget_tokens: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 7,
) -> DataFrame:
    """Repeats and orders documents so that sources come in their target weights.

    Shares of tokens by source are raised to the exponent that
    :func:`fit_temperature` finds, and normalised.  Each source then has a budget:
    its weight of ``budget_tokens``.  By default the budget is the least that
    keeps every document, which is one pass over the least repeated source.

    Each source is cut into blocks of about ``block_tokens``.  A pass over a source
    takes its blocks in a new random order; the last pass ends at the document
    that would go beyond the budget.  Running sums go over blocks, and over
    documents only inside the block where a budget ends, so that a source with a
    third of all rows is never summed in one task.

    Returns the columns of ``docs`` and ``mix_tokens, mix_pass`` (from 0) and
    ``mix_order``: sorted by it, every stretch of the result has about the target
    weights.  Rows with a null source form a source of their own.  Null texts count
    one token.  Repeated rows are taken as given.  Columns of ``docs`` whose names
    begin with ``mix_`` are replaced.  An empty table gives an empty result.
    """
    own = [c for c in docs.columns if not c.lower().startswith("mix_")]
    sized = docs.select(
        *own,
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("mix_source"),
        token_estimate(F.col("text")).alias("mix_tokens"),
        F.xxhash64(F.lit(seed), "doc_id").alias("mix_hash"),
    )
    counted = sized.groupBy("mix_source").agg(F.sum("mix_tokens").alias("tokens"))
    sources = checkpointed(counted)
    total = sources.agg(F.sum("tokens")).first()[0]
    sources = sources.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = fit_temperature(sources, max_repeats, min_entropy)
    weight = F.pow("share", F.lit(exponent))
    scale = sources.agg(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    budget = float(budget_tokens) / scale[0] if budget_tokens is not None and scale[0] else float(scale[1] or 0)
    plan = sources.select(
        "mix_source",
        F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(1)).alias("mix_blocks"),
        # Rounding must not cost a document of a source that is passed over whole.
        F.floor(weight * budget + 1e-6 * F.col("tokens")).alias("mix_budget"),
        F.col("tokens").alias("mix_held"),
    )
    blocked = sized.join(broadcast_if_small(plan.select("mix_source", "mix_blocks")), "mix_source").withColumn(
        "mix_block", F.pmod("mix_hash", F.col("mix_blocks"))
    )
    passes = F.sequence(F.lit(0), F.floor(F.col("mix_budget") / F.col("mix_held")).cast("int"))
    sizes = blocked.groupBy("mix_source", "mix_block").agg(F.sum("mix_tokens").alias("mix_size"))
    shuffled = (
        sizes.join(plan, "mix_source")
        .withColumn("mix_pass", F.explode(passes))
        .withColumn("mix_turn", F.xxhash64(F.lit(seed), "mix_pass", "mix_block"))
    )
    order = Window.partitionBy("mix_source").orderBy("mix_pass", "mix_turn", "mix_block")
    before = F.sum("mix_size").over(order) - F.col("mix_size")
    placed = checkpointed(
        shuffled.withColumn("mix_before", before)
        .filter("mix_before < mix_budget")
        .select("mix_source", "mix_block", "mix_pass", "mix_before", "mix_size", "mix_budget")
    )
    chosen = blocked.join(broadcast_if_small(placed), ["mix_source", "mix_block"])
    whole = chosen.filter("mix_before + mix_size <= mix_budget").withColumn("mix_end", F.lit(None).cast("long"))
    inside = Window.partitionBy("mix_source", "mix_block", "mix_pass").orderBy("mix_hash", "doc_id")
    ending = chosen.filter("mix_before + mix_size > mix_budget").withColumn("mix_end", F.col("mix_before") + F.sum("mix_tokens").over(inside))
    mixed = whole.unionByName(ending.filter("mix_end <= mix_budget"))
    spot = F.pmod(F.xxhash64("mix_hash", "mix_pass"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = (F.col("mix_before") + spot * F.col("mix_size")) / F.greatest("mix_budget", F.lit(1))
    return mixed.select(*own, "mix_tokens", "mix_pass", place.alias("mix_order"))
