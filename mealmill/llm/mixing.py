"""Temperature-based source mixing: downsample large sources and upsample small ones within a token budget."""

from math import log2

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from mealmill.llm.corpus import ASCII_WHITESPACE, unpack_rows
from mealmill.operators.ordering import running_sum
from mealmill.operators.skew import skew_join, materialize_with_join_hint
from mealmill.sources.scratch import materialize

HALVINGS_PER_PASS = 6
BISECTION_PASSES = 4
DEFAULT_ENTROPY_GAIN = 0.75

_ROUNDING_TOLERANCE = 1e-9


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Return the source mixture, with one row per document for each zero-based ``epoch`` in which it is sampled.

    :func:`temperature_weights` assigns each ``source`` a ``weight`` and a token quota. A source's documents are hashed
    into blocks of about ``block_tokens``, and the blocks are permuted for each epoch. Sampling stops before the first
    document that would exceed the quota, so sample counts within a source differ by at most one. Sorting by
    ``progress`` keeps each ``block`` contiguous and distributes every source evenly across the mixture.

    A document's cost is ``tokens`` (its word count by default) plus one end-of-document token. Null or negative counts
    are treated as 0, and a null source is treated as a regular source. Duplicate rows all count toward the quota and
    are sampled or skipped together. The result is deterministic for the same rows and ``seed``, regardless of row
    order. Text is only shuffled if there are too many sources to broadcast.
    """
    word_count = regexp_count("text", lit(f"[^{ASCII_WHITESPACE}]+"))
    cost = (
        greatest((word_count if tokens is None else tokens).cast("bigint"), lit(0)) + 1
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("lot")

    costs = materialize(docs.select(source_key, doc_hash, cost.alias("cost")))
    sources = materialize_with_join_hint(
        costs.groupBy("origin").agg(F.sum("cost").alias("tokens"))
    )
    quotas = temperature_weights(
        sources, target_entropy, max_epochs, budget
    ).withColumns(
        {
            "blocks": ceil(col("tokens") / block_tokens),
            "last_epoch": expr("quota DIV tokens"),
        }
    )
    plan = materialize_with_join_hint(
        quotas.join(_find_cutoffs(costs, quotas, seed), "origin")
    )

    joined = skew_join(
        docs.select(source_key, doc_hash, struct("*").alias("row")),
        plan,
        "origin",
        "inner",
    )
    exploded = joined.withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
    sampled = exploded.withColumn("turn", _block_sort_key("epoch", seed)).where(
        "epoch < last_epoch OR (turn, lot) < stop"
    )
    progress = _fractional_epoch("epoch", "turn") / _fractional_epoch(
        "last_epoch", "stop.turn"
    )
    return unpack_rows(
        sampled,
        weight=col("weight"),
        epoch=col("epoch"),
        block=_block_id(),
        progress=progress,
    )


def temperature_weights(
    sources: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` to a DataFrame with a positive ``tokens`` count per source.

    Weights are each source's token share raised to a common exponent, then normalised: 1 is proportional sampling and
    0 is uniform. The exponent is lowered until the weights reach ``target_entropy`` bits or a source would exceed
    ``max_epochs``. The default target is 75% of the way from the proportional entropy to the uniform entropy. Each
    quota is ``weight * budget``, rounded, where ``budget`` defaults to the total token count.
    """
    total_tokens = sources.agg(F.sum("tokens")).first()[0]
    if total_tokens is None:
        return sources.withColumns(
            {"exponent": lit(1.0), "weight": lit(0.0), "quota": lit(0).cast("bigint")}
        )
    budget = total_tokens if budget is None else budget
    if not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill a budget of {budget} in {max_epochs} epochs"
        )
    share = col("tokens") / total_tokens

    def exceeds_limits(trial: Row) -> bool:
        excess = max(
            trial.entropy - target_entropy,
            trial.boost * budget / total_tokens - max_epochs,
        )
        return excess > _ROUNDING_TOLERANCE

    # Entropy and boost both decrease as the exponent increases. Each pass batches several bisection steps by
    # evaluating every midpoint they could reach.
    low, high = 0.0, 1.0
    for _ in range(BISECTION_PASSES):
        trials = _evaluate_exponents(sources, share, low, high)
        if target_entropy is None:
            target_entropy = trials[-1].entropy + DEFAULT_ENTROPY_GAIN * (
                log2(trials[0].mass) - trials[-1].entropy
            )
        index = next(
            (i for i, trial in enumerate(trials) if not exceeds_limits(trial)),
            len(trials) - 1,
        )
        low = trials[max(index - 1, 0)].exponent
        high = trials[index].exponent
        normalizer = trials[index].mass
        if low == high:
            break
    weight = F.pow(share, high) / normalizer
    quota = F.round(weight * budget).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(high), "weight": weight, "quota": quota}
    )


def _evaluate_exponents(
    sources: DataFrame, share: Column, low: float, high: float
) -> list[Row]:
    """Compute the normaliser (``mass``), ``entropy`` and max weight-to-share ratio (``boost``) on an exponent grid."""
    steps = 2**HALVINGS_PER_PASS
    exponents = transform(
        sequence(lit(0), lit(steps)), lambda step: low + step * (high - low) / steps
    )
    trials = sources.select(share.alias("share"), explode(exponents).alias("exponent"))
    metrics = (
        trials.withColumn("power", F.pow("share", "exponent"))
        .groupBy("exponent")
        .agg(
            expr("sum(power) AS mass"),
            expr("log2(sum(power)) - sum(power * log2(power)) / sum(power) AS entropy"),
            expr("max(power / share) / sum(power) AS boost"),
        )
    )
    return sorted(metrics.collect())


def _block_id() -> Column:
    return pmod("lot", "blocks")


def _block_sort_key(epoch_col: str, seed: int) -> Column:
    """Return the hash that orders a source's blocks within an epoch."""
    return xxhash64(lit(seed), "origin", epoch_col, _block_id())


def _fractional_epoch(epoch_col: str, sort_key_col: str) -> Column:
    return col(epoch_col) + col(sort_key_col) / 2.0**64 + 0.5


def _find_cutoffs(costs: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Find each source's cutoff (``stop``): the first document in its last epoch that would exceed the quota.

    The cutoff block is located from block totals, so only the documents in that block need to be sorted.
    """
    keyed_costs = skew_join(costs, quotas, "origin", "inner").select(
        "origin",
        _block_sort_key("last_epoch", seed).alias("turn"),
        "lot",
        "cost",
        expr("quota % tokens AS spare"),
    )
    block_costs = materialize(
        keyed_costs.groupBy("origin", "spare", "turn").agg(F.sum("cost").alias("cost"))
    )
    block_cumsum = running_sum(block_costs, ["origin"], ["turn"], col("cost"))
    remaining_quota = block_cumsum.withColumn(
        "room", expr("spare - (running - cost)")
    ).where("room >= 0 AND room < cost")
    cutoff_blocks = materialize_with_join_hint(
        remaining_quota.select("origin", "turn", "room")
    )

    cutoff_block_docs = skew_join(
        keyed_costs, cutoff_blocks, ["origin", "turn"], "inner"
    )
    doc_costs = cutoff_block_docs.groupBy("origin", "turn", "room", "lot").agg(
        F.sum("cost").alias("cost")
    )
    doc_cumsum = doc_costs.withColumn(
        "spent", F.sum("cost").over(Window.partitionBy("origin").orderBy("lot"))
    )
    return (
        doc_cumsum.where("spent > room")
        .groupBy("origin")
        .agg(F.min(struct("turn", "lot")).alias("stop"))
    )
