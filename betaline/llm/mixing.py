"""Mix sources to target weights with temperature sampling, using native DataFrame operations.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 preserves the corpus distribution; 0 weights all sources equally, at the cost of oversampling the
small ones. The weights are converted to token quotas, and each source fills its quota by reading
its document blocks in a different order in every epoch.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from betaline.llm.skew import salted_left_join
from betaline.operators.series import preceding_window
from betaline.session import materialize

# Each pass over the sources evaluates all possible midpoints of eight bisection steps at once.
_HALVINGS_PER_PASS, _PASSES = 8, 4


def mix_sources(
    docs: DataFrame,
    entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each `source` gets its weighted share of the token budget.

    See `source_weights` for `entropy`, `max_epochs` and `budget`. `tokens` is an expression for a
    document's token count and defaults to its word count.

    Returns one row per sample: `doc_id`, `source`, `n_tokens`, the source's `weight`, and the
    sample's `epoch`, `block` and `progress` (0 to 1). When sorted by `progress`, every contiguous
    range of samples follows the target weights. Each source meets its quota to within half a
    document, and the sample counts of its documents differ by at most one. The result depends on
    `seed`, but not on row order or partitioning. The text column is never shuffled.

    Documents without tokens are excluded. A null source is treated as its own source. Rows with
    the same source and id, including nulls, count as one document with their token counts summed.
    """
    if tokens is None:
        tokens = regexp_count("text", lit(r"\S+"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", tokens.alias("n_tokens"))
        .filter(col("n_tokens") > 0)
        .groupBy("doc_id", "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
    )
    return _sample_documents(
        doc_sizes,
        source_weights(materialize(sources), entropy, max_epochs, budget),
        seed,
    )


def source_weights(
    sources: DataFrame, entropy: float, max_epochs: float, budget: int | None = None
) -> DataFrame:
    """Add `exponent`, `weight` and token `quota` to a table of sources with positive `tokens`.

    The exponent is lowered from 1 until the normalised entropy of the weights (relative to uniform
    weights) reaches `entropy`, or until a source would be read more than `max_epochs` times.
    `budget` is the number of tokens to sample and defaults to the total token count. The sources
    are never collected to the driver.
    """
    n_sources, total_tokens = sources.agg(count("*"), F.sum("tokens")).first()
    n_sources = n_sources or 1
    total_tokens = total_tokens or 1
    budget = total_tokens if budget is None else budget
    if budget > max_epochs * total_tokens and not sources.isEmpty():
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} within {max_epochs} epochs."
        )
    share = col("tokens") / total_tokens
    raw_weight = F.pow(share, col("exponent"))
    weight_sum = F.sum(raw_weight)
    is_too_uniform = (
        log(weight_sum) - F.sum(raw_weight * log(raw_weight)) / weight_sum
        >= entropy * math.log(n_sources)
    ) | (F.max(raw_weight / share) / weight_sum * (budget / total_tokens) > max_epochs)

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        exponents = np.linspace(low, high, 2**_HALVINGS_PER_PASS + 1)
        trials = sources.withColumn("exponent", explode(lit(exponents)))
        too_uniform_by_exponent = dict(
            trials.groupBy("exponent").agg(is_too_uniform).collect()
        )
        for _ in range(_HALVINGS_PER_PASS):
            mid = (low + high) / 2
            low, high = (mid, high) if too_uniform_by_exponent.get(mid) else (low, mid)

    with_exponent = sources.withColumn("exponent", lit(high))
    weight = raw_weight / lit(with_exponent.agg(weight_sum).first()[0])
    return with_exponent.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    )


def _sample_documents(doc_sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Sample documents block by block until each source's quota is met.

    A source with n documents is split into about sqrt(n) blocks of sqrt(n) documents, which limits
    each window partition to about sqrt(n) rows.
    """
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source")
    keyed_weights = weights.withColumn("key", join_key).drop("source")
    n_tokens = col("n_tokens")
    block_id = pmod(xxhash64("doc_id", lit(seed)), ceil(sqrt("documents")))
    block_window = Window.partitionBy("key", "block").orderBy(
        F.hash("doc_id", lit(seed)), "doc_id"
    )
    doc_offsets = materialize(
        salted_left_join(
            doc_sizes.withColumn("key", join_key),
            keyed_weights,
            "key",
            spread_by="doc_id",
        )
        .withColumn("block", block_id)
        .withColumn(
            "offset", zeroifnull(F.sum(n_tokens).over(preceding_window(block_window)))
        )
    )

    epochs = sequence(lit(0), floor(col("quota") / col("tokens")).cast("int"))
    block_sort_key = xxhash64("key", "block", "epoch", lit(seed))
    epoch_window = Window.partitionBy("key", "epoch").orderBy(block_sort_key, "block")
    preceding_tokens = zeroifnull(
        F.sum("block_tokens").over(preceding_window(epoch_window))
    )
    block_schedule = (
        doc_offsets.groupBy("key", "block", "tokens", "quota")
        .agg(F.sum(n_tokens).alias("block_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn("block_start", col("epoch") * col("tokens") + preceding_tokens)
        .filter(col("block_start") < col("quota"))
        .select("key", "block", "epoch", "block_start")
    )
    doc_midpoint = col("block_start") + col("offset") + n_tokens / 2
    return (
        doc_offsets.join(block_schedule, ["key", "block"])
        .filter(doc_midpoint < col("quota"))
        .withColumn("progress", doc_midpoint / col("quota"))
        .select("doc_id", "source", "n_tokens", "weight", "epoch", "block", "progress")
    )
