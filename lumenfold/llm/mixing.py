"""Mix sources to target weights, using whole epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponentially distributed key
divided by its quality weight, and documents are selected in key order until the source's budget is
met. To avoid a full sort, sizes are aggregated into key buckets, and only the bucket that contains
the budget cutoff is sorted. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.llm.scratch import ScratchSpace
from lumenfold.runtime import materialize

OUTPUT_COLUMNS = ("source_size", "target", "epochs", "taken")
# Per-source tables are broadcast up to this measured size; larger ones use a sort-merge join.
MAX_BROADCAST_BYTES = 2**25
SOURCE_ROW_BYTES = 128
# Quality is clamped to within this factor of 1. Documents at the lower bound effectively sort last.
QUALITY_RANGE = 1e100


def _null_safe_source_key(source: Column) -> Column:
    """Build a null-safe join key. Structs compare equal even when their fields are null."""
    return F.struct(
        source.isNull().alias("is_null"), source.cast("string").alias("name")
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` in round-robin order.

    Sources are sorted by code point, nulls last. They are ranked within range partitions, so no
    single task has to process all of them.
    """
    source_keys = docs.select(
        _null_safe_source_key(F.col(source)).alias("key")
    ).distinct()
    partitioned = materialize(
        source_keys.repartitionByRange("key").withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("range")
    ) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("start"))
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    weight = F.get(
        F.lit(list(map(float, weight_cycle))), (rank % len(weight_cycle)).cast("int")
    )
    with_offsets = partitioned.join(F.broadcast(partition_offsets), "range")
    return with_offsets.select(
        F.col("key.name").alias("source"), weight.alias("weight")
    )


def _log_sampling_key(
    doc_id: Column, size: Column, quality: Column, seed: int
) -> Column:
    """Return the log of a hash-derived exponential variate divided by the quality weight."""
    row_hash = F.xxhash64(F.lit(seed), doc_id.cast("string"), size)
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    filled_quality = F.coalesce(
        F.nanvl(quality.cast("double"), F.lit(None)), F.lit(1.0)
    )
    weight = F.least(
        F.greatest(filled_quality, F.lit(1 / QUALITY_RANGE)), F.lit(QUALITY_RANGE)
    )
    return F.log(-F.log(uniform) / weight)


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing the excess until no source exceeds its cap.

    Each iteration collects one row of aggregates and caps at least one more source.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    share, prev_n_capped = F.lit(0.0), None
    while True:
        is_capped = cap <= share
        aggregates = F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped), *aggregates
        ).first()
        if not uncapped_weight or (
            prev_n_capped is not None and n_capped <= prev_n_capped
        ):
            return sources.withColumn("target", F.least(cap, share))
        share = (budget - (capped_total or 0.0)) * weight / uncapped_weight
        prev_n_capped = n_capped


def _with_epoch_budgets(targets: DataFrame, max_epochs: float) -> DataFrame:
    """Split each target into whole ``epochs`` and a remainder (``rest``), and add ``resolution``.

    ``resolution`` is the number of buckets per unit of log key. For any quality distribution, no
    unit interval is expected to contain more than 37% of the documents. Documents per bucket and
    buckets per source therefore both scale with the square root of the source's document count.
    """
    max_budget = F.floor(F.col("source_size") * float(max_epochs))
    return targets.withColumn(
        "budget", F.least(F.round("target").cast("long"), max_budget)
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
        "sqrt(n_docs) / 8 AS resolution",
    )


def _find_remainder_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Find each source's ``order_col`` value at which the cumulative ``size`` reaches ``rest``.

    In the result, ``size`` is the total at that value and ``rest`` is how much of it is needed.
    """
    totals = rows.groupBy("source", "rest", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return totals.withColumn("rest", F.col("rest") - preceding_size).where(
        "rest BETWEEN 1 AND size"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    quality: str | None = None,
) -> DataFrame:
    """Add ``taken``, the number of tokens sampled from each document, including repeats.

    The total budget is ``share`` times the sum of all sizes, split in proportion to each
    ``source``'s ``weight`` in ``weights``. Each ``target`` is capped at ``max_epochs`` times its
    ``source_size``, and the excess is redistributed by weight to the other sources, up to their
    caps. A source contributes all its documents for each of its whole ``epochs``. The remainder is
    sampled without replacement, with probability proportional to ``quality`` at each draw. The last
    sampled document is truncated so that the source meets its target to the token. Sampling is
    determined by ``seed``, id and size, and is independent of partitioning.

    A null source is treated like any other. Sources without a positive, finite weight contribute
    nothing, and duplicate weight rows are summed. A null or negative size counts as 0, a null
    quality counts as 1, and a quality of 0 or less is sampled last. Rows with the same id, size and
    quality are sampled together. At the cutoff they split the remaining budget, which misses the
    target by less than one token per row. Empty input produces empty output. Other columns pass
    through unless their names collide with the output columns.

    ``docs`` is scanned four times, and is only shuffled if there are too many sources to broadcast.
    """
    if not (0 <= share < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "The share must not be negative, and the epochs must be positive."
        )
    n_tokens = F.greatest(F.col(size).cast("long"), F.lit(0))
    sampling_key = _log_sampling_key(
        F.col(doc_id), n_tokens, F.col(quality) if quality else F.lit(1), seed
    )
    rows = docs.select(
        F.struct("*"), _null_safe_source_key(F.col(source)), n_tokens, sampling_key
    )
    rows = rows.toDF("row", "source", "size", "key")
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < math.inf))
    valid_weights = valid_weights.select(
        _null_safe_source_key(F.col("source")).alias("source"), weight
    )

    with ScratchSpace(docs.sparkSession, "mixing") as scratch:
        agg_exprs = (
            "sum(size) AS source_size",
            "count(size) AS n_docs",
            "nvl(sum(weight), 0) AS weight",
        )
        combined = rows.select("source", "size").unionByName(
            valid_weights, allowMissingColumns=True
        )
        sources = scratch.table(
            combined.groupBy("source").agg(*map(F.expr, agg_exprs)).where("n_docs > 0")
        )
        row_bytes = (
            F.coalesce(F.octet_length("source.name"), F.lit(0)) + SOURCE_ROW_BYTES
        )
        total_size, n_bytes = sources.agg(
            F.sum("source_size"), F.sum(row_bytes)
        ).first()
        join_hint = "broadcast" if (n_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"

        def join_to_rows(per_source: DataFrame) -> DataFrame:
            return rows.join(per_source.hint(join_hint), "source")

        targets = _allocate_targets(sources, share * (total_size or 0), max_epochs)
        budgets = _with_epoch_budgets(targets, max_epochs)
        bucket = F.floor(F.col("key") * F.col("resolution"))
        cutoff_buckets = _find_remainder_cutoff(
            join_to_rows(budgets).withColumn("bucket", bucket), "bucket"
        ).drop("size")
        cutoff_buckets = scratch.table(
            cutoff_buckets.join(budgets.select("source", "resolution"), "source")
        )
        cutoff_keys = _find_remainder_cutoff(
            join_to_rows(cutoff_buckets).where(bucket == F.col("bucket")), "key"
        )
        cutoff_keys = cutoff_keys.selectExpr(
            "source", "key AS last_key", "size AS last_size", "rest"
        )
        sampling_plan = scratch.result(
            budgets.drop("rest").join(cutoff_keys, "source", "left")
        )

    truncated_size = "CAST(rest AS decimal(19)) * size DIV last_size"
    sampled_size = f"CASE WHEN key < last_key THEN size WHEN key = last_key THEN {truncated_size} ELSE 0 END"
    mixed = join_to_rows(sampling_plan).withColumn(
        "taken", F.expr(f"epochs * size + {sampled_size}")
    )
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in docs.drop(*OUTPUT_COLUMNS).columns
    )
    return mixed.select(*passthrough_cols, *OUTPUT_COLUMNS)


def explode_epochs(mixed: DataFrame, size: str = "size") -> DataFrame:
    """Explode the result of :func:`mix_sources` into one row per use of a document.

    ``epoch`` is the zero-based index of the use. ``length`` is the number of tokens to use, which
    is the full document except for the last one sampled from each source.
    """
    n_tokens = F.col(size).cast("long")
    taken = F.col("taken")
    epochs = F.sequence(F.lit(0), F.call_function("div", taken - 1, n_tokens))
    exploded = mixed.where(taken > 0).withColumn("epoch", F.explode(epochs))
    return exploded.withColumn(
        "length", F.least(n_tokens, taken - F.col("epoch") * n_tokens)
    )
