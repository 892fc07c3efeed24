"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_rank(df: DataFrame, order: list, name: str = "rank", limit: int | None = None) -> DataFrame:
    """Add a 1-based rank in the total order ``order`` (which must be unique).

    With ``limit`` only the first ``limit`` rows are kept, through a top-k
    (``TakeOrderedAndProject``) rather than a full sort.  Without it the rows are
    range partitioned and sorted in parallel; each partition's offset comes from
    a tiny table of partition sizes, so no step puts every row in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if limit is not None:
        top = df.orderBy(*order_cols).limit(int(limit))
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols) \
        .withColumn("_mid", F.monotonically_increasing_id())
    # The position depends on how the shuffle is read; adaptive execution may read it with
    # different partition coalescing in different consumers, so it is materialised once.
    from adsift.session import cut_lineage
    sorted_df = cut_lineage(sorted_df)
    sorted_df = sorted_df.withColumn("_pid", F.shiftright("_mid", _POS_BITS)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1))
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    # One row per partition: its size is bounded by the number of partitions.
    out = sorted_df.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + 1)).drop("_mid", "_pid", "_pos", "_off")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (for group keys, never for business keys)."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def first_by(order: list[Column | str], value: Column | str) -> Column:
    """``min_by`` over a composite order, for picking one row per group without a window."""
    key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return F.min_by(F.col(value) if isinstance(value, str) else value, key)


def group_rank(df: DataFrame, group: list[str], order: list, name: str = "rank") -> DataFrame:
    """1-based rank within each ``group`` in ``order`` (which must make rows unique within a group).

    Unlike a window partitioned by the group, a group holding a large share
    of the rows is spread over many tasks: rows get a global rank in
    (group, order) with range partitioning, and each group's first rank,
    found by a partial aggregation, is subtracted.
    """
    ranked = global_rank(df, [*group, *order], "_g")
    first = ranked.groupBy(*group).agg(F.min("_g").alias("_g0"))
    out = null_safe_join(ranked, first, list(group), "inner")
    return out.withColumn(name, (F.col("_g") - F.col("_g0") + 1)).drop("_g", "_g0")
