"""Skew-safe numbering of rows within groups.

Repeat-submission detection numbers the claims of each (member, drug code, dispensing date)
group in claim-ID order. The obvious plan, ``row_number()`` over a window partitioned by the
group, sends every group to one task; a single hot group (a mail-order pharmacy's member, a
batch of re-sent copies) can then hold a large share of the table in one task. The operators
here never do that:

* :func:`rows_in_repeated_groups` keeps the rows whose group holds two or more rows. Group
  sizes are a partially aggregated count, and the rows are matched to the repeated keys with
  a semi join; when repeats are rare, adaptive execution broadcasts the repeated keys (after
  its own size check) and no claim row is shuffled. The operators below work on that subset.
* :func:`flag_repeats` marks every row except the first of its group. The first row is found
  with a partially aggregated ``min`` per repeated group, and its row ID is joined to the rows
  by the group's key; adaptive execution splits the rows of a hot group over several tasks.
* :func:`number_within_groups` gives each row its 1-based position in its group. Rows are
  globally range-sorted (range partitioning splits a hot group over many tasks) and
  checkpointed; each row's global position is its partition offset plus its index in the
  partition, and the group's first position is again a partially aggregated ``min``.

Both order rows by the group key, then the given order columns, ascending with NULL first,
then by a row ID that only separates rows equal in all of those. The row ID comes from
``monotonically_increasing_id`` over the input, so the input plan must be deterministic (a
file scan is); checkpoint a non-deterministic input first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxclaims.session import checkpoint_root

ROW_ID = "_row_id"
_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _sort_exprs(keys: Sequence[str], order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in [*keys, *order, ROW_ID]]


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def with_row_id(df: DataFrame) -> DataFrame:
    """Attach a unique 64-bit row ID used only to order otherwise equal rows."""
    return df if ROW_ID in df.columns else df.withColumn(ROW_ID, F.monotonically_increasing_id())


def _match_repeated_groups(df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    key_alias = [(k, f"_rep_key_{i}") for i, k in enumerate(keys)]
    repeated = (
        df.groupBy(*[F.col(k).alias(a) for k, a in key_alias])
        .agg(F.count(F.lit(1)).alias("_group_rows"))
        .where(F.col("_group_rows") >= 2)
    )
    return df.join(repeated, _null_safe_on(df, repeated, key_alias), how)


def rows_in_repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose group of ``keys`` holds two or more rows.

    NULL keys form groups of their own, as in ``GROUP BY``. Singletons can be neither a
    repeat nor a later occurrence, so the ordering work that follows skips them.
    """
    return _match_repeated_groups(df, keys, "left_semi")


def rows_alone_in_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that are the only row of their group of ``keys``."""
    return _match_repeated_groups(df, keys, "left_anti")


def repeat_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that are not the first of their group in ``order``: k-1 rows of a group
    of k. Only rows of repeated groups are moved."""
    candidates = rows_in_repeated_groups(with_row_id(df), keys)
    first = candidates.groupBy(*keys).agg(F.min(F.struct(*order, ROW_ID)).alias("_first"))
    first_ids = first.select(F.col(f"_first.{ROW_ID}").alias("_first_id"))
    return candidates.join(first_ids, F.col(ROW_ID) == F.col("_first_id"), "left_anti").drop(ROW_ID)


def flag_repeats(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str = "is_repeat"
) -> DataFrame:
    """Add boolean ``flag``: false for the first row of each group in ``order``, true otherwise.

    Exactly one row per group is not a repeat, so a group of k rows has k-1 repeats. Only rows
    of repeated groups are ordered; the ID of each group's first row then meets all rows by the
    group's key. If ``order`` names all columns, both steps read one shuffle of the rows. The
    result keeps ``_row_id``.
    """
    tagged = with_row_id(df)
    candidates = rows_in_repeated_groups(tagged, keys)
    key_alias = [(k, f"_first_key_{i}") for i, k in enumerate(keys)]
    first = candidates.groupBy(*[F.col(k).alias(a) for k, a in key_alias]).agg(
        F.min(F.struct(*order, ROW_ID)).getField(ROW_ID).alias("_first_id")
    )
    joined = tagged.join(first, _null_safe_on(tagged, first, key_alias), "left")
    repeat = F.coalesce(F.col(ROW_ID) != F.col("_first_id"), F.lit(False))
    return joined.withColumn(flag, repeat).drop("_first_id", *[a for _, a in key_alias])


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "row_in_group",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group of ``keys``.

    Rows are ordered by ``order`` ascending with NULL first; rows equal in ``order`` are
    numbered in row-ID order. NULL keys form groups of their own, as in ``GROUP BY``.
    """
    tagged = with_row_id(df)
    sort = _sort_exprs(keys, order)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = tagged.repartitionByRange(n_parts, *sort).sortWithinPartitions(*sort)
    mid = F.monotonically_increasing_id()
    placed = (
        ranged.withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS))
    )
    # The partition sizes and the rows must see one and the same layout: a second evaluation
    # of the range shuffle may sample other bounds. A reliable checkpoint in the shared
    # checkpoint folder fixes the layout and cuts the lineage, so a lost executor recomputes
    # nothing upstream of it.
    checkpoint_root(df.sparkSession)
    placed = placed.checkpoint(eager=True)
    # One row per partition: a size-bounded table, so the window and broadcast are cheap.
    offsets = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    positioned = placed.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_offset") + F.col("_local")
    )
    key_alias = [(k, f"_start_key_{i}") for i, k in enumerate(keys)]
    starts = positioned.groupBy(*[F.col(k).alias(a) for k, a in key_alias]).agg(
        F.min("_pos").alias("_start")
    )
    numbered = positioned.join(starts, _null_safe_on(positioned, starts, key_alias), "inner")
    return numbered.withColumn(name, (F.col("_pos") - F.col("_start") + 1).cast("int")).drop(
        "_mid", "_part", "_local", "_offset", "_pos", "_start", *[a for _, a in key_alias]
    )
