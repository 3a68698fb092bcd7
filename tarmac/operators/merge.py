"""Upserting a daily batch into the raw history.

``upsert`` is a MERGE: a target row with a matching batch row takes all of
that row's values, a batch row without a match is inserted, and every other
target row stays. It is planned as two joins rather than one full outer join,
so that a key held by very many target rows cannot stall one task: the
updates are a left join of the target to the batch, which adaptive execution
can split when a target key is hot (the batch holds one row per key), and the
inserts are an anti join of the batch against the target's distinct keys,
which a hot key enters as a single row after map-side combining. With ``null_safe``
the key parts compare with ``<=>`` (NULL equals NULL), which makes replaying a
batch a no-op; with plain ``=`` a NULL key part never matches, so such batch
rows are inserted again on every replay.

Precondition: the batch holds at most one row per key (``keep_last`` makes it
so). Target rows sharing a key each take the batch row's values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.schemas import RAW_KEY


def key_condition(left: str, right: str, keys, null_safe: bool) -> Column:
    terms = []
    for k in keys:
        a, b = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        terms.append(a.eqNullSafe(b) if null_safe else a == b)
    return reduce(lambda x, y: x & y, terms)


def upsert(target: DataFrame, batch: DataFrame, keys=RAW_KEY, null_safe: bool = True) -> DataFrame:
    """The target after merging ``batch`` into it, in the target's column order."""
    columns = target.columns
    t = target.alias("t")
    b = batch.select(*columns, F.lit(True).alias("_in_batch")).alias("b")
    hit = F.col("b._in_batch").isNotNull()
    updated = t.join(b, key_condition("t", "b", keys, null_safe), "left").select(
        *[F.when(hit, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    )
    target_keys = target.select(*keys).distinct().alias("k")
    inserted = batch.select(*columns).alias("b").join(
        target_keys, key_condition("b", "k", keys, null_safe), "left_anti"
    )
    return updated.unionByName(inserted)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def change_summary(target: DataFrame, batch: DataFrame, keys=RAW_KEY, by=("origin", "sched_date")) -> DataFrame:
    """What a null-safe upsert of ``batch`` would insert and update, per ``by`` of the batch rows.

    inserted: batch rows matching no target row; matched: target rows matched
    by a batch row; changed: matched target rows that differ from the batch
    row in any column (NULLs equal).
    """
    columns = target.columns
    b, t = batch.alias("b"), target.alias("t")
    same = reduce(lambda x, y: x & y, [F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}")) for c in columns])
    place = [F.col(f"b.{c}").alias(c) for c in by]
    # The day's batch is the small side of both joins; a much repeated key enters the second one once.
    found = t.join(b, key_condition("t", "b", keys, True)).select(*place, F.lit(0).alias("new"), F.lit(1).alias("hit"), (~same).cast("int").alias("differs"))
    known = t.select(*keys).distinct()
    new = b.join(known.alias("k"), key_condition("b", "k", keys, True), "left_anti").select(*place, F.lit(1).alias("new"), F.lit(0).alias("hit"), F.lit(0).alias("differs"))
    return found.unionByName(new).groupBy(*by).agg(F.sum("new").alias("inserted"), F.sum("hit").alias("matched"), F.sum("differs").alias("changed"))
