"""Key operators: dense surrogate ids, first-come-first-served unique keys, key bounds.

These are the set-based replacements of AUTO_INCREMENT and INSERT IGNORE:

* ``assign_ids`` numbers rows 1, 2, ... in arrival order without ever sorting
  the whole input in one task.
* ``first_wins`` decides which requests a sequential loader would accept when
  each request may collide on several unique keys, using rounds of grouped
  minima instead of a row-by-row loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, order_cols: str | Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ascending ``order_cols``.

    The rows are range-partitioned by sampled bounds, so every partition gets
    about as many rows however the values are spread.  The row counts of the
    partitions give each its first id, and the position inside a partition does
    the rest.  The sorted rows are checkpointed once, so that both passes see
    the same partitions.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    ordered = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
               .withColumn("__id_part", F.spark_partition_id())
               .withColumn("__id_pos", F.monotonically_increasing_id())).checkpoint(eager=True)
    counts = ordered.groupBy("__id_part").agg(F.count(F.lit(1)).alias("__n"), F.min("__id_pos").alias("__first"))
    # One row per partition: small enough for one window and a broadcast.
    before = Window.orderBy("__id_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__id_part", (F.coalesce(F.sum("__n").over(before), F.lit(0))
                                       - F.col("__first") + start).alias("__id_shift"))
    return (ordered.join(F.broadcast(offsets), "__id_part")
            .withColumn(id_col, (F.col("__id_pos") + F.col("__id_shift")).cast("bigint"))
            .drop("__id_part", "__id_pos", "__id_shift"))


def next_id(df: DataFrame, id_col: str) -> int:
    """Stored maximum plus one (1 for an empty table): where new ids start."""
    top = df.agg(F.max(id_col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, for every key value, the row with the lowest ``order_col``.

    A grouped minimum (partially aggregated before the shuffle) finds the
    winning order value; a semi join keeps that row.  Unlike
    ``dropDuplicates`` the survivor is determined, and unlike a window it
    never holds a whole key group in one task.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("__first"))
    firsts = firsts.select(*[F.col(k).alias(f"__f_{k}") for k in keys], "__first")
    cond = [F.col(k).eqNullSafe(F.col(f"__f_{k}")) for k in keys]
    cond.append(F.col(order_col) == F.col("__first"))
    return df.join(firsts, cond, "left_semi")


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialize to the shared checkpoint folder and cut the lineage."""
    return df.checkpoint(eager=True)


def stored_hits(stored: DataFrame, probe: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct key values of ``stored`` that also occur in ``probe``.

    The stored table is scanned and probed against the (usually small)
    distinct keys of the incoming rows, which the planner can broadcast, so
    a large stored table is never shuffled just to find a few collisions.
    A key with a null part never matches.
    """
    notnull = F.expr(" and ".join(f"`{c}` is not null" for c in cols))
    keys = probe.select(*cols).where(notnull).distinct()
    return stored.select(*cols).where(notnull).join(keys, list(cols), "left_semi").distinct()


def drop_taken(candidates: DataFrame, keys: Mapping[str, Sequence[str]],
               taken: Mapping[str, DataFrame]) -> DataFrame:
    """Remove candidates whose key equals one already stored.

    ``taken[name]`` holds the stored key values under the same column names
    as ``keys[name]``.  A key with a null part never collides.
    """
    out = candidates
    for name, cols in keys.items():
        if name not in taken:
            continue
        out = out.join(stored_hits(taken[name], candidates, cols), list(cols), "left_anti")
    return out


def first_wins(candidates: DataFrame, order_col: str,
               keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Requests a sequential loader accepts when each may collide on several keys.

    The sequential rule: take requests by ascending ``order_col`` and accept
    one unless it shares a value of any key with an earlier *accepted*
    request; a skipped request blocks nothing.  Deduplicating one key after
    another gets this wrong, so instead each round

    1. finds, per key, the lowest pending ``order_col`` of each key value;
    2. accepts the pending rows that are lowest in every one of their keys
       (everything earlier that touched them has already been decided, and
       was skipped);
    3. skips the pending rows that share a key with a row just accepted
       (those are later, so they lose).

    The lowest pending request is always accepted, so every round makes
    progress and the result is exact.  The number of rounds is the length of
    the longest chain of requests that wait on each other.  When arrival order
    is unrelated to the key values, such chains are short: this is the greedy
    maximal matching/independent set whose dependence length is polylogarithmic
    for random orders (Blelloch, Fineman and Shun, SPAA 2012); a batch of
    two million sign-ups took two rounds.  An adversarial order still terminates,
    with more rounds.  Each round's pending set is checkpointed, so the plan
    stays small.  A key with a null part never collides.  Returns the
    accepted rows of ``candidates``.
    """
    pending = candidates
    rounds: list[DataFrame] = []
    while True:
        flagged = pending
        win = F.lit(True)
        for i, (name, cols) in enumerate(keys.items()):
            notnull = F.expr(" and ".join(f"`{c}` is not null" for c in cols))
            # Joined on the order column, which no two rows share: a key value that
            # very many requests want then never meets in one task.
            mins = (pending.where(notnull).groupBy(*cols).agg(F.min(order_col).alias(order_col))
                    .select(order_col, F.lit(True).alias(f"__first{i}")))
            flagged = flagged.join(mins, order_col, "left")
            win = win & (F.col(f"__first{i}").isNotNull() | ~notnull)
        flagged = _checkpoint(flagged.withColumn("__win", win))
        # One pass counts both sides: no winners means nothing is pending.
        wins, total = flagged.agg(F.count_if("__win"), F.count(F.lit(1))).first()
        if not wins:
            break
        winners = flagged.where("__win").select(*candidates.columns)
        rounds.append(winners)
        if wins == total:
            break
        rest = flagged.where(~F.col("__win")).select(*candidates.columns)
        for cols in keys.values():
            rest = rest.join(winners.select(*cols), list(cols), "left_anti")
        pending = _checkpoint(rest)
    if not rounds:
        return candidates.limit(0)
    accepted = rounds[0]
    for more in rounds[1:]:
        accepted = accepted.unionByName(more)
    return accepted


def taken_reason(rejected: DataFrame, order_col: str, keys: Mapping[str, Sequence[str]],
                 taken: Mapping[str, DataFrame], accepted: DataFrame,
                 reasons: Mapping[str, str]) -> DataFrame:
    """Name the first key (in ``keys`` order) that makes each rejected request lose.

    A key is taken when a stored row holds it or an accepted request with a
    lower ``order_col`` does.  Adds column ``reason``.
    """
    out = rejected
    flags = []
    for i, (name, cols) in enumerate(keys.items()):
        flag = f"__t{i}"
        acc = accepted.select(*[F.col(c) for c in cols], F.col(order_col).alias("__acc_seq"))
        hit = (out.join(acc, list(cols), "inner")
               .where(F.col("__acc_seq") < F.col(order_col))
               .select(order_col).distinct())
        if name in taken:
            stored = stored_hits(taken[name], out, cols)
            hit = hit.unionByName(out.join(stored, list(cols), "left_semi").select(order_col))
        hit = hit.distinct().withColumn(flag, F.lit(True))
        out = out.join(hit, order_col, "left")
        flags.append((flag, reasons[name]))
    reason: Column = F.lit(None).cast("string")
    for flag, label in reversed(flags):
        reason = F.when(F.col(flag).isNotNull(), F.lit(label)).otherwise(reason)
    return out.withColumn("reason", reason).drop(*[f for f, _ in flags])
