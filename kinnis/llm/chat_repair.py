"""Chat transcripts repaired at minimum cost and rendered for training.

A legal transcript starts with an optional system turn; then user and assistant
take turns, the user first.  Real ones break these rules.  Dynamic programming
over the automaton of legal turns finds the cheapest mix of three repairs:
merging a turn into the one before, giving it another role, and inserting an
empty turn.

All turns are numbered in order, and long conversations are cut into chunks of
consecutive numbers.  Each chunk is summed up by the cheapest
cost between any two states of the automaton, these sums are chained, and then
every chunk is repaired between its two known states.  No task holds more than
one chunk of turns.

Defined results: exact copies of a turn count once.  Turns are ordered by
number (null last), then role and text.  A null or unknown role can become any
role at a small cost.  A null text is rendered as an empty one.  All turns with
a null ``conv_id`` form one conversation, whose ``conv_id`` stays null.  Of equally
cheap repairs the one with the earlier role in ``ROLES`` wins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinnis.llm.common import materialize

ROLES = ("system", "user", "assistant")
START = len(ROLES)  # the state before the first turn
# Other names under which the roles occur.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
CHUNK_TURNS = 1024
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# From each state to the role of the next turn: cost, and the empty turns in between.
STEPS = {
    (START, 0): (0.0, ()), (START, 1): (0.0, ()), (START, 2): (INSERT, (1,)),
    (0, 0): (MERGE, ()), (0, 1): (0.0, ()), (0, 2): (INSERT, (1,)),
    (1, 1): (MERGE, ()), (1, 2): (0.0, ()),
    (2, 1): (0.0, ()), (2, 2): (MERGE, ()),
}
STATES = range(len(ROLES) + 1)


def role_costs(role: str | None) -> list[float]:
    """Cost of giving a turn each role."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    if name not in ROLES:
        return [NAME] * len(ROLES)
    return [0.0 if name == r else RELABEL for r in ROLES]


def paths(roles: list[str | None], enter: int) -> tuple[dict[int, float], list[dict[int, int]]]:
    """Cheapest cost of each final state from ``enter``, and each turn's best previous states."""
    cost, back = {enter: 0.0}, []
    for role in roles:
        price, best = role_costs(role), {}
        for (state, new), (step, _) in STEPS.items():
            if state in cost:
                total = cost[state] + step + price[new]
                if new not in best or (total, state) < best[new]:
                    best[new] = total, state
        cost = {new: total for new, (total, _) in best.items()}
        back.append({new: state for new, (_, state) in best.items()})
    return cost, back


def trace(back: list[dict[int, int]], last: int) -> list[int]:
    """The states after each turn on the best path that ends in ``last``."""
    states = []
    for step in reversed(back):
        states.append(last)
        last = step[last]
    return states[::-1]


def chunk_costs(roles: list[str | None]) -> list[float]:
    """Cheapest cost from every state to every state, row by row."""
    out = []
    for enter in STATES:
        cost, _ = paths(roles, enter)
        out += [cost.get(leave, float("inf")) for leave in STATES]
    return out


def chain(chunks: list[list[float]]) -> list[int]:
    """The state in which each chunk of a conversation ends on the cheapest way through all."""
    cost, back, size = {START: 0.0}, [], len(STATES)
    for matrix in chunks:
        best = {new: min((c + matrix[size * s + new], s) for s, c in cost.items()) for new in STATES}
        best = {new: found for new, found in best.items() if found[0] < float("inf")}
        cost = {new: total for new, (total, _) in best.items()}
        back.append({new: s for new, (_, s) in best.items()})
    return trace(back, min(cost, key=lambda s: (cost[s], s)))


def repair_turns(roles: list[str | None], enter: int, leave: int) -> list[tuple[str, str, str]]:
    """Role, repair and markup before the text of each turn."""
    out, state = [], enter
    for role, new in zip(roles, trace(paths(roles, enter)[1], leave)):
        empty = STEPS[state, new][1]
        merged = state == new
        done = ["merge"] * merged + ["insert"] * bool(empty) + ["relabel"] * (role_costs(role)[new] > 0)
        close = CLOSE if state != START else ""
        head = "\n\n" if merged else (close + "".join(f"{OPEN}{ROLES[r]}\n{CLOSE}" for r in empty)
                                      + f"{OPEN}{ROLES[new]}\n")
        out.append((ROLES[new], "+".join(done) or "keep", head))
        state = new
    return out


def numbered(turns: DataFrame) -> DataFrame:
    """The distinct turns with ``at``, their place in the order of conversations and turns.

    The rows are dealt out by ranges of that order, so the turns of one
    conversation may spread over many tasks.
    """
    turns = materialize(turns.select("conv_id", "turn", "role", "text").distinct(), "distinct-turns")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    placed = materialize(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("row", F.monotonically_increasing_id()), "placed-turns")
    # The upper bits of the row number name the partition, the lower 33 count its rows.
    part = F.shiftright("row", 33)
    before, starts = 0, {}
    for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect():
        starts[r["part"]], before = before, before + r["n"]
    start = F.get(F.lit([starts.get(p, 0) for p in range(max(starts, default=0) + 1)]), part.cast("int"))
    return placed.withColumn("at", start.cast("long") + F.col("row").bitwiseAND((1 << 33) - 1)).drop("row")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _chunk_costs(roles: pd.Series) -> pd.Series:
    return roles.map(lambda r: chunk_costs(list(r)))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _chain(matrices: pd.Series) -> pd.Series:
    return matrices.map(lambda m: chain([list(x) for x in m]))


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("role", "repair", "head")])))
def _repair(roles: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("role", "repair", "head"), turn)) for turn in repair_turns(list(r), e, x)]
                      for r, e, x in zip(roles, enter, leave)], dtype=object)


def repair_chats(conversations: DataFrame) -> DataFrame:
    """Per turn of ``conv_id``, ``turn``, ``role`` and ``text``: its repair and rendered text.

    Returns conv_id, position (order within the conversation), turn, role,
    repair (``keep`` or the repairs made) and rendered.  The rendered texts of
    a conversation, joined by position, are its training text.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    chunk = F.floor(F.col("at") / CHUNK_TURNS)
    chunks = materialize(numbered(conversations).groupBy("conv_id", chunk.alias("chunk"))
                         .agg(F.array_sort(F.collect_list(turn)).alias("turns")), "chat-chunks")
    # One small row per chunk: its size and its costs between states.
    links = (chunks.select("conv_id", F.struct("chunk", F.size("turns").alias("size"),
                                               _chunk_costs("turns.role").alias("costs")).alias("link"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("link")).alias("links"))
             .withColumn("leaves", _chain("links.costs")))
    placed = links.select("conv_id", F.size("links").alias("chunks"), F.posexplode("links").alias("at", "link"),
                          "leaves", "links").select(
        F.col("conv_id").alias("of_conv"), F.col("link.chunk").alias("of_chunk"), (F.col("at") + 1 == F.col("chunks")).alias("last"),
        F.when(F.col("at") == 0, F.lit(START)).otherwise(F.get("leaves", F.col("at") - 1)).alias("enter"),
        F.get("leaves", F.col("at")).alias("leave"),
        F.aggregate(F.slice("links.size", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda s, n: s + n)
        .alias("before"))
    safe = F.regexp_replace(F.coalesce("turn.text", F.lit("")), r"<\|", "< |")
    return (chunks.join(placed, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("chunk") == F.col("of_chunk")))
            .withColumn("repairs", _repair("turns.role", "enter", "leave"))
            .select("conv_id", "before", "last", F.size("turns").alias("size"),
                    F.posexplode(F.arrays_zip("turns", "repairs")).alias("at", "both"))
            .select("conv_id", "before", "last", "size", "at", F.col("both.turns").alias("turn"),
                    F.col("both.repairs").alias("fix"))
            .select("conv_id", (F.col("before") + F.col("at")).alias("position"), "turn.turn", "fix.role", "fix.repair",
                    F.concat("fix.head", safe, F.when(F.col("last") & (F.col("at") + 1 == F.col("size")), F.lit(CLOSE))
                             .otherwise(F.lit(""))).alias("rendered")))
