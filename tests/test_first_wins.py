"""first_wins against a sequential loop on collision-heavy random requests."""

import random

import pytest

from kinnis.operators.keys import assign_ids, first_wins


def sequential(rows):
    taken_a, taken_b, out = set(), set(), []
    for seq, a, b in sorted(rows):
        if (a is not None and a in taken_a) or (b is not None and b in taken_b):
            continue
        out.append(seq)
        if a is not None:
            taken_a.add(a)
        if b is not None:
            taken_b.add(b)
    return out


@pytest.mark.parametrize("trial", range(4))
def test_matches_sequential_loop(spark, trial):
    rng = random.Random(trial)
    n = 400
    # A third of the requests share one hot value on the first key.
    rows = [(s, "hot" if rng.random() < 0.33 else f"a{rng.randrange(60)}",
             None if rng.random() < 0.05 else f"b{rng.randrange(80)}")
            for s in rng.sample(range(1, 10_000), n)]
    df = spark.createDataFrame(rows, "seq bigint, a string, b string")
    got = sorted(r.seq for r in first_wins(df, "seq", {"a": ["a"], "b": ["b"]}).collect())
    assert got == sequential(rows)


def test_assign_ids_is_a_dense_global_rank(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(0, 5_000_000), 3000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.id for r in assign_ids(df, "seq", "id", start=41).collect()}
    assert got == {s: 41 + i for i, s in enumerate(sorted(seqs))}
