"""The collation key agrees with a plain Python model on random text."""

import random

from kinnis.functions.text import fold

from .models import fold as model_fold

ALPHABET = "abcxyzABCXYZ_ -0123äöõüšžÄÖÕÜŠŽ\t"


def test_fold_matches_model(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 9)))
             for _ in range(500)] + [None, "", "   ", " a", "a ", "Pärnu ", "PARNU"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.k for r in df.select(fold("w").alias("k")).collect()]
    assert got == [model_fold(w) for w in words]


def test_fold_orders_like_the_collation(spark):
    names = ["Ülle", "Bert", "a_z", "anna"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.n for r in df.orderBy(fold("n")).collect()] == ["anna", "a_z", "Bert", "Ülle"]
