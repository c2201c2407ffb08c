"""Helpers shared by the text operators: folds, bounded labelled samples, logistic fits, scratch tables."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnis.session import checkpoint_root, scratch_dir


def fold_of(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(col.cast("string").cast("binary")) % folds


def materialize(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write rows to a new table in the shared scratch folder and read them back.

    This cuts the lineage: later steps survive the loss of any executor
    without computing the rows again.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ready(spark: SparkSession) -> None:
    """Make sure the shared checkpoint folder is known to the session."""
    checkpoint_root(spark)


def in_sample(key: Column | str, wanted: int, total: int) -> Column:
    """Whether a row's hash falls into the share ``wanted / total`` of all hashes.

    The same rows are picked on every run, without sorting or gathering keys.
    """
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < int((1 << 40) * min(1.0, wanted / max(total, 1)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """A bounded sample of labelled texts for fitting, and the labels' true class sizes.

    ``labels`` holds the rows that may be learned from: ``doc_id`` and the 0/1
    column ``label``; null labels are ignored.  Per class, about ``per_class``
    ids are picked by their hash, so the sample is the same on every run.
    Texts of more than ``max_chars`` characters are not used for fitting.  The
    driver thus receives about ``2 * per_class`` texts of at most ``max_chars``
    characters, whatever the size of the corpus.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    sizes = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    picked = F.lit(False)
    for y, n in sizes.items():
        picked |= (F.col("y") == y) & in_sample("doc_id", per_class, n)
    picks = known.where(picked).distinct()
    rows = (documents.select("doc_id", "text").where(F.length("text").between(1, max_chars))
            .join(F.broadcast(picks), "doc_id").select("doc_id", "text", "y").collect())
    rows.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"], r["text"], r["y"]))
    return [(r["text"], r["y"]) for r in rows], sizes


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3,
                 steps: int = 40) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by damped Newton steps."""
    a = np.column_stack([x, np.ones(len(y))]).astype(float)
    w = np.zeros(a.shape[1])
    penalty = np.full(a.shape[1], ridge * max(weight.sum(), 1.0))
    penalty[-1] = 1e-9
    for _ in range(steps):
        p = sigmoid(a @ w)
        gradient = a.T @ (weight * (p - y)) + penalty * w
        hessian = (a * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ a + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def class_weights(y: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
    """Weights that give a class-balanced sample the proportions of all labelled rows."""
    total = sum(sizes.values()) or 1
    share = {c: sizes.get(c, 0) / total for c in (0, 1)}
    return np.array([share[int(c)] * len(y) / max((y == c).sum(), 1) for c in y])
