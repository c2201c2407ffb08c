"""Text quality by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text that resembles good text compresses better with the
good dictionary.  The difference of the two compressed sizes, divided by the
text's size, becomes a probability through a logistic curve fitted on labelled
texts that no dictionary has seen.

Defined results: a null or empty text has a difference of zero, so its score is
the one the curve gives there.  When labels of either class are missing, every
score is the share of good labels (0.5 without any).  Equal texts get equal
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnis.llm.common import class_weights, fit_logistic, labelled_sample, sigmoid

# Texts are compressed in pieces of this many bytes, so that the dictionary
# matters throughout a long text and not only at its start.
PIECE = 4096
# Bytes at which a text's own evidence counts half.
DAMPING = 100.0


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    curve: tuple[float, ...]
    level: int

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.good, self.level), _compressor(self.bad, self.level)


def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _train(texts: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes from pieces of the texts."""
    pieces = [t[i:i + PIECE // 2] for t in texts for i in range(0, len(t), PIECE // 2)]
    total = sum(map(len, pieces))
    try:
        return zstandard.train_dictionary(min(size, max(total // 8, 256)), pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
        return b"\n".join(pieces)[-size:]


def size_difference(text: str | None, good: zstandard.ZstdCompressor,
                    bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Bad minus good compressed size per byte, and the weight of the text's size.

    Both are damped for short texts, which say little: their score tends to
    the share of good texts among the shortest ones.
    """
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0, 0.0
    gain = sum(len(bad.compress(data[i:i + PIECE])) - len(good.compress(data[i:i + PIECE]))
               for i in range(0, len(data), PIECE))
    return gain / (len(data) + DAMPING), len(data) / (len(data) + DAMPING)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000,
        max_chars: int = 50_000, dictionary_bytes: int = 400_000, level: int = 3) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts per class, of at most ``max_chars`` characters.

    Two thirds of the sample build the dictionaries, the rest fits the curve.
    """
    sample, sizes = labelled_sample(documents, labels, label, per_class, max_chars)
    build = {y: [t.encode("utf-8", "replace") for i, (t, v) in enumerate(sample) if v == y and i % 3]
             for y in (0, 1)}
    rest = [(t, v) for i, (t, v) in enumerate(sample) if i % 3 == 0]
    if not build[0] or not build[1] or len({v for _, v in rest}) < 2:
        share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))), level)
    good, bad = _train(build[1], dictionary_bytes), _train(build[0], dictionary_bytes)
    pair = _compressor(good, level), _compressor(bad, level)
    x = np.array([size_difference(t, *pair) for t, _ in rest])
    y = np.array([v for _, v in rest])
    curve = fit_logistic(x, y, class_weights(y, sizes), ridge=1e-6)
    return QualityModel(good, bad, tuple(map(float, curve)), level)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is good, as a double from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = model.compressors()
        curve = np.array(model.curve)
        for texts in batches:
            x = np.array([size_difference(t, good, bad) for t in texts]).reshape(-1, 2)
            yield pd.Series(sigmoid(x @ curve[:-1] + curve[-1]))

    return score(text)
