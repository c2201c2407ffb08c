"""Language identification with one character model per language.

The models are interpolated Kneser-Ney models of order four, counted over every
text whose language is known.  A text gets the language with the lowest
cross-entropy per symbol.  Its score is the probability of that language among
the learned ones, on a scale fitted to known texts.  A text that even its best
model explains far worse than is usual for known texts is marked ``rejected``.

Defined results: a null text or one without a letter gets ``und``, a score of 0
and is not rejected; so does every text when no language is known.  Of equally
good languages the first in code-point order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnis.llm import char_model
from kinnis.llm.char_model import CharModels
from kinnis.llm.common import in_sample

UNKNOWN = "und"
# With fewer long texts than this, a language is judged by the figures of all.
FEWEST = 20
RESULT = "lang_pred string, score double, entropy double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    models: CharModels | None
    scale: float = 1.0
    usual: np.ndarray | None = None   # per language: median cross-entropy of its known texts
    spread: np.ndarray | None = None  # and its deviation between long texts
    noise: float = 2.0                # deviation of one symbol, which short texts average less
    limit: float = np.inf

    def strangeness(self, entropy: np.ndarray, size: np.ndarray, lang: np.ndarray) -> np.ndarray:
        """Deviations by which texts lie above what is usual in the language with index ``lang``."""
        if self.usual is None:
            return np.zeros(len(entropy))
        return (entropy - self.usual[lang]) / np.sqrt(self.spread[lang] ** 2 + self.noise ** 2 / np.maximum(size, 1))


def _middle(values: np.ndarray) -> tuple[float, float]:
    """Median and deviation, the latter from the median distance, so that few odd values do not count."""
    middle = float(np.median(values))
    return middle, max(1.4826 * float(np.median(np.abs(values - middle))), 1e-3)


def _probabilities(sums: np.ndarray, sizes: np.ndarray, scale: float) -> np.ndarray:
    """Of each language; the evidence of neighbouring symbols overlaps, so it grows with the root."""
    z = scale * sums / np.sqrt(np.maximum(sizes, 1))[:, None]
    p = np.exp(z - z.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit(known: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4000,
        max_chars: int = 50_000, tolerance: float = 8.0) -> LanguageModel:
    """Count all rows with a text and a language, then calibrate on a bounded sample.

    The sample holds about ``sample`` known texts, picked by their hash among
    those of at most ``max_chars`` characters.  The rejection limit lies ``tolerance``
    deviations above the median.  Medians hold it in place when some of the known
    texts are themselves gibberish or in an unlearned language.
    """
    models = char_model.fit(known, text, lang)
    if models is None:
        return LanguageModel(None)
    labelled = known.where(F.col(lang).isNotNull()).select(F.col(text).alias("t"), F.col(lang).cast("string").alias("l"))
    rows = (labelled.where(in_sample("t", sample, labelled.count()) & F.length("t").between(1, max_chars))
            .distinct().collect())
    rows.sort()
    if not rows:
        return LanguageModel(models)
    sums, sizes = models.text_scores([r["t"] for r in rows])
    truth = np.searchsorted(np.array(models.names), [r["l"] for r in rows])
    scales = 2.0 ** np.arange(-6, 4)
    loss = [-np.log(np.maximum(_probabilities(sums, sizes, s)[np.arange(len(truth)), truth], 1e-9)).mean()
            for s in scales]
    entropy, best = -sums.max(axis=1) / sizes, sums.argmax(axis=1)
    long = sizes >= np.median(sizes)
    usual = [_middle(entropy[long])] * len(models.names)
    for k in range(len(usual)):
        own = entropy[long & (best == k)]
        if len(own) >= FEWEST:
            usual[k] = _middle(own)
    fitted = LanguageModel(models, float(scales[int(np.argmin(loss))]), *np.array(usual).T)
    middle, deviation = _middle(fitted.strangeness(entropy, sizes, best))
    return replace(fitted, limit=middle + tolerance * max(deviation, 1.0))


def identify(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    texts = [t or "" for t in texts]
    out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "entropy": 0.0, "rejected": False},
                       index=range(len(texts)))
    table = char_model.symbol_table()
    some = [i for i, t in enumerate(texts) if any(table[ord(c)] for c in t)]
    if model.models is None or not some:
        return out
    sums, sizes = model.models.text_scores([texts[i] for i in some])
    best = sums.argmax(axis=1)
    entropy = -sums.max(axis=1) / sizes
    out.loc[some, "lang_pred"] = np.array(model.models.names, object)[best]
    out.loc[some, "score"] = _probabilities(sums, sizes, model.scale).max(axis=1)
    out.loc[some, "entropy"] = entropy
    out.loc[some, "rejected"] = model.strangeness(entropy, sizes, best) > model.limit
    return out


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score``, ``entropy`` (nats per symbol) and ``rejected``."""

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield identify(list(texts), model)

    return predict(text)
