"""Rule-based cleaning that judges lines first and documents second.

Every line with a word is checked for decoration instead of punctuation, for
navigation and for boilerplate.  Failing lines are removed.  A document is then
rejected when it was too short or too repetitive to begin with, or when the
removed lines held too large a part of its words.

Defined results: a null or empty text has zero counts and is rejected as too
short.  Equal texts get equal results; texts are always judged whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases that mark a line as boilerplate, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy",
    "accept cookies", "uses cookies", "enable javascript", "sign up for our newsletter",
    "subscribe to our", "click here", "skip to content",
)
SEPARATORS = ("|", "»", "›", "•")
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_removed_lines long, clean_text string")


@dataclass(frozen=True)
class Rules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost: float = 0.5          # share of the words that removed lines may hold
    max_decorated: float = 0.3     # share of a line's words that end in symbols or doubled marks
    min_separators: int = 3        # separators that make a line navigation


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def line_fails(line: str, words: list[bytes], rules: Rules) -> bool:
    """Whether a line is decoration, navigation or boilerplate."""
    if any(c in line for c in SYMBOLS) or "!!" in line:
        decorated = sum(w[-1] in SYMBOLS.encode() or w.endswith(b"!!") for w in words)
        if decorated > rules.max_decorated * len(words):
            return True
    if sum(map(line.count, SEPARATORS)) >= rules.min_separators:
        return True
    low = line.lower()
    return any(phrase in low for phrase in BOILERPLATE)


def judge(text: str | None, rules: Rules = Rules(), with_text: bool = True) -> tuple:
    """The counts and verdicts of one text, in the order of ``RESULT``."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()  # on bytes: exactly the six ASCII spaces
    repeats = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    seen: set[str] = set()
    good, duplicates, removed, lost = [], 0, 0, 0
    for line in text.split("\n"):
        parts = line.encode("utf-8", "replace").split()
        if parts:
            again = line in seen
            duplicates += again
            seen.add(line)
            if again or line_fails(line, parts, rules):
                removed, lost = removed + 1, lost + len(parts)
                continue
        good.append(line)
    kept = not failed and lost <= rules.max_lost * len(words)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            duplicates, repeats, failed, kept, removed, "\n".join(good) if with_text else None)


def clean(text: Column | str, rules: Rules = Rules(), with_text: bool = True) -> Column:
    """Struct of counts, verdicts and, unless ``with_text`` is off, the text of the lines that stay."""
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t, rules, with_text) for t in texts], columns=names)

    return apply(text)
