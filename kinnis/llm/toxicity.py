"""Toxicity of texts, read through disguises.

Writers hide abuse by swapping letters for look-alikes, repeating them, or
spacing them out.  Each disguised word becomes a lattice of the letters it may
stand for, and a Viterbi search picks the reading that a character model of the
corpus and the costs of the disguises make likeliest.  White space is part of the
lattice: in a run of single letters, and wherever pieces side by side could spell the start of a
lexicon word, each gap is read as a word break or as nothing.  The restored words are
then scored against a lexicon learned from labelled texts.

Defined results: a null text, an empty one or one without any known toxic word
gets the score of texts without evidence.  When labels of either class are
missing, every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnis.llm import char_model
from kinnis.llm.char_model import CharModels
from kinnis.llm.common import class_weights, fit_logistic, labelled_sample, sigmoid

# Letters that a look-alike may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
SWAP_COST, DROP_COST, REPEAT_COST, JOIN_COST = 1.0, 1.5, 0.5, 1.0
# Leaving out a symbol that could be a letter costs this much more.
LOST_LETTER_COST = 3.0
EDGES = ".,;:?\"'()[]{}<>%&*#|~`=+-_/\\!"
# A symbol three or more times in a row is decoration.
DECORATION = re.compile(r"([^\w\s])\1\1+")
LONG_RUN = re.compile(r"(\w)\1\1")
RUN = re.compile(r"(.)\1+")
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
# What may stand between the letters of a word: white space and symbols that are no look-alikes.
GAP = "[^\\w" + re.escape("".join(c for c in LOOK_ALIKES if not c.isalnum())) + "]*+"
# Long gaps (blanks, dotted leaders) read like one blank, and a letter repeated more often like four.
LONG_GAP = re.compile(GAP.removesuffix("*+") + "{8,}+")
BLANK = re.compile(r"\s")
LONG_REPEAT = re.compile(r"(\w)\1{4,}+")
# A lexicon entry starts a word or is one; word starts of these lengths are tried.
STARTS = range(4, 9)
WORD_CACHE = 1_000_000


class Restorer:
    """Restores single words; keeps the model's answers for 4-grams it has met."""

    def __init__(self, model: CharModels | None):
        self.model, self.table, self.costs = model, char_model.symbol_table(), {}
        self.runs: dict[str, list[str]] = {}

    def _cost(self, context: int, letter: str) -> tuple[float, int]:
        code = (context << 6 | int(self.table[ord(letter)])) & 0xFFFFFF
        if code not in self.costs:
            self.costs[code] = (-float(self.model.log_probability(np.array([code], np.int32))[0, 0])
                                if self.model else 0.0)
        return self.costs[code], code & 0x3FFFF

    def decode(self, word: str, stretched: bool = True) -> str:
        """The cheapest reading of a word's lattice, or of several words' with the gaps between them.

        Only in a ``stretched`` word may a repeated letter be read as one.
        """
        paths = {(0, ""): (0.0, "")}  # (last three symbols, last letter) -> cost and reading
        for ch in word:
            best: dict[tuple[int, str], tuple[float, str]] = {}

            def offer(key, cost, read):
                if key not in best or (cost, read) < best[key]:
                    best[key] = cost, read

            for (context, last), (cost, read) in paths.items():
                if ch == " ":
                    offer((context, last), cost + JOIN_COST, read)
                    letters, paid = " ", 0.0
                elif ch.isalpha():
                    letters, paid = ch, 0.0
                    if ch == last and stretched:
                        offer((context, last), cost + REPEAT_COST, read)
                else:
                    letters, paid = LOOK_ALIKES.get(ch, ""), SWAP_COST
                    offer((context, last), cost + DROP_COST + (LOST_LETTER_COST if letters else 0), read)
                for letter in letters:
                    more, after = self._cost(context, letter)
                    offer((after, letter), cost + paid + more, read + letter)
            paths = best
        ends = ((cost + self._cost(context, " ")[0], read) for (context, _), (cost, read) in paths.items())
        return min(ends)[1]

    def restore(self, piece: str) -> str:
        """The plain word behind a lower-cased piece of text, or an empty string."""
        core = DECORATION.sub("", piece).strip(EDGES)
        if core.isalpha() and not LONG_RUN.search(core):
            return core
        return self.decode(core) if any(map(str.isalpha, core)) else ""


    def words(self, run: str) -> list[str]:
        """The plain words behind pieces of text side by side."""
        run = " ".join(DECORATION.sub("", p).strip(EDGES) or p for p in run.split())
        if not any(map(str.isalpha, run)):
            return []
        if run not in self.runs:
            if len(self.runs) >= WORD_CACHE:
                self.runs.clear()
            self.runs[run] = self.decode(run, bool(LONG_RUN.search(run.replace(" ", "")))).split()
        return self.runs[run]


def split_words(lexicon: dict[str, float]) -> re.Pattern | None:
    """Finds where a piece of text, maybe with those after it, spells the start of a lexicon word."""
    tree: dict = {}
    for entry in sorted({RUN.sub(r"\1", e.strip()) if len(RUN.sub(r"\1", e.strip())) > 2 else e.strip()
                         for e in lexicon}):
        node = tree
        for letter in entry:
            if None in node:  # a shorter entry covers this one
                break
            node = node.setdefault(letter, {})
        else:
            node[None] = {}

    def pattern(node: dict) -> str:
        if None in node:
            return ""
        ways = []
        for letter, after in node.items():
            signs = "[" + re.escape(letter + "".join(c for c, of in LOOK_ALIKES.items() if letter in of)) + "]"
            # Signs for i may stand for l too, so those are given back when needed; so are double letters.
            shared = letter in "il" or letter in after
            ways.append((f"(?:{signs}{GAP}){{1,4}}" if shared else f"(?:{signs}++{GAP}){{1,4}}+") + pattern(after))
        return "(?:" + "|".join(ways) + ")"

    return re.compile(rf"(?<!\S){GAP}{pattern(tree)}") if tree else None


def pieces(text: str, restorer: Restorer, split: re.Pattern | None = None) -> set[str]:
    """Distinct lower-cased pieces between white space, and the words restored from several of them."""
    text = LONG_GAP.sub(lambda gap: " " if BLANK.search(gap.group()) else gap.group(), text.lower())
    text = LONG_REPEAT.sub(r"\1\1\1\1", text)
    found = set(text.split())
    for run in SPACED.finditer(text):
        found.update(restorer.words(run.group()))
    for match in split.finditer(text) if split else ():
        if len(match.group().split()) > 1 or match.group()[-1].isspace():
            end = match.end()
            while end < len(text) and not text[end].isspace():
                end += 1
            found.update(restorer.words(text[match.start():end]))
    return found


def entries(word: str) -> list[str]:
    """What the lexicon may know a word by: its starts and itself, runs of a letter as one."""
    short = RUN.sub(r"\1", word)
    word = short if len(short) > 2 else word
    return [word[:n] for n in STARTS if n < len(word)] + [word + " "] if len(word) > 2 else []


@dataclass(frozen=True)
class ToxicityModel:
    letters: CharModels | None
    lexicon: dict[str, float]
    curve: tuple[float, ...]


class Scorer:
    def __init__(self, letters: CharModels | None, lexicon: dict[str, float]):
        self.restorer, self.lexicon, self.known = Restorer(letters), lexicon, {}
        self.split = split_words(lexicon)

    def weight(self, piece: str) -> float:
        """Weight of the strongest lexicon entry that the restored piece matches."""
        if piece not in self.known:
            if len(self.known) >= WORD_CACHE:
                self.known.clear()
            self.known[piece] = max((self.lexicon.get(e, 0.0) for e in entries(self.restorer.restore(piece))),
                                    default=0.0)
        return self.known[piece]

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        """Strongest and summed weight of a text's words, and the sum per root of its distinct words."""
        words = pieces(text or "", self.restorer, self.split)
        weights = [w for w in map(self.weight, words) if w]
        total = sum(sorted(weights))
        return max(weights, default=0.0), math.log1p(total), total / math.sqrt(len(words) + 10)


def learn_lexicon(sample: list[tuple[str, int]], restorer: Restorer, least: int = 4,
                  significance: float = 20.0) -> dict[str, float]:
    """Entries clearly more frequent in toxic texts, with their log odds.

    An entry needs ``least`` toxic texts and a log-likelihood ratio of at
    least ``significance``.
    """
    seen, size, words = (Counter(), Counter()), Counter(y for _, y in sample), {}
    for text, y in sample:
        found = set()
        for piece in pieces(text, restorer):
            if piece not in words:
                words[piece] = entries(restorer.restore(piece))
            found.update(words[piece])
        seen[y].update(found)
    out = {}
    for entry, a in seen[1].items():
        b = seen[0][entry]
        odds = math.log((a + 0.5) / (size[1] + 1)) - math.log((b + 0.5) / (size[0] + 1))
        if a < least or odds < 1.5:
            continue
        share = (a + b) / (size[0] + size[1])
        ratio = 2 * (a * math.log(a / (size[1] * share)) + (b * math.log(b / (size[0] * share)) if b else 0))
        if ratio >= significance:
            out[entry] = odds
    return out


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000,
        max_chars: int = 50_000) -> ToxicityModel:
    """Count the character model over all ``documents``; learn from a bounded labelled sample.

    At most ``per_class`` labelled texts per class, of at most ``max_chars``
    characters, are used: two thirds for the lexicon, the rest for the curve.
    """
    letters = char_model.fit(documents, "text", F.lit("all"))
    sample, sizes = labelled_sample(documents, labels, label, per_class, max_chars)
    return fit_sample(sample, sizes, letters)


def fit_sample(sample: list[tuple[str, int]], sizes: dict[int, int],
               letters: CharModels | None) -> ToxicityModel:
    build = [s for i, s in enumerate(sample) if i % 3]
    rest = [s for i, s in enumerate(sample) if i % 3 == 0]
    if len({y for _, y in build}) < 2 or len({y for _, y in rest}) < 2:
        share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(None, {}, (0.0, 0.0, 0.0, math.log(share / (1 - share))))
    lexicon = learn_lexicon(build, Restorer(letters))
    scorer = Scorer(letters, lexicon)
    x = np.array([scorer.evidence(t) for t, _ in rest])
    y = np.array([v for _, v in rest])
    curve = fit_logistic(x, y, class_weights(y, sizes), ridge=1e-4)
    return ToxicityModel(letters, lexicon, tuple(map(float, curve)))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, as a double from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, curve = Scorer(model.letters, model.lexicon), np.array(model.curve)
        for texts in batches:
            x = np.array([scorer.evidence(t) for t in texts]).reshape(-1, 3)
            yield pd.Series(sigmoid(x @ curve[:-1] + curve[-1]))

    return score(text)
