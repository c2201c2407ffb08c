"""Fast tokenization with the tokenizers library.

Its byte-pair vocabularies never join characters across a single space that
has a non-space on both sides.  Texts are therefore cut there, and of the texts
handled together each distinct piece is encoded once.  Every worker remembers a bounded
number of words that it has met, in arrays instead of single Python objects.

A vocabulary may compose characters, lower them and squeeze white space before
it looks for words, as the common ones do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# Texts handled together hold about this many characters.
GROUP_CHARS = 1 << 23
# Pieces that the library encodes in one call.
CALL_PIECES = 1 << 15
# Words that a worker remembers; when they are full, those of the last texts stay.
KNOWN_WORDS = 1 << 19
# A special token of the vocabularies, which keeps joined pieces apart.
BARRIER = "<|endoftext|>"
# Marks a piece that no space precedes.
HEAD = "\0"
# Latin letters that stay single letters when composed and lowered, and ASCII punctuation behind them.
# Both parts are encoded on their own.
WORD_AND_MARKS = (r"^(?P<word>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]+)"
                  r"(?P<marks>[!-/:-@\[-`{-~]*)$")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def lined_up(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the parts named by ``order``, end to end, and where each part ends there.

    ``ids`` holds the parts one after another, and ``sizes`` their lengths.
    """
    size = sizes[order]
    ends = np.cumsum(size)
    return ids[np.repeat(np.cumsum(sizes)[order] - ends, size) + np.arange(size.sum())], ends


class PieceEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.barrier = vocabulary[BARRIER]
        # A token shows either that a word starts (after a space) or that it ends.
        self.starts, self.ends = (np.zeros(max(vocabulary.values()) + 1, bool) for _ in range(2))
        for token, i in vocabulary.items():
            self.starts[i], self.ends[i] = token.startswith("Ġ"), token.endswith("</w>")
        # Plain words need no search for their borders, and only their case may change.
        spaces = "removed" if self.ends.any() else "merged_with_next"
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", spaces), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        if self.tokenizer.normalizer:
            lowers = self.tokenizer.normalizer.normalize_str("A") == "a"
            self.words.normalizer = normalizers.Lowercase() if lowers else normalizers.Sequence([])
        # Words, the ids of all of them end to end, and their numbers.
        self.known = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        found = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _learn_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain letters that follow a space, end to end, and their numbers."""
        ids = self._ids(" " + " ".join(words), self.words)
        cuts = (np.flatnonzero(self.ends[ids]) + 1 if self.ends.any()
                else np.append(np.flatnonzero(self.starts[ids])[1:], len(ids)))
        return ids, np.diff(cuts, prepend=0)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for distinct words, of which only those not yet known are encoded."""
        known, ids, sizes = self.known
        place = pc.index_in(words, value_set=known)
        new = words.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = np.arange(len(new)) + len(known)
        learned = [self._learn_words(new[i:i + CALL_PIECES].to_pylist()) for i in range(0, len(new), CALL_PIECES)]
        ids, sizes = (np.concatenate(p) for p in zip((ids, sizes), *learned))
        found, ends = lined_up(ids, sizes, place)
        counts = np.diff(ends, prepend=0)
        self.known = ((pa.concat_arrays([known, new]), ids, sizes) if len(sizes) <= KNOWN_WORDS
                      else (words, found, counts))
        return found, counts

    def _encode_others(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any pieces, end to end, and their numbers; a special token keeps them apart."""
        ids = self._ids(BARRIER.join(p[1:] if p[:1] == HEAD else " " + p for p in pieces))
        kept = ids != self.barrier
        return ids[kept], np.diff(np.flatnonzero(np.append(~kept, True)), prepend=-1) - 1

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces, end to end, their numbers, and the places of those that need their whole text."""
        found = pc.extract_regex(pieces, WORD_AND_MARKS)
        plain = found.is_valid()
        word, marks = (found.field(i).filter(plain).dictionary_encode() for i in range(2))
        others = pieces.filter(pc.invert(plain)).to_pylist()
        odd = np.zeros(len(others), bool)
        for i, piece in enumerate(others):
            text = piece.removeprefix(HEAD)
            if not text or text[0].isspace() or text[-1].isspace() or "<|" in text:
                odd[i], others[i] = piece != HEAD, HEAD
        rest = [HEAD + m for m in marks.dictionary.to_pylist()] + others
        parts = [self._encode_words(word.dictionary)]
        parts += [self._encode_others(rest[i:i + CALL_PIECES]) for i in range(0, len(rest), CALL_PIECES)]
        ids, sizes = (np.concatenate(p) for p in zip(*parts))
        # Every piece is a first part and, behind it, marks or an empty last part.
        is_plain = plain.to_numpy(zero_copy_only=False)
        order = np.full((len(pieces), 2), len(sizes))
        order[is_plain, 0] = word.indices.to_numpy()
        order[is_plain, 1] = marks.indices.to_numpy() + len(word.dictionary)
        order[~is_plain, 0] = np.arange(len(others)) + len(sizes) - len(others)
        ids, cuts = lined_up(ids, np.append(sizes, 0), order.ravel())
        return ids, np.diff(cuts[1::2], prepend=0), np.flatnonzero(~is_plain)[odd]

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text, exactly those that encoding it in one go gives; null counts as empty."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, group: list[str]) -> Iterator[bytes]:
        # A text that holds the mark itself is encoded in one go.
        marked = [HEAD + t if HEAD not in t else "" for t in group]
        parts = pc.split_pattern(pa.array(marked, pa.large_string()), " ")
        coded = parts.flatten().dictionary_encode()
        piece, cuts = coded.indices.to_numpy(), parts.offsets.to_numpy()
        ids, sizes, odd = self._encode_pieces(coded.dictionary)
        ids, ends = lined_up(ids, sizes, piece)
        data, edges = ids.tobytes(), np.concatenate([[0], ends])[cuts].tolist()
        direct = set((np.searchsorted(cuts, np.flatnonzero(np.isin(piece, odd)), "right") - 1).tolist()
                     if len(odd) else ())
        for i, text in enumerate(group):
            yield self._ids(text).tobytes() if i in direct else data[4 * edges[i]:4 * edges[i + 1]]


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)
