"""Byte-level byte-pair encoding by rank, with a segment tree over byte positions, and decoding.

A text is split by a pattern and every match is encoded on its own: its bytes
are tokens at first, and the adjacent pair whose joined bytes have the lowest
rank is merged, the leftmost one on a tie, until no pair has a rank.  A match
that has a rank as a whole is that token.

The leaves of the segment tree are the byte positions where tokens start.  Each
holds the rank of the pair that starts there, and the root shows the leftmost
lowest one.  A merge changes the leaves of three neighbours and the nodes above
them, so a match of n bytes takes n log n steps, however long it is.  Many short
matches are merged side by side, each in its own row of arrays.

Defined results: a null text is encoded as an empty one, and null ids are
decoded to no bytes.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the rank files' vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts handled together hold about this many characters.
GROUP_CHARS = 1 << 23
# Stand for the start of a text, and for a space that follows white space.
HEAD, INNER = "\1", "\0"
# Parts that surely hold nothing but letters, whatever the version of Unicode.
LETTERS = "^[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+$"
SPACE_AFTER_SPACE = re.compile(r"(?<=\s) ")
# Matches of more bytes get a tree of their own.
LONGEST_ROW = 64
# Leaves of all trees that are merged side by side.
LEAVES = 1 << 18
NONE = 1 << 40
# About how much a worker returns at a time.
PIECE_BYTES = 1 << 22


def rank_path(name: str, folder: str | None = None) -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids by the ranks of a file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.split = regex.compile(PATTERN).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to join two tokens to a third, sorted by the two.
        joins = sorted((self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
                       for token, rank in self.ranks.items() for i in range(1, len(token))
                       if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pairs, self.joined = (np.array(column, np.int64) for column in zip(*joins, (1 << 62, NONE)))
        self.join_of = dict(joins)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens joined, or NONE."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.joined[at], NONE)

    def merge_rows(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> list[bytes]:
        """Ids of the matches at ``start`` in ``data``, each of at most ``width`` (a power of two) bytes.

        Every match has a row of ``width`` places and a tree of twice as many
        nodes: node 1 is the root, and node ``width + i`` the leaf of byte i.  A
        node holds the rank times ``width`` plus the position.
        """
        place, count = np.arange(width), len(start)
        alive = place < size[:, None]
        token = np.where(alive, self.byte_ids[data[np.where(alive, start[:, None] + place, 0)]], 0)
        ranks = np.where(alive[:, 1:], self.pair_ranks(token[:, :-1], token[:, 1:]), NONE)
        tree = np.full((count, 2 * width), NONE)
        tree[:, width:-1] = np.where(ranks < NONE, ranks * width + place[:-1], NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        # From here on, places and nodes of all rows are numbered through.
        after, before = np.arange(count * width) + 1, np.arange(count * width) - 1
        token, tree, live = token.ravel(), tree.ravel(), alive.ravel()
        first = np.arange(count) * width
        end = first + size
        row = np.flatnonzero(tree[first * 2 + 1] < NONE)
        while len(row):
            root, first_, end_ = first[row] * 2, first[row], end[row]
            merged, here = np.divmod(tree[root + 1], width)
            here += first_
            gone = after[here]
            behind, ahead = before[here], after[gone]
            token[here], live[gone], after[here] = merged, False, ahead
            follows, inner = np.full(len(row), NONE), np.flatnonzero(ahead < end_)
            before[ahead[inner]] = here[inner]
            follows[inner] = self.pair_ranks(merged[inner], token[ahead[inner]])
            leads, inner = np.full(len(row), NONE), np.flatnonzero(behind >= first_)
            leads[inner] = self.pair_ranks(token[behind[inner]], merged[inner])
            for at, some, rank in ((gone, slice(None), None), (here, slice(None), follows), (behind, inner, leads)):
                at, top = at[some] - first_[some], root[some]
                node = at + width
                tree[top + node] = NONE if rank is None else np.where(
                    rank[some] < NONE, rank[some] * width + at, NONE)
                for _ in range(width.bit_length() - 1):
                    node >>= 1
                    pair = top + 2 * node
                    tree[top + node] = np.minimum(tree[pair], tree[pair + 1])
            row = row[tree[root + 1] < NONE]
        ids, ends = token[live].astype("<u4").tobytes(), np.cumsum(live.reshape(count, width).sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, match: bytes) -> bytes:
        """Ids of one match of any length, by a tree of its own."""
        width = 1 << (len(match) - 1).bit_length()
        token: list = self.byte_ids[np.frombuffer(match, np.uint8)].tolist()
        after, before = list(range(1, len(match) + 1)), list(range(-1, len(match) - 1))
        join, none = self.join_of.get, NONE << 20
        leaf = lambda i, j: r * width + i if (r := join(token[i] << 32 | token[j])) is not None else none
        tree = [none] * width + [leaf(i, i + 1) for i in range(len(match) - 1)] + [none] * (width - len(match) + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            merged, here = divmod(tree[1], width)
            gone, behind = after[here], before[here]
            ahead = after[here] = after[gone]
            token[here], token[gone] = merged, None
            changed = [(gone, none), (here, none)]
            if ahead < len(match):
                before[ahead] = here
                changed[1] = here, leaf(here, ahead)
            if behind >= 0:
                changed.append((behind, leaf(behind, here)))
            for i, value in changed:
                node = width + i
                tree[node] = value
                while node > 1:
                    node >>= 1
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if low == tree[node]:
                        break
                    tree[node] = low
        return np.array([t for t in token if t is not None], "<u4").tobytes()

    def encode_matches(self, matches: pa.Array) -> list[bytes]:
        """Ids of each of the given distinct matches."""
        found = [np.uint32(r).tobytes() if (r := self.ranks.get(m)) is not None else None
                 for m in matches.cast(pa.large_binary()).to_pylist()]
        _, offsets, values = matches.buffers()
        offsets = np.frombuffer(offsets, np.int64)[matches.offset:matches.offset + len(matches) + 1]
        data, size = np.frombuffer(values or b"\0", np.uint8), np.diff(offsets)
        open_ = np.flatnonzero([f is None for f in found])
        width = 2
        while width <= LONGEST_ROW:
            rows = open_[(size[open_] <= width) & (size[open_] > width // 2)]
            for i in range(0, len(rows), LEAVES // width):
                part = rows[i:i + LEAVES // width]
                for at, ids in zip(part.tolist(), self.merge_rows(data, offsets[part], size[part], width)):
                    found[at] = ids
            width *= 2
        for at in open_[size[open_] > LONGEST_ROW].tolist():
            found[at] = self.merge_long(data[offsets[at]:offsets[at + 1]].tobytes())
        return found

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text.  Texts are handled in groups, and the distinct parts of a group once."""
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
        """No match reaches across the start of a space behind other text, so texts are cut there."""
        whole = [i for i, text in enumerate(group) if HEAD in text or INNER in text]
        marked = [HEAD + SPACE_AFTER_SPACE.sub(INNER, text) for text in group]
        for i in whole:
            marked[i] = ""
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), " ")
        coded = cut.flatten().dictionary_encode()
        # A part of letters only is one match.  The others are split by the pattern.
        parts, text = coded.dictionary, lambda value: pa.scalar(value, pa.large_string())
        word = pc.match_substring_regex(parts, LETTERS)
        words = pc.binary_join_element_wise(text(""), parts.filter(word), text(" "))
        others = [(part[1:] if part[:1] == HEAD else " " + part).replace(INNER, " ")
                  for part in parts.filter(pc.invert(word)).to_pylist()] + [group[i] for i in whole]
        matches, sizes = [], []
        for part in others:
            found = self.split(part)
            matches += found
            sizes.append(len(found))
        distinct = pa.concat_arrays([words, pa.array(matches, pa.large_string())]).dictionary_encode()
        known = self.encode_matches(distinct.dictionary)
        ids = list(map(known.__getitem__, distinct.indices.to_pylist()))
        # Ids of each distinct part, then of the texts that were not cut.
        at, joined, is_word = len(words), [], iter(ids)
        for size in sizes:
            joined.append(b"".join(ids[at:at + size]))
            at += size
        rest = iter(joined)
        of_part = [next(is_word) if w else next(rest) for w in word.to_pylist()]
        used, edges, whole = coded.indices.to_numpy(), cut.offsets.to_pylist(), set(whole)
        for i in range(len(group)):
            yield next(rest) if i in whole else b"".join(
                map(of_part.__getitem__, used[edges[i]:edges[i + 1]].tolist()))


@cache
def rank_encoder(path: str) -> RankEncoder:
    """One encoder per worker process and rank file, kept between tasks."""
    return RankEncoder(path)


@cache
def tokens_by_id(path: str) -> list[bytes]:
    """The bytes of every id of a rank file, one list per worker process."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def in_pieces(results: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Results of many rows as frames of a few megabytes each."""
    held, size = [], 0
    for row in results:
        held.append(row)
        size += sum(map(len, row))
        if size >= PIECE_BYTES:
            yield pd.DataFrame(held, columns=["ids", "decoded"])
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=["ids", "decoded"])


def decode(ids: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(text: Column | str, path: str) -> Column:
    """The ``ids`` of each text as little-endian unsigned 32-bit integers, and the bytes they are ``decoded`` to.

    Both come from one pass through the Python workers.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tokens = tokens_by_id(path)
            yield from in_pieces((ids, decode(ids, tokens)) for ids in rank_encoder(path).encode_all(texts))

    return encoded(text)


def decode_ids(ids: Column | str, path: str) -> Column:
    """The bytes that the ids of each row stand for."""
    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        tokens = tokens_by_id(path)
        return pd.Series([decode(row, tokens) for row in rows], dtype=object)

    return decoded(ids)
