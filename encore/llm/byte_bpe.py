"""Byte-level BPE: texts to token ids and back.

A text is cut by a split pattern; each piece is encoded on its own. The piece
starts as single bytes, and the pair of neighbours with the lowest rank is
merged until no pair has a rank; of equal ranks, the leftmost goes first. A
segment tree over the byte positions keeps each pair's rank at the position
where the pair starts, so the next pair is at the root and a merge updates only
the paths of the merged token and its left neighbour. Words new to a process are
merged side by side, one tree per row of a matrix; a frequent word is merged once.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import column_function

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Results of short pieces are kept, so a frequent piece is worked out once.
MEMO_PIECES = 200_000
MEMO_CHARS = 40
LONGEST = 64  # bytes of a piece that is merged side by side with others
BLOCK = 4096  # pieces merged side by side
SLICE_CHARS = 1_000_000  # texts encoded together, so their new pieces are merged together


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    leaves, none = n - 1, len(ranks) * n  # one leaf per pair; none is above every key

    def key(start: int, end: int) -> int:
        """Orders pairs by rank, then by where they start."""
        rank = ranks.get(piece[start:end])
        return none if rank is None else rank * n + start

    tree = [none] * leaves + [key(i, i + 2) for i in range(leaves)]
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    end, before = list(range(1, n + 2)), list(range(-1, n))
    while (least := tree[1]) < none:
        start = least % n
        gone = end[start]
        end[start] = stop = end[gone]
        before[stop] = start
        updates = [(start, key(start, end[stop]) if stop < n else none)]
        if gone < leaves:
            updates.append((gone, none))
        if start:
            updates.append((before[start], key(before[start], stop)))
        for leaf, least in updates:
            node = leaf + leaves
            tree[node] = least
            while node > 1:
                other = tree[node ^ 1]
                if other < least:
                    least = other
                node >>= 1
                if tree[node] == least:
                    break
                tree[node] = least
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return tuple(ids)


def basic_plane(pattern: str) -> re.Pattern:
    """The split pattern for texts whose characters are all below U+10000.

    The standard library's matcher is twice as fast but has no Unicode
    properties, so they are written out as ranges of characters.
    """
    characters = "".join(map(chr, range(0x10000)))

    def ranges(found: re.Match) -> str:
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{found[0]}+", characters))

    parts = re.split(r"(\[[^]]*\])", pattern)  # every other part is a set
    for i, part in enumerate(parts):
        parts[i] = re.sub(r"\\p\{\w+\}|\\[sS]", ranges if i % 2 else lambda found: f"[{ranges(found)}]", part)
    return re.compile("".join(parts))


class PieceMerger:
    """Merges many short pieces at once, each as ``merge`` does."""

    def __init__(self, ranks: dict[bytes, int]):
        self.gap = max(ranks.values(), default=0) + 1  # stands where no token starts
        self.bytes = np.array([ranks.get(bytes([b]), self.gap) for b in range(256)])
        pairs, merged = array("q", [np.iinfo(np.int64).max]), array("i", [0])
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left * (self.gap + 1) + right)
                    merged.append(rank)
        order = np.argsort(pairs)
        self.pairs, self.merged = np.array(pairs)[order], np.array(merged)[order]

    def keys(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        """Orders pairs by rank, then by where they start; pairs without a rank come last."""
        pair = left * (self.gap + 1) + right
        slot = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[slot] == pair, self.merged[slot], self.gap) * width + start

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of each piece, as 32-bit integers; ``width`` is a power of two no piece exceeds."""
        letters = np.array(pieces, f"S{width}").view(np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        places, none = np.arange(width + 1), self.gap * width
        # One column more than bytes: the neighbour of the first and of the last token.
        tokens = np.full((len(pieces), width + 1), self.gap)
        tokens[:, :width] = np.where(places[:width] < lengths[:, None], self.bytes[letters], self.gap)
        after, before = np.tile(places + 1, (len(pieces), 1)), np.tile(places - 1, (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), none)
        tree[:, width:] = self.keys(tokens[:, :-1], tokens[:, 1:], places[:width], width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        # Flat views: ``row`` is where a piece's row begins, ``root`` where its tree does.
        flat, following, previous, trees = tokens.ravel(), after.ravel(), before.ravel(), tree.ravel()
        every = np.arange(len(pieces))
        while len(every := every[trees[every * 2 * width + 1] < none]):
            row, root = every * (width + 1), every * 2 * width
            token, start = np.divmod(trees[root + 1], width)
            gone = following[row + start]
            stop, left = following[row + gone], previous[row + start] % (width + 1)
            flat[row + start], flat[row + gone] = token, self.gap
            following[row + start], previous[row + stop] = stop, start
            # Before the first token, the update goes to the last leaf, which never has a pair.
            leaf = np.minimum(left, width - 1)
            nodes = np.stack((start, gone, leaf)) + width
            trees[root + nodes] = np.stack((self.keys(token, flat[row + stop], start, width), np.full(len(row), none),
                                            self.keys(flat[row + left], token, leaf, width)))
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                child = root + 2 * nodes
                trees[root + nodes] = np.minimum(trees[child], trees[child + 1])
        live = tokens < self.gap
        ids = tokens[live].astype(np.int32).tobytes()
        ends = (4 * live.sum(axis=1).cumsum()).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts by one rank file and split pattern."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT):
        self.ranks = read_ranks(rank_file)
        self.pieces, self.basic_pieces = regex.compile(pattern), basic_plane(pattern)
        self.merger = PieceMerger(self.ranks)
        # Two generations: when the young one is full it becomes the old one,
        # from which pieces still in use are taken over.
        self.memo: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """The pieces of a text."""
        basic = text.isascii() or len(text.encode("utf-16-le", "replace")) == 2 * len(text)
        return (self.basic_pieces if basic else self.pieces).findall(text)

    def merge_new(self, pieces: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its token ids."""
        alike: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            content = piece.encode("utf-8", "replace")
            if content in self.ranks or len(content) > LONGEST:
                yield piece, array("i", merge(content, self.ranks)).tobytes()
            else:
                width = 1 << max(3, (len(content) - 1).bit_length())
                alike.setdefault(width, []).append((piece, content))
        for width, found in alike.items():
            for i in range(0, len(found), BLOCK):
                names, contents = zip(*found[i:i + BLOCK], strict=True)
                yield from zip(names, self.merger.merge(contents, width), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit integers, without special tokens."""
        cut = [self.cut(text) for text in texts]
        if len(self.memo) > MEMO_PIECES // 2:
            self.memo, self.old = {}, self.memo
        new = set(chain.from_iterable(cut)) - self.memo.keys()
        known = new & self.old.keys()
        self.memo.update((piece, self.old[piece]) for piece in known)
        self.memo.update(self.merge_new(new - known))
        ids = [b"".join(map(self.memo.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > MEMO_CHARS:
                del self.memo[piece]
        return ids


@lru_cache(maxsize=1)
def text_encoder(rank_file: bytes, pattern: str) -> Encoder:
    """One encoder per Python process, so its memory of pieces outlives a batch."""
    return Encoder(rank_file, pattern)


@lru_cache(maxsize=1)
def token_bytes(rank_file: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())


def encoder(rank_file: Broadcast, pattern: str = SPLIT):
    """Column function: text to array<int> of token ids. A null text has no ids."""

    def encode(texts: pa.Array) -> pa.Array:
        own, ids, part, size = text_encoder(rank_file.value, pattern), [], [], 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > SLICE_CHARS:
                ids += own.encode(part)
                part, size = [], 0
        ids += own.encode(part)
        ends = np.cumsum([0, *map(len, ids)]) // 4
        flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return column_function(encode, "array<int>")


def decoder(rank_file: Broadcast):
    """Column function: array<int> of token ids to the bytes they stand for; null for null."""

    def decode(lists: pa.Array) -> pa.Array:
        tokens = pa.ListArray.from_arrays(lists.offsets, token_bytes(rank_file.value).take(lists.values))
        return pc.if_else(lists.is_valid(), pc.binary_join(tokens, b""), None)

    return column_function(decode, "binary")


def add_token_ids(docs: DataFrame, rank_file: Broadcast, text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``token_ids`` array<int> and ``n_tokens`` long (replaced if present).

    Null and empty texts have an empty array.
    """
    return (docs.withColumn("token_ids", encoder(rank_file, pattern)(F.col(text)))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
