"""Token counts of long texts by finite-state transducers.

Two transducers are compiled from a byte-level BPE tokenizer:

- Inside a word, a state is what has been read of the word. The transition on a
  byte carries the change in the number of tokens, so the sum along a path is
  the count of the word. Transitions are compiled when first taken: the last
  token of a longer prefix is the one that may follow the last token of the
  prefix before it.
- Over a text, the state at a chunk's border is where the unfinished stretch began:
  the last sure word border, such as the end of a run of letters. A chunk maps
  the state before it to a count and the state after it. Such maps compose, and
  a prefix scan over the chunks gives the count up to every chunk.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.byte_bpe import MEMO_CHARS, MEMO_PIECES, SPLIT, basic_plane
from encore.llm.texts import column_function

CHUNK_CHARS = 1 << 16
MAX_STATES = 100_000
MAX_PAIRS = 200_000  # pairs of tokens remembered with whether they may be neighbours


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for the letters
    from U+0100 on.
    """
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary(NamedTuple):
    """Tokens by bytes, the halves each was merged from, merged pairs, special strings.

    Ids are in merge order, after the 256 bytes."""

    ids: dict[bytes, int]
    halves: list[tuple[int, int] | None]
    pairs: dict[tuple[int, int], int]
    special: list[str]


def read_tokenizer(file: bytes) -> Vocabulary:
    """The vocabulary of a byte-level BPE tokenizer in JSON."""
    content, letters = json.loads(file), byte_letters()
    ids = {bytes([b]): b for b in range(256)}
    halves: list[tuple[int, int] | None] = [None] * 256
    for pair in content["model"]["merges"]:
        left, right = (bytes(letters[c] for c in half)
                       for half in (pair.split(" ") if isinstance(pair, str) else pair))
        ids[left + right] = len(halves)
        halves.append((ids[left], ids[right]))
    pairs = {pair: merged for merged, pair in enumerate(halves) if pair}
    return Vocabulary(ids, halves, pairs, [token["content"] for token in content["added_tokens"]])


class WordTransducer:
    """Counts the tokens of a word byte by byte."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.halves, self.pairs, _ = vocabulary
        self.longest: dict[bytes, int] = {}  # longest token by its last three bytes
        for token in self.ids:
            self.longest[token[-3:]] = max(len(token), self.longest.get(token[-3:], 2))
        self.may_follow = lru_cache(MAX_PAIRS)(self.stay_apart)
        self._restart()

    def _restart(self) -> None:
        self.moves: dict[int, tuple[int, int]] = {}  # state and byte -> next state, emitted tokens
        self.last = [0]  # last token by state

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart when encoded together.

        Merges are undone at the border, latest first. The tokens stay apart if
        at no time the border itself could have been merged before the merge
        undone last. Of equal merges the leftmost goes first.
        """
        limit = len(self.halves)
        while True:
            if self.pairs.get((left, right), limit) < limit:
                return False
            if self.halves[left] and (left > right or not self.halves[right]):
                limit, left = left, self.halves[left][1]
            elif self.halves[right]:
                limit, right = right + 1, self.halves[right][0]
            else:
                return True

    def starts(self, word: bytes, end: int) -> range:
        """Where a token that ends at ``end`` may start, the longest first."""
        return range(max(0, end - self.longest.get(word[max(0, end - 3):end], 2)), end)

    def count(self, word: bytes) -> int:
        """Tokens of ``word``; transitions not taken before are compiled."""
        if len(self.last) + len(word) > MAX_STATES:
            self._restart()
        states, counts = [0], [0]
        for end, byte in enumerate(word, 1):
            key = states[-1] << 8 | byte
            move = self.moves.get(key)
            if move is None:
                for start in self.starts(word, end):
                    token = self.ids.get(word[start:end])
                    if token is not None and (not start or self.may_follow(self.last[states[start]], token)):
                        break
                self.moves[key] = move = len(self.last), counts[start] + 1 - counts[-1]
                self.last.append(token)
            states.append(move[0])
            counts.append(counts[-1] + move[1])
        return counts[-1]

    def prefix_counts(self, word: bytes) -> array:
        """Tokens of every prefix of a long word, the empty one first; nothing is compiled."""
        last, counts = array("i", [0]), array("q", [0])
        for end in range(1, len(word) + 1):
            for start in self.starts(word, end):
                token = self.ids.get(word[start:end])
                if token is not None and (not start or self.may_follow(last[start], token)):
                    break
            last.append(token)
            counts.append(counts[start] + 1)
        return counts


class Memo(dict):
    """Results by piece, computed when first asked for.

    Holds two generations of MEMO_PIECES: when the young one is full it becomes
    the old one, from which pieces still in use are taken over.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.old = compute, {}

    def __missing__(self, piece: str):
        result = self.old.get(piece)
        if result is None:
            result = self.compute(piece)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.old = dict(self)
                self.clear()
            self[piece] = result
        return result


class ChunkMap(NamedTuple):
    """What a chunk does to the state: it ends the stretch before it at ``first``,
    counts ``inner`` tokens and begins a new stretch at ``last``. A chunk without
    a border changes nothing; its ``inner`` is None."""

    first: int = 0
    inner: int | None = None
    last: int = 0


class TokenCounter:
    """Counts tokens as the tokenizer in ``file`` gives them, special strings included."""

    def __init__(self, file: bytes, pattern: str = SPLIT):
        vocabulary = read_tokenizer(file)
        self.pieces, self.basic_pieces = regex.compile(pattern), basic_plane(pattern)
        self.word = word = WordTransducer(vocabulary)
        self.memo = Memo(lambda piece: word.count(piece.encode("utf-8", "replace")))
        self.specials = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        # No piece goes on after a run of letters or digits, or from other
        # characters into white space. Special strings may, after these characters.
        inside = regex.escape("".join({b for text in vocabulary.special for a, b in zip(text, text[1:], strict=False)
                                       if a.isalnum() and not b.isalnum()}), special_only=False)
        after = rf"(?![{inside}])" if inside else ""
        border = rf"(?<=\p{{L}})(?=\P{{L}}){after}|(?<=\p{{N}})(?=\P{{N}}){after}|(?<=\S)(?=\s)"
        self.first_border, self.last_border = regex.compile(border), regex.compile(f"(?r){border}")

    def count(self, text: str) -> int:
        """Tokens of a text that begins and ends at word borders."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self.memo.__getitem__, self.cut(text)))

    def cut(self, text: str) -> list[str]:
        basic = text.isascii() or len(text.encode("utf-16-le", "replace")) == 2 * len(text)
        return (self.basic_pieces if basic else self.pieces).findall(text)

    def growing(self, text: str, ends: list[int]) -> list[int]:
        """Tokens of a stretch without a border up to each of ``ends``, which ascend.

        A stretch of many chunks is mostly one piece, so its prefixes are counted in one pass."""
        if len(ends) == 1 or self.specials and self.specials.search(text):
            return [self.count(text[:end]) for end in ends]
        found, start, before, todo = [], 0, 0, list(reversed(ends))
        for piece in self.cut(text[:ends[-1]]):
            counts = self.word.prefix_counts(piece.encode("utf-8", "replace"))
            while todo and todo[-1] <= start + len(piece):
                end = todo.pop()
                # White space is cut differently when a word follows it.
                found.append(self.count(text[:end]) if text[end - 1].isspace() else
                             before + counts[len(piece[:end - start].encode("utf-8", "replace"))])
            start, before = start + len(piece), before + counts[-1]
        return found

    def chunk(self, text: str, start: int, end: int) -> ChunkMap:
        part = text[start:end]
        first, last = self.first_border.search(part), self.last_border.search(part)
        if not (first and last):
            return ChunkMap()
        return ChunkMap(start + first.start(), self.count(part[first.start():last.start()]), start + last.start())

    def compose(self, text: str, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of chunk ``a`` followed by chunk ``b``."""
        if a.inner is None or b.inner is None:
            return b if a.inner is None else a
        return ChunkMap(a.first, a.inner + self.count(text[a.last:b.first]) + b.inner, b.last)

    def running(self, text: str, chunk_chars: int = CHUNK_CHARS) -> list[int]:
        """Tokens up to the end of every chunk; the last is the text's count."""
        if len(text) <= chunk_chars:
            return [self.count(text)]
        ends = [*range(chunk_chars, len(text), chunk_chars), len(text)]
        maps = [self.chunk(text, start, end) for start, end in zip([0, *ends], ends, strict=False)]
        step = 1
        while step < len(maps):  # the composed map up to every chunk, by doubling steps
            maps = maps[:step] + [self.compose(text, a, b) for a, b in zip(maps, maps[step:], strict=False)]
            step *= 2
        totals = []
        for last, group in groupby(zip(maps, ends, strict=True), key=lambda pair: pair[0].last):
            group = list(group)
            before = self.count(text[:group[0][0].first]) + (group[0][0].inner or 0)
            totals += [before + n for n in self.growing(text[last:group[-1][1]], [end - last for _, end in group])]
        return totals


@lru_cache(maxsize=2)
def counter(tokenizer: bytes) -> TokenCounter:
    """One counter per Python process, so its transitions outlive a batch."""
    return TokenCounter(tokenizer)


def add_token_counts(docs: DataFrame, tokenizer: Broadcast, text: str = "text",
                     chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with ``tokens_by_chunk`` array<long> and ``n_tokens`` long (replaced if present).

    tokens_by_chunk has the number of tokens of the text up to the end of each
    ``chunk_chars`` characters, which tells where a long text reaches a limit.
    Null and empty texts have 0 tokens.
    """

    def count(texts: pa.Array) -> pa.Array:
        own = counter(tokenizer.value)
        return pa.array([own.running(t.as_py() or "", chunk_chars) for t in texts], pa.list_(pa.int64()))

    return (docs.withColumn("tokens_by_chunk", column_function(count, "array<long>")(F.col(text)))
            .withColumn("n_tokens", F.element_at("tokens_by_chunk", -1)))
