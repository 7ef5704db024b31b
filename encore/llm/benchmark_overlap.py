"""Benchmark items that stand in documents, whole and with few edits.

By the q-gram lemma, a copy of an item of m characters with at most e edits
shares at least m + 1 - Q (e + 1) of its Q-grams, on diagonals (document
position minus item position) at most e apart. So each document's Q-grams are
looked up among the items', shared ones are counted in overlapping bands of
diagonals, and bands that reach the bound are verified by an alignment that
stays inside the band. Long items are also looked for as overlapping windows,
each with a bound and a budget of its own, so that a question is found without
its answer. Items too short for a Q-gram are looked up whole, as words.

Texts are compared in lower case, with everything between letters and digits as
one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import map_batches, share

Q = 10
EDIT_RATE = 0.08
WINDOW = 320  # characters of a window, some 50 words; windows overlap by half
PAIRS = 1 << 20  # shared Q-grams listed at a time
STEP = 128  # characters compared at a time on each diagonal
# Items are searched for in blocks of about this many characters, so what is
# sent to the executors stays small however many items there are.
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_CHAR = np.array([chr(i).isalnum() for i in range(1 << 16)])


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the normalised text, and where each stands in ``text``."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters have longer lower-case forms
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = _WORD_CHAR[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    keep = word.copy()
    keep[1:] |= word[:-1]  # the first character after a word stands for the gap
    places = np.flatnonzero(keep)
    codes = np.where(word, codes, np.uint32(32))[places]
    if len(codes) and codes[-1] == 32:
        codes, places = codes[:-1], places[:-1]
    return codes, places


def grams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of every q-gram."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    wide, h = codes.astype(np.uint64), np.zeros(n, np.uint64)
    for k in range(q):
        h *= _BASE
        h += wide[k:k + n]
    return h * _BASE


def edits_allowed(length: int, rate: float) -> int:
    """The edit budget of an item; as low as needed for the lemma's bound to be positive."""
    return max(0, min(int(length * rate), length // Q - 1))


def windows(codes: np.ndarray) -> list[np.ndarray]:
    """Overlapping windows of a long item; the last ends where it ends."""
    if len(codes) < 2 * WINDOW:
        return []
    starts = [*range(0, len(codes) - WINDOW, WINDOW // 2), len(codes) - WINDOW]
    return [codes[start:start + WINDOW] for start in starts]


class ItemIndex:
    """Q-grams of benchmark items, with their places."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        texts = [(i, normalise(text or "")[0]) for i, text in items]
        self.short: dict[int, dict[int, list[int]]] = {}  # by length and hash
        for i, codes in texts:
            if 0 < len(codes) < Q:
                self.short.setdefault(len(codes), {}).setdefault(int(grams(codes, len(codes))[0]), []).append(i)
        parts = [(i, part, whole) for i, codes in texts if len(codes) >= Q
                 for part, whole in [(codes, True), *((window, False) for window in windows(codes))]]
        self.ids, self.codes, self.whole = ([part[k] for part in parts] for k in range(3))
        lengths = np.array([len(codes) for codes in self.codes], np.int64)
        self.edits = np.array([edits_allowed(n, rate) for n in lengths], np.int64)
        self.needed = lengths + 1 - Q * (self.edits + 1)
        hashes = [grams(codes) for codes in self.codes]
        gram = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else item
        order = np.argsort(gram, kind="stable")
        self.item, self.place = item[order], place[order]
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[(self.gram >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def shared_grams(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(item, diagonal) of every Q-gram that the text shares with an item, about PAIRS at a time."""
        h = grams(codes)
        at = np.flatnonzero(self.seen[(h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        slot = np.searchsorted(self.gram, h[at])
        slot[slot == len(self.gram)] = 0
        same = self.gram[slot] == h[at]
        at, slot = at[same], slot[same]
        pairs = self.count[slot].cumsum() // PAIRS
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(pairs)) + 1):
            n = self.count[slot[part]]
            posting = np.repeat(self.first[slot[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield self.item[posting], np.repeat(at[part], n) - self.place[posting]

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, lowest diagonal, highest diagonal) of bands that reach the item's bound.

        Bands are 2 (e + 1) wide and start every e + 1 diagonals, so any e + 1
        neighbouring diagonals lie in one of them. Overlapping hits are one.
        """
        if not len(self.gram):
            return
        low = -max(map(len, self.codes)) - 2
        span = len(codes) - low + 2
        key, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for item, diagonal in self.shared_grams(codes):
            band = item * span + diagonal // (self.edits[item] + 1) - low
            more, counts = np.unique(np.concatenate((band, band - 1)), return_counts=True)
            if len(key):
                both = np.concatenate((key, more))
                more, place = np.unique(both, return_inverse=True)
                counts = np.bincount(place, np.concatenate((n, counts))).astype(np.int64)
            key, n = more, counts
        full = key[n >= self.needed[key // span]]
        start = 0
        while start < len(full):
            end = start + 1
            while end < len(full) and full[end] == full[end - 1] + 1 and end - start < 3:
                end += 1
            found = int(full[start] // span)
            wide = int(self.edits[found]) + 1
            first = (int(full[start] % span) + low) * wide
            yield found, first, first + (end - start + 1) * wide
            start = end

    def short_items(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item id, start, end) of the first place of each short item, between word borders."""
        for length, items in self.short.items():
            h = grams(codes, length)
            for at in np.flatnonzero(np.isin(h, np.array(list(items), np.uint64))).tolist():
                if (not at or codes[at - 1] == 32) and (at + length == len(codes) or codes[at + length] == 32):
                    for item in items[int(h[at])]:
                        yield item, at, at + length

    def find(self, codes: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """Fewest edits, start and end of each item in the text, by id."""
        best: dict[int, tuple[int, int, int]] = {}
        for item, start, end in self.short_items(codes):
            best.setdefault(item, (0, start, end))
        whole: dict[int, bool] = {}  # whether the place is the whole item's
        for item, low, high in self.candidates(codes):
            name, is_whole = self.ids[item], self.whole[item]
            known = best.get(name)
            if known and (whole[name] and not is_whole or known[0] == 0 and whole[name] == is_whole):
                continue
            found = align(self.codes[item], codes, low, high, int(self.edits[item]))
            if found and (not known or whole[name] < is_whole or found < known):
                best[name], whole[name] = found, is_whole
        return best


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and a stretch of ``text``: (edits, start, end).

    Only diagonals from ``low`` to ``high`` are visited; None if ``budget`` does
    not suffice. For 0, 1, 2, ... edits, each diagonal holds how much of the
    item can be matched when the alignment ends there.
    """
    m, diagonals = len(item), np.arange(low, high + 1)
    # Past its end the item matches nothing, and neither does a place outside the text.
    ending = np.concatenate((item.astype(np.int64), np.full(STEP + 1, -2)))
    places = np.arange(low, high + m + STEP + 1)
    inside = (places >= 0) & (places < len(text))
    around = np.full(len(places), -1, np.int64)
    around[inside] = text[places[inside]]
    reach, start = np.zeros(len(diagonals), np.int64), diagonals
    for edits in range(budget + 1):
        going = np.flatnonzero(reach >= 0)
        while len(going):  # on, up to the next difference on each diagonal
            place = reach[going, None] + np.arange(STEP)
            differs = ending[place] != around[going[:, None] + place]
            stopped = differs.any(axis=1)
            reach[going] += np.where(stopped, differs.argmax(axis=1), STEP)
            going = going[~stopped]
        best = int(np.argmax(reach))
        if reach[best] == m:
            return edits, max(int(start[best]), 0), min(int(diagonals[best]) + m, len(text))
        swapped = reach + 1
        only_item = np.append(reach[1:] + 1, -1)
        only_text = np.append(-1, reach[:-1])
        start = np.where(swapped >= np.maximum(only_item, only_text), start,
                         np.where(only_item >= only_text, np.append(start[1:], 0), np.append(0, start[:-1])))
        reach = np.maximum(swapped, np.maximum(only_item, only_text))
    return None


@lru_cache(maxsize=1)
def _index(items: Broadcast, rate: float) -> ItemIndex:
    return ItemIndex(items.value, rate)


def _search(items: Broadcast, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(items, rate)
        for batch in batches:
            rows = []
            for doc, text in zip(*batch.columns, strict=True):
                codes, places = normalise(text.as_py() or "")
                rows += [(doc.as_py(), item, edits, int(places[start]), int(places[end - 1]) + 1)
                         for item, (edits, start, end) in index.find(codes).items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 3, strict=True)],
                names=["doc_id", "item_id", "edits", "start", "end"])

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       item_id: str = "item_id", item_text: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, edits, start, end).

    One row per document and item found with at most ``edit_rate`` edits per
    character: the fewest edits and the stretch of characters, end excluded. If
    only a part of a long item is there, about 50 words at least, the row is that
    part's. Items with fewer than Q characters are found where their words stand
    as they are. Null and empty texts hold no item, and null and empty items are in no
    text. Documents without an item have no row.
    """
    items = benchmark.select(F.col(item_id).cast("long"), item_text).where(F.length(item_text) > 0)
    n_blocks = 1 + int(items.agg(F.sum(F.length(item_text))).first()[0] or 0) // BLOCK_CHARS
    rows = docs.select(F.col(doc_id).cast("long"), text)
    found = None
    for block in range(n_blocks):
        chosen = items.where(F.pmod(F.xxhash64(item_text), F.lit(n_blocks)) == block)
        part = map_batches(
            rows, _search(share(docs.sparkSession, [tuple(row) for row in chosen.collect()]), edit_rate),
            "doc_id long, item_id long, edits int, start int, end int")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without doc_id stay.

    Items with fewer than Q characters, such as a name, are common words of clean
    texts and do not make a document go.
    """
    found = benchmark_overlaps(docs, benchmark, text, doc_id, edit_rate=edit_rate).where(F.col("end") - F.col("start") >= Q)
    return docs.join(found.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti")
