"""Near-duplicate documents by SimHash.

A document's fingerprint has one bit per bit position of its shingles' hashes,
set where over half of the shingles have it set. Documents whose fingerprints
differ in few bits are linked, and linked documents form groups.

Pairs of fingerprints are found by a self-join of binary tries. The trie of a
set of fingerprints is walked in pairs of nodes, both at the same depth; every
step into opposite branches adds one differing bit, and a pair of nodes is left
as soon as it has more than allowed. To spread the work, bit positions are cut
into blocks: fingerprints within ``max_bits`` must agree on some blocks, so one
trie is built for each value of those blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.texts import map_batches, per_text
from encore.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
# A trie of more fingerprints is split into tiles of TILE; every pair of tiles
# is then joined on its own. This bounds a task's memory, not the result.
TRIE_ROWS = 1024
TILE = 512
_SLICE = 255 * 256


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 (seed 42) of all ``size``-word shingles, repeats included."""
    words = text.encode("utf-8", "replace").lower().split()  # both treat ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - size, 0) + 1
    first_ends = ends[min(size, len(words)) - 1:]
    pieces = (joined[i:j] for i, j in zip(starts[:last].tolist(), first_ends.tolist(), strict=True))
    return np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in pieces), np.uint64, last)


def simhash(text: str, size: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words."""
    hashes = shingle_hashes(text, size)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i:i + _SLICE]
        part = np.concatenate((part, np.zeros(-len(part) % 255, np.uint64)))
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)  # at most 255 each
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the long column ``fingerprint`` (replaced if present)."""
    return docs.withColumn("fingerprint",
                           per_text(lambda t: simhash(t, size), "long", pa.int64())(F.col(text)))


def trie_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``max_bits``, inside each range of sorted distinct ``values``.

    A trie node is the range of values that share its prefix. All node pairs
    of one depth are handled together.
    """
    a_lo, a_hi, b_lo, b_hi = starts, ends, starts, ends
    bits = np.zeros(len(starts), np.int64)
    found = []
    for depth in range(63, -1, -1):
        alone = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        i, j = a_lo[alone], b_lo[alone]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
        found.append((i[near], j[near]))
        a_lo, a_hi, b_lo, b_hi, bits = (x[~alone] for x in (a_lo, a_hi, b_lo, b_hi, bits))
        if not len(a_lo):
            break
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(depth)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_hi - ones[a_hi] + ones[a_lo], b_hi - ones[b_hi] + ones[b_lo]
        two = a_lo != b_lo  # a node paired with itself has its opposite branches once
        branches = (
            (a_lo, a_mid, b_lo, b_mid, bits), (a_mid, a_hi, b_mid, b_hi, bits),
            (a_lo, a_mid, b_mid, b_hi, bits + 1),
            (a_mid[two], a_hi[two], b_lo[two], b_mid[two], bits[two] + 1))
        a_lo, a_hi, b_lo, b_hi, bits = (np.concatenate(x) for x in zip(*branches, strict=True))
        keep = (a_lo < a_hi) & (b_lo < b_hi) & (bits <= max_bits)
        a_lo, a_hi, b_lo, b_hi, bits = (x[keep] for x in (a_lo, a_hi, b_lo, b_hi, bits))
    else:
        found.append((a_lo[a_lo != b_lo], b_lo[a_lo != b_lo]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, an item of its component that all its members share."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _join_tries(max_bits: int):
    """Links inside the groups of a partition sorted by group; a group is held whole."""

    def links(batch: pa.Table) -> pa.RecordBatch:
        group = batch["trie"].to_numpy()
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((values, group))
        group, values, node = group[order], values[order], batch["node"].to_numpy()[order]
        cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        root = spanning_links(len(values), *trie_pairs(values, cuts[:-1], cuts[1:], max_bits))
        linked = root != np.arange(len(root))
        return pa.record_batch({"a": node[linked], "b": node[root[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            group = held["trie"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            for i, j in _whole_groups(group[:whole]):
                yield links(held.slice(i, j - i))
            held = held.slice(whole)
        if held is not None and len(held):
            yield links(held)

    return run


def _whole_groups(group: np.ndarray, rows: int = 4 * TRIE_ROWS) -> Iterator[tuple[int, int]]:
    """Slices of about ``rows`` rows of a sorted column that cut no group."""
    start = 0
    while start < len(group):
        end = start + rows
        end = len(group) if end >= len(group) else int(np.searchsorted(group, group[end]))
        end = int(np.searchsorted(group, group[start], "right")) if end <= start else end
        yield start, end
        start = end


def agreeing_blocks(rows: int, max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree on one of them.

    With max_bits + k blocks, at least k hold no differing bit. k is the least
    that leaves few rows per value of the blocks.
    """
    k = 1
    while rows >> (64 * k // (max_bits + k)) > TRIE_ROWS // 4 and k < 4:
        k += 1
    cuts = [64 * i // (max_bits + k) for i in range(max_bits + k + 1)]
    blocks = [(1 << j) - (1 << i) for i, j in itertools.pairwise(cuts)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, k)]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes of distinct fingerprints that connect all pairs within ``max_bits``.

    ``fingerprints`` has one row (node long, fingerprint long) per distinct
    fingerprint. Nodes within ``max_bits`` of each other are connected by the
    links, though not always directly, so there are fewer links than rows.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in agreeing_blocks(fingerprints.count(), max_bits)]
    keyed = fingerprints.select("node", "fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("trie"))
    large = keyed.groupBy("trie").count().where(F.col("count") > TRIE_ROWS)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), tiles)
    tiled = (keyed.join(large, "trie", "left")
             .select("node", "fingerprint", "trie", tile.alias("i"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("j"))
             .select("node", "fingerprint",
                     F.xxhash64("trie", F.least("i", "j"), F.greatest("i", "j")).alias("trie")))
    return map_batches(tiled.repartition("trie").sortWithinPartitions("trie"), _join_tries(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: (doc_id, fingerprint long, component_id).

    component_id is the smallest doc_id reachable over links, the document
    itself included. Null and empty texts have fingerprint 0 and are linked like
    any other. A row without doc_id takes its fingerprint's component, which is
    null if no row of the component has an id. An empty table gives no rows.
    """
    prints = checkpointed(add_fingerprint(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), size=size).drop("text"))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                         .where("node is not null"))
    components = connected_components(near_links(nodes, max_bits), "a", "b")
    named = (nodes.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document per group, the one with the smallest doc_id.

    Rows without doc_id stay. Rows that share a doc_id are one document.
    """
    groups = near_duplicate_groups(docs, text, doc_id, size, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(dropped, doc_id, "left_anti")
