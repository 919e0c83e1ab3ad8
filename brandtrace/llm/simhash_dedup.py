"""Near-duplicate detection by SimHash and a Gray-order hierarchical index.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles. Two texts are linked when their fingerprints differ in at most two
bits; a group is everything reachable by links.

The index has three levels. An upper node holds the fingerprints that agree in
six of their eight bytes; as two differing bits touch at most two bytes, every
linked pair meets in some upper node, and no node can hold more than 65,536
fingerprints. Inside a node the two free bytes are kept in Gray order, so equal
first bytes lie together and form the next level. Groups whose first bytes
already differ in too many bits are passed over whole; the rest are compared by
what is left of the allowance.

A text without words has fingerprint zero and is linked like any other. Missing
texts count as empty. Rows with equal ids are judged one by one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common
from brandtrace.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2  # the upper nodes leave two bytes free, enough for two bits
SEED = 42
FREE_BYTES = np.array(list(combinations(range(8), 2)))
SLICE = 1 << 21  # comparisons held in memory at once


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number."""
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    line, last = b" ".join(words), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in
                              zip(starts[at:at + (1 << 16)], last[at:at + (1 << 16)])), np.dtype(">u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``fingerprint``, a signed 64-bit number."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(found.view(np.int64))], [*others, "fingerprint"])

    schema = docs.select(*others).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.mapInArrow(run, schema)


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs ``first[i] .. first[i] + count[i] - 1``: each position with the i it belongs to."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def _slices(count: np.ndarray):
    """Cut items into slices of about SLICE in total."""
    part = np.cumsum(count) // SLICE
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    return zip(edges[:-1], edges[1:])


def linked_pairs(node: np.ndarray, rank: np.ndarray, max_bits: int = MAX_BITS):
    """Positions of the pairs within a node that differ in at most ``max_bits`` bits.

    ``node`` and ``rank`` are sorted; ``rank`` is the Gray rank of the free bits.
    """
    free = (rank ^ (rank >> 1)).astype(np.uint16)
    starts = np.flatnonzero(np.diff(node, prepend=-1) | np.diff(rank >> 8, prepend=-1))
    sizes = np.diff(starts, append=len(node))
    high, in_node = free[starts] >> 8, node[starts]
    others = np.searchsorted(in_node, in_node, "right") - np.arange(len(starts))
    for a, b in _slices(others):
        left, right = _spread(np.arange(a, b), others[a:b])
        left += a
        near = np.bitwise_count(high[left] ^ high[right]) <= max_bits
        left, right = left[near], right[near]
        for c, d in _slices(sizes[left] * sizes[right]):
            pair, x = _spread(starts[left[c:d]], sizes[left[c:d]])
            own, y = _spread(starts[right[c:d]][pair], sizes[right[c:d]][pair])
            x = x[own]
            near = (x < y) & (np.bitwise_count(free[x] ^ free[y]) <= max_bits)
            yield x[near], y[near]


def _star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups as the links a-b, with one link for each member but the smallest."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(names))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    while (root != root[root]).any():
        root = root[root]
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join the distinct values of ``prints(fingerprint)`` into their groups."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def upper_nodes(batches):
        for batch in batches:
            value = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8).astype(np.int64)
            for k, (p, q) in enumerate(FREE_BYTES):
                node = np.full(len(value), 0, np.int64)
                for i in set(range(8)) - {p, q}:
                    node = node << 8 | value[:, i]
                rank = value[:, p] << 8 | value[:, q]
                for shift in (8, 4, 2, 1):  # the number whose Gray code the free bits are
                    rank ^= rank >> shift
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node * len(FREE_BYTES) + k), pa.array(rank.astype(np.int32))], ["node", "rank"])

    def names(node, rank):
        """Fingerprints from their node and rank."""
        value, free = np.zeros((len(node), 8), np.uint8), rank ^ (rank >> 1)
        shared, k = np.divmod(node, len(FREE_BYTES))
        for i, (p, q) in enumerate(FREE_BYTES):
            at, rest = k == i, shared[k == i]
            for byte in sorted(set(range(8)) - {p, q}, reverse=True):
                value[at, byte] = rest & 255
                rest = rest >> 8
            value[at, p], value[at, q] = free[at] >> 8, free[at] & 255
        return value.view(">i8").ravel().astype(np.int64)

    def search(batches):
        rest = None
        for batch in batches:
            table = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64)])
            table = table if rest is None else np.concatenate([rest, table], axis=1)
            whole = np.searchsorted(table[0], table[0, -1])  # the last node may go on in the next batch
            rest = table[:, whole:]
            yield from found(table[:, :whole])
        if rest is not None:
            yield from found(rest)

    def found(table):
        node, rank = table
        pairs = [np.concatenate(x) for x in zip(*linked_pairs(node, rank, max_bits))] if len(node) else []
        if pairs and len(pairs[0]):
            a, b = _star(*(names(node[x], rank[x]) for x in pairs))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    nodes = prints.select("fingerprint").distinct().mapInArrow(upper_nodes, "node long, rank int")
    return nodes.repartition("node").sortWithinPartitions("node", "rank").mapInArrow(search, "a long, b long")


def group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``root``, a fingerprint that names the group, in place of ``text``."""
    prints = common.stored(fingerprints(docs, shingle_words), "fingerprints")
    roots = components(links(prints, max_bits))
    return prints.join(roots, prints.fingerprint == roots.node, "left").select(
        *prints.columns, F.coalesce("root", "fingerprint").alias("root"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the smallest id, a missing id last."""
    rows = common.stored(docs.select(common.row(docs),
                                     F.monotonically_increasing_id().alias("_entry")), "simhash-rows")
    grouped = group(rows.select("_entry", "doc.doc_id", "doc.text"), shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_entry")
    kept = grouped.groupBy("root").agg(F.min(order)._entry.alias("_entry")).select("_entry")
    return rows.join(kept, "_entry", "left_semi").select("doc.*")


def report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its fingerprint and the smallest id in its group of near copies."""
    docs = common.read(spark, data_dir, "documents").select("doc_id", "text")
    grouped = group(docs)
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
