"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link if they differ in at most three bits. Cut into six blocks, two such
fingerprints agree on at least three whole blocks, so every link lies within the rows that
share one of the 20 choices of three blocks. Within such a cell fingerprints are compared
bit-sliced: bit planes hold one bit of 64 fingerprints per machine word, carry-save counters
add up the differing bits of 64 pairs at once, and words whose 64 counts all exceed the
radius are abandoned. A cell reports a spanning forest of its links, never all pairs; the
components of all forests are then found by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mendframe.llm.batches import text_values
from mendframe.sources.sinks import materialize

BLOCKS = [11, 11, 11, 11, 10, 10]
CELL_ROWS = 4096
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """A bit is 1 if over half of the shingles' hashes have it; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(42)), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        counts += np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of each whole text, as a signed ``bigint``."""
    return text_values(text, lambda: lambda texts: [fingerprint(text, shingle) for text in texts], "long")


def close_pairs(prints: np.ndarray, firsts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), j < i, of one group that differ in at most ``radius`` (0 to 3) bits.

    ``firsts`` holds for each row where its group starts. Rows come with their group together.
    """
    n = len(prints)
    words = -(-n // 64)
    padded = np.zeros(words * 64, "<u8")
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    spans = np.arange(n) // 64 - firsts // 64 + 1
    step = 1 << 18
    ends = np.cumsum(spans)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + step)))
        own = spans[start:end]
        rows = np.repeat(np.arange(start, end), own)
        at = firsts[rows] // 64 + np.arange(len(rows)) - np.repeat(np.cumsum(own) - own, own)
        # Only earlier rows of the same group count: all others start out as too far.
        low = np.maximum(firsts[rows] - at * 64, 0).astype(np.uint64)
        high = np.minimum(rows - at * 64, 64).astype(np.uint64)
        below = lambda k: np.where(k >= 64, FULL, (np.uint64(1) << np.minimum(k, np.uint64(63))) - np.uint64(1))
        far = ~(below(high) & ~below(low))
        one, two = np.zeros_like(far), np.zeros_like(far)
        for bit in range(64):
            if bit % 8 == 0:
                near = far != FULL
                rows, at, far, one, two = rows[near], at[near], far[near], one[near], two[near]
                if not len(rows):
                    break
            sign = (prints[rows] >> np.uint64(bit) & np.uint64(1)) * FULL
            differ = planes[bit][at] ^ sign
            carry = one & differ
            one ^= differ
            far |= two & carry
            two ^= carry
        count_far = {0: one | two, 1: two, 2: one & two, 3: np.zeros_like(one)}[radius]
        hits = ~(far | count_far)
        found, lane = np.nonzero(np.unpackbits(np.ascontiguousarray(hits).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        if len(found):
            yield rows[found], at[found] * 64 + lane
        start = end


def roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n rows the smallest row it is connected with."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (nearer := label[label] < label).any():
                label[nearer] = label[label[nearer]]
            if (label == before).all():
                break
    return label


def cell_links(radius: int):
    """Links within cells that arrive sorted by cell: each row with the smallest row connected to it."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cells = np.concatenate((cells, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            # The last cell may go on in the next batch.
            done = int(np.flatnonzero(np.diff(cells))[-1]) + 1 if len(cells) and cells[0] != cells[-1] else 0
            if done >= CELL_ROWS:
                yield forest(cells[:done], prints[:done])
                cells, prints = cells[done:], prints[done:]
        yield forest(cells, prints)

    def forest(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        opens = np.concatenate(([True], cells[1:] != cells[:-1])) if len(cells) else np.zeros(0, bool)
        firsts = np.flatnonzero(opens)[np.cumsum(opens) - 1] if len(cells) else np.zeros(0, np.int64)
        label = roots(len(cells), close_pairs(prints, firsts, radius))
        linked = np.flatnonzero(label != np.arange(len(label)))
        columns = [pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return link


def linked_prints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within the radius, without all pairs.

    A cell with more rows than ``CELL_ROWS`` is dealt out: its rows get one of k parts, and every
    pair of parts is compared in a task of its own, so no group has to fit into one task.
    """
    shifts = np.cumsum([0, *BLOCKS])
    keep = len(BLOCKS) - radius
    masks = [sum(((1 << BLOCKS[i]) - 1) << int(shifts[i]) for i in chosen) for chosen in combinations(range(len(BLOCKS)), keep)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])
    keyed = prints.select("print", F.explode(keys).alias("cell"))
    sizes = keyed.groupBy("cell").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL_ROWS).cast("int")
    shared = keyed.join(sizes, "cell").select("cell", "print", parts.alias("parts"), F.pmod(F.xxhash64("print"), parts).cast("int").alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = shared.select("cell", "print", "part", other).select(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "print"
    )
    ordered = dealt.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(cell_links(radius), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Smallest member (``root``) of each linked ``node``'s component, by alternating star joins.

    Each round links every node to the smallest of its neighbours and itself; rounds end when
    nothing changes. Every round is written to the shared checkpoint folder.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.where("low < a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b"))).distinct()
        after = materialize(small)
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per document its ``fingerprint`` (``bigint``) and ``component_id``, the smallest id reachable by links.

    Null and empty texts share fingerprint 0. Rows with a null ``doc_id`` are kept; a component
    whose ids are all null has a null id. Repeated rows appear as often as they came.
    """
    printed = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")))
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = connected(linked_prints(first.select("print"), radius))
    rooted = first.join(found, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("print", "component_id")
    return printed.join(members, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id stays.

    Rows without an id stay; of rows that repeat a kept id one stays.
    """
    found = near_duplicates(docs, shingle, radius)
    kept = materialize(found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_rows")))
    once = docs.join(kept.where("_rows = 1").select("doc_id"), "doc_id", "left_semi")
    again = docs.join(kept.where("_rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again).unionByName(docs.where("doc_id is null")).select(*[f"`{name}`" for name in docs.columns])
