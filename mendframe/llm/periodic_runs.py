"""Find periodic runs: stretches of a text that repeat a block of words over and over.

Crawled text holds menus, log lines and generator loops in which the same few words come again
and again without a break. Such a stretch is a run: it has a smallest period ``q``, is at least
two periods long, and cannot be extended to either side. ``collapse`` keeps a run's first
period and drops the rest.

Every run contains a Lyndon root: the longest Lyndon word that starts at some place, under the
words' order or under its reverse. The lengths of these words come straight from the first
phase of a grouping suffix sorter: suffixes are grouped by their first word, and groups are
taken from the highest down. Each member hands its length on to the nearest place before it
that is still in a lower group, which moves up to a new group of its own kind. When a group is
taken, the length its members have gathered is that of their longest Lyndon word. Each root is
then extended to both sides by longest common extensions, which compare blocks of memory.

Places are sorted only where a run can be. All words of a run of at least ``m`` words lie in
windows of ``m // 2`` words that occur twice in the text, so everything else is left out first;
in ordinary prose that is nearly all of it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import mix, text_values

Run = tuple[int, int, int]  # start, length, period
SHORTEST = 12


def lyndon_lengths(words: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place."""
    n = len(words)
    lengths = [1] * n
    # Places not yet taken, as a linked list; place n stands before the first.
    before, after = [*range(-1, n - 1), n - 1], [*range(1, n + 1), 0]
    if n:
        before[0] = n
    group_of = words.copy()
    members: dict[int, list[int]] = defaultdict(list)
    for place, word in enumerate(words):
        members[word].append(place)
    order = sorted(members)
    lower = dict(zip(order[1:], order, strict=False))
    higher = dict(zip(order, order[1:], strict=False))
    new = max(order, default=0)
    group = order[-1] if order else None
    while group is not None:
        gained: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place in members.pop(group):
            # Only the first of neighbouring members acts, for all of them; places that moved up were taken before.
            if group_of[place] != group or (before[place] != n and group_of[before[place]] == group):
                continue
            count, last = 1, after[place]
            while last != n and group_of[last] == group:
                count, last = count + 1, after[last]
            receiver = before[place]
            after[receiver], before[last] = last, receiver
            if receiver != n:
                lengths[receiver] += count * lengths[place]
                gained[count, group_of[receiver]].append(receiver)
        # New groups go right above the old one, those that gained more members higher.
        for count, old in sorted(gained, reverse=True):
            new += 1
            above = higher.get(old)
            lower[new], higher[old] = old, new
            if above is not None:
                lower[above], higher[new] = new, above
            members[new] = gained[count, old]
            for place in members[new]:
                group_of[place] = new
        group = lower.get(group)
    return lengths


def common_right(data: bytes, a: int, b: int, n: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on; ``a < b``, ``n`` words of 4 bytes in all."""
    found, step = 0, 1
    while step:
        step = min(step, n - b - found)
        if step and data[4 * (a + found) : 4 * (a + found + step)] == data[4 * (b + found) : 4 * (b + found + step)]:
            found, step = found + step, 2 * step
        else:
            step //= 2
    return found


def common_left(data: bytes, a: int, b: int) -> int:
    """How many words before ``a`` equal those before ``b``; ``a < b``."""
    found, step = 0, 1
    while step:
        step = min(step, a - found)
        if step and data[4 * (a - found - step) : 4 * (a - found)] == data[4 * (b - found - step) : 4 * (b - found)]:
            found, step = found + step, 2 * step
        else:
            step //= 2
    return found


def runs_of(words: np.ndarray, shortest: int = 2) -> set[Run]:
    """All runs of at least ``shortest`` words in an array of word numbers."""
    n, data = len(words), words.astype("<i4").tobytes()
    found: set[Run] = set()
    for order in (words, -words):
        last_end: dict[int, int] = {}
        for place, period in enumerate(lyndon_lengths(order.tolist())):
            # A root inside the latest run of its period belongs to that run.
            if place + period <= last_end.get(period, 0):
                continue
            right = common_right(data, place, place + period, n) if place + period < n else 0
            left = common_left(data, place, place + period)
            if left + right >= period:
                last_end[period] = place + period + right
                if left + right + period >= shortest:
                    found.add((place - left, left + right + period, period))
    return found


def candidate_stretches(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches, as start and end, that hold every run of at least ``shortest`` words."""
    width = max(shortest // 2, 1)
    if len(words) < shortest:
        return []
    # Equal windows have equal keys. If others share a key by chance, a stretch is only longer than needed.
    keys = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        keys = mix(keys + words[i : i + len(keys)].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))
    np.add.at(twice, repeated, 1)
    np.add.at(twice, repeated + width, -1)
    inside = np.concatenate(([False], np.cumsum(twice)[:-1] > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= shortest]


def find_runs(words: list[bytes], shortest: int = SHORTEST) -> list[Run]:
    """All runs of at least ``shortest`` words, by start, then period."""
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    stretches = candidate_stretches(coded, shortest)
    found = ((start + a, length, period) for a, b in stretches for start, length, period in runs_of(coded[a:b], shortest))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that stand in a run after its first period."""
    if not runs:
        return words
    starts, lengths, periods = np.array(runs).T
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, starts + periods, 1)
    np.add.at(depth, starts + lengths, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def runs(text: Column, shortest: int = SHORTEST) -> Column:
    """Each text's runs, ``array<struct<start, length, period>>``, counted in words; none for a null or empty text."""

    def start():
        return lambda texts: [[dict(zip(("start", "length", "period"), run, strict=True)) for run in find_runs(t.split(), shortest)] for t in texts]

    return text_values(text, start, "array<struct<start: bigint, length: bigint, period: bigint>>")


def collapse(text: Column, shortest: int = SHORTEST) -> Column:
    """Each text's words joined by blanks, without the repetitions in its runs; empty for a null text."""

    def start():
        return lambda texts: [b" ".join(collapsed(words := t.split(), find_runs(words, shortest))).decode() for t in texts]

    return text_values(text, start, "string")


def run_digests(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then that of the smaller period. Without
    a run its columns are null. ``runs_sha256`` covers a line ``start,length,period`` for each run.
    A null text counts as an empty one, repeated rows each get their result, and only ``doc_id`` and
    ``text`` are read, whatever other columns are called.
    """

    def digests(texts: list[bytes]) -> list[list]:
        rows = []
        for text in texts:
            words = text.split()
            found = find_runs(words, shortest)
            longest = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
            exponent = 1000 * longest[1] // longest[2] if found else None
            lines = "".join(f"{start},{length},{period}\n" for start, length, period in found)
            kept = b" ".join(collapsed(words, found))
            rows.append((len(found), *longest, exponent, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
        return list(zip(*rows, strict=True))

    fields = "n_runs: bigint, start: bigint, length: bigint, period: bigint, exponent_milli: bigint, runs_sha256: string, collapsed_sha256: string"
    found = text_values(F.col("text"), lambda: digests, f"struct<{fields}>")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
