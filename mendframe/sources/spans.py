"""Read records that run across lines, from files that many tasks read at once.

A task that starts in the middle of a file cannot tell whether it stands inside a quoted text. But it
can work out, for either case, what its share of the file does: whether the quotes are open at its end
and how deep the brackets are. Put together in file order, these small results tell every task where it
stands, and it cuts its share into records. A record that lies across shares is put together from its
pieces. So one large JSON array, or a CSV file with line breaks in its fields, needs no task of its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendframe.sources.sinks import materialize

ESCAPED = re.compile(r"\\.", re.DOTALL)
QUOTED = re.compile(r'"[^"]*(?:"|\Z)')
# CSV: up to the quote that closes a field, a whole quoted field, and a quote that opens one.
CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
QUOTED_FIELD = re.compile(r'(^|,)"[^"]*+(?:""[^"]*+)*+"')
OPENING = re.compile(r'(?:^|,)"')
BATCH_CHARS = 1 << 22
# Up to so many shares, each with a few numbers, go to every executor. Beyond, the pieces are dealt by share.
SENT_SHARES = 1_000_000

# What a piece of a file does, by whether a quote is open before it: whether one is open after it, and the change of depth.
Effect = tuple[tuple[int, int], tuple[int, int]]


def json_effect(piece: str, ended: bool) -> Effect:
    """A piece up to a closing brace; ``ended`` tells whether that brace is there."""
    text = ESCAPED.sub("", piece) if "\\" in piece else piece
    odd = text.count('"') & 1

    def depth(outside: str, open_after: int) -> int:
        return outside.count("{") + outside.count("[") - outside.count("]") - (ended and not open_after)

    return (odd, depth(QUOTED.sub("", text), odd)), (1 - odd, depth(QUOTED.sub("", '"' + text), 1 - odd))


def csv_effect(line: str, ended: bool) -> Effect:
    """A line of a CSV file. A quote counts where a field begins, and inside a field that began with one."""
    if '"' not in line:
        return (0, 0), (1, 0)
    closing = CLOSING.match(line)
    return (_opens(line), 0), (_opens("x" + line[closing.end() :]) if closing else 1, 0)


def _opens(line: str) -> int:
    """Whether a line that begins outside quotes ends inside them."""
    return int(bool(OPENING.search(QUOTED_FIELD.sub(r"\1", line))))


def runs_of_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The pieces of each share in turn. One task may hold several shares, one after the other."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    return groupby(pieces, key=lambda piece: piece["share"])


def read_spanning(spark: SparkSession, path: str, mark: str, effect: Callable[[str, bool], Effect], level: int) -> DataFrame:
    """All records of the files at ``path`` as ``src_file``, ``share``, ``place``, ``text`` and ``rest``.

    A record ends with a ``mark`` outside quotes at depth ``level``, and ``text`` lacks that mark. ``share``
    rises in file order, over all files by path, and ``place`` within it. What follows a file's last
    record is a row with ``rest`` true. With a ``level``, brackets may be closed in a later file, but must
    be closed at the end.
    """
    scanned = spark.read.option("lineSep", mark).text(path)
    names = F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("block")
    # Stored first, so that all steps see the same shares, also if executors come and go between them.
    stored = materialize(scanned.select(*names, F.col("value").alias("text")))
    pieces = stored.select(F.xxhash64("src_file", "block").alias("share"), "src_file", "block", "text")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, run in runs_of_shares(batches):
            state = [(0, 0), (1, 0)]
            for piece in run:
                before = state
                either = effect(piece["text"], True)
                state = [(either[inside][0], depth + either[inside][1]) for inside, depth in before]
            # If the file ends here, its last piece has no mark after it.
            either = effect(piece["text"], False)
            last = [(either[inside][0], depth + either[inside][1]) for inside, depth in before]
            flat = [value for pair in (*state, *last) for value in pair]
            yield pa.RecordBatch.from_pylist([{"share": share, "src_file": piece["src_file"], "block": piece["block"], "states": flat}])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = depth = 0
        shares = (share for batch in batches for share in batch.to_pylist())
        following = next(shares, None)
        number = 0
        while share := following:
            following = next(shares, None)
            final = following is None or following["src_file"] != share["src_file"]
            row = {"share": share["share"], "number": number, "final": final, "inside": inside, "depth": depth}
            at = 4 * final + 2 * inside
            inside, depth = share["states"][at], depth + share["states"][at + 1]
            if final and not level:
                inside = 0
            yield pa.RecordBatch.from_pylist([row | {"open": bool(inside or depth)}])
            number += 1

    sums = pieces.mapInArrow(sum_up, "share long, src_file string, block long, states array<long>")
    # One row of a few numbers per share goes through a single task, in file order.
    in_order = sums.repartition(1).sortWithinPartitions("src_file", "block")
    starts = materialize(in_order.mapInArrow(follow, "share long, number long, final boolean, inside long, depth long, open boolean"))
    end = starts.agg(F.max_by("open", "number").alias("open"), F.count("*").alias("shares")).first()
    if end.open:
        raise ValueError(f"not a JSON array, or one cut short: {path}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in runs_of_shares(batches):
            yield from as_batches(cut_share(run, mark, effect, level))

    located = with_starts(pieces.drop("block"), starts.drop("open"), end.shares)
    found = materialize(located.mapInArrow(cut, "src_file string, share long, place long, kind string, text string"))
    whole = found.where("kind in ('whole', 'rest')").select("src_file", "share", "place", "text", (F.col("kind") == "rest").alias("rest"))
    return whole.unionByName(put_together(found.where("kind in ('begun', 'going on', 'ended')"), mark))


def with_starts(pieces: DataFrame, starts: DataFrame, shares: int) -> DataFrame:
    """Each piece with what is known of its share's start. A share's pieces stay in one task and in order."""
    if shares <= SENT_SHARES:
        return pieces.join(F.broadcast(starts), "share")
    numbered = pieces.withColumn("piece", F.monotonically_increasing_id())
    return numbered.join(starts, "share").repartition("share").sortWithinPartitions("share", "piece").drop("piece")


def as_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    names = ["src_file", "share", "place", "kind", "text"]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[4])
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held, strict=True)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held, strict=True)], names=names)


def cut_share(pieces: Iterator[dict], mark: str, effect: Callable[[str, bool], Effect], level: int) -> Iterator[tuple]:
    """A share's records as ``src_file, number of the share, place, kind, text``.

    The first may have begun in an earlier share (``ended`` here, or still ``going on``), the last may go on (``begun``).
    """
    parts, following = [], next(pieces)
    inside, depth, number, final, src_file = (following[name] for name in ("inside", "depth", "number", "final", "src_file"))
    own = not inside and depth <= level
    # A record of an earlier share takes no place in this one.
    place = 0 if own else -1
    while following:
        piece, following = following["text"], next(pieces, None)
        ended = following is not None or not final
        inside, change = effect(piece, ended)[inside]
        depth += change
        parts.append(piece)
        if not inside and depth == level and (ended or not level):
            yield src_file, number, place, "whole" if own else "ended", mark.join(parts)
            parts, place, own = [], place + 1, True
    if parts:
        kind = "rest" if final and own else "ended" if final else "begun" if own else "going on"
        yield src_file, number, place, kind, mark.join(parts)


def put_together(parts: DataFrame, mark: str) -> DataFrame:
    """Records that lie across shares, each at the place where it began. At most two parts per share come in."""
    begun = F.last(F.when(F.col("kind") == "begun", F.struct("share", "place")), ignorenulls=True)
    earlier = Window.orderBy("share", "place").rowsBetween(Window.unboundedPreceding, 0)
    # The texts stay out of this window over all shares.
    owners = parts.select("share", "place", begun.over(earlier).alias("owner"))
    joined = parts.join(owners, ["share", "place"]).groupBy("owner").agg(F.min("src_file").alias("src_file"), F.sort_array(F.collect_list(F.struct("share", "place", "text"))).alias("parts"))
    text = F.array_join("parts.text", mark)
    return joined.select("src_file", F.col("owner.share").alias("share"), F.col("owner.place").alias("place"), text.alias("text"), F.lit(False).alias("rest"))
