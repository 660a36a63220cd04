"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised and only those longer than a sequence are cut. The pieces are dealt
to partitions, and each partition packs its own by best-fit decreasing. A lower bound from
dual feasible functions certifies how many sequences a partition needs at least. A partition
that meets its bound is done but for its emptiest sequence; one with a gap keeps only nearly
full sequences. The documents of all others are exchanged between partitions and packed again.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendframe.llm.batches import text_values
from mendframe.sources.sinks import materialize

CACHED = 1_000_000
MARKS = {b",", b"."}
GROUP_PIECES = 50_000
# The first round deals any input to at least so many groups.
FIRST_GROUPS = 8
NEARLY_FULL = 0.98
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def token_ids(texts: list[bytes], tokenizer, known: dict[bytes, bytes]) -> list[bytes]:
    """The ids of each text as little-endian 32-bit integers.

    The tokenizer ignores case, drops white space and never joins characters across it, so each
    distinct run of other characters is encoded once and ``known`` keeps its ids between calls.
    """
    # Special tokens such as <|endoftext|> are only recognised as they are written.
    split = [(text if b"<|" in text else text.lower()).split() for text in texts]
    found = set().union(*split)
    # Words are looked up one by one: subtracting known.keys() would walk through all of them on every call.
    missing = {word for word in found if word not in known}
    if len(known) + len(missing) > CACHED:
        known.clear()
        missing = found
    # A mark after a letter is a token of its own, so such words need not be encoded again.
    marked = [word for word in missing if word[-1:] in MARKS and word[-2:-1].isalpha()]
    plain = [word for word in missing.difference(marked) | {word[:-1] for word in marked} | MARKS if word not in known]
    for at in range(0, len(plain), 10_000):
        words = plain[at : at + 10_000]
        encoded = tokenizer.encode([word.decode() for word in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(words) + 1))).tolist()
        known.update((word, ids[a:b]) for word, a, b in zip(words, ends, ends[1:], strict=False))
    known.update((word, known[word[:-1]] + known[word[-1:]]) for word in marked)
    return [b"".join(map(known.__getitem__, words)) for words in split]


def cut(ids: bytes, capacity: int) -> list[dict[str, int]]:
    size = 4 * capacity
    return [
        {"piece": i, "start": at // 4, "length": len(part := ids[at : at + size]) // 4, "ids_crc32": zlib.crc32(part)}
        for i, at in enumerate(range(0, len(ids), size))
    ]


def document_pieces(text: Column, tokenizer_path: str, capacity: int, end_id: int = 1) -> Column:
    """Each text's pieces of at most ``capacity`` tokens; ``end_id`` closes every text, also a null or empty one."""

    def start():
        tokenizer, known = _tokenizer(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        return lambda texts: [cut(ids + end, capacity) for ids in token_ids(texts, tokenizer, known)]

    return text_values(text, start, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing: each piece's sequence and offset, and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    open_rooms: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(open_rooms, (length, -1))
        if at < len(open_rooms):
            left, number = open_rooms.pop(at)
        else:
            left, number = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = number, capacity - left
        room[number] = left - length
        if room[number]:
            insort(open_rooms, (room[number], number))
    return sequence, offset, room


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs, the best of several dual feasible functions.

    For a threshold t, pieces over ``capacity - t`` count as full sequences and pieces under t
    as nothing; at t = 0 this is the plain sum of lengths.
    """
    ordered = np.sort(lengths)
    sums = np.concatenate(([0], np.cumsum(ordered)))
    half = capacity // 2
    cuts = np.unique(np.concatenate(([0], ordered[ordered <= half], capacity + 1 - ordered[ordered > capacity - half])))
    low, high = np.searchsorted(ordered, cuts), np.searchsorted(ordered, capacity - cuts, side="right")
    return int(np.max((len(ordered) - high) + -(-(sums[high] - sums[low]) // capacity), initial=0))


def pack_group(capacity: int):
    """Pack one group's pieces; ``final`` tells whose sequence need not meet other groups' pieces."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, capacity)
        left = np.array(room)
        if len(room) == lower_bound(lengths, capacity) and left.sum() < capacity:
            # No packing of these pieces needs fewer, and other groups' pieces could only fill the emptiest sequence.
            final = np.arange(len(room)) != left.argmax()
        else:
            final = left <= (1 - NEARLY_FULL) * capacity
        numbers = (table["group"][0].as_py() << 32) + np.arange(len(room))
        packed = table.drop_columns(["group"])
        for name, values in (("sequence_id", numbers[sequence]), ("offset", offset), ("final", final[sequence])):
            packed = packed.append_column(name, pa.array(values))
        return packed

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces (with a ``length`` of 1 to ``capacity``) with their ``sequence_id`` and ``offset``.

    Each round keeps the sequences that are nearly full or of a group that its lower bound certifies. The pieces of the
    others are dealt anew, to fewer groups, so that documents of different groups meet. This goes on
    until one group has packed all that is left, or a round no longer lowers the number of sequences.
    """
    numbered = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("final", T.BooleanType())]
    kind = T.StructType([*numbered.schema, *added])
    placed, count, sequences, packed, number = numbered, numbered.count(), None, [], 0
    while count:
        groups = max(-(-count // GROUP_PIECES), FIRST_GROUPS >> number, 1)
        group = F.pmod(F.xxhash64("_row", F.lit(number)), F.lit(groups)) + F.lit(number << 24)
        left = placed.select(numbered.columns).withColumn("group", group)
        done = materialize(left.groupBy("group").applyInArrow(pack_group(capacity), kind))
        # Every sequence has one piece at its start.
        begins, is_open = F.col("offset") == 0, ~F.col("final")
        now = done.agg(F.count_if(begins).alias("all"), F.count_if(is_open).alias("pieces"), F.count_if(is_open & begins).alias("open")).first()
        worse = sequences is not None and now.all > sequences
        if groups == 1 or (FIRST_GROUPS >> number <= 1 and sequences is not None and now.all >= sequences):
            packed.append(placed if worse else done)
            break
        packed.append(done.where("final"))
        placed, count, sequences, number = done.where(is_open), now.pieces, now.open, number + 1
    found = packed[0] if packed else numbered.selectExpr("*", "0L as sequence_id", "0L as offset", "true as final")
    for more in packed[1:]:
        found = found.unionByName(more)
    return found.drop("_row", "final")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """One row per piece of every document: its place in its document and in a sequence.

    Sequences hold at most ``capacity`` tokens without gaps from offset 0. Null and empty
    texts are one end token. Repeated rows are packed as often as they come.
    """
    found = docs.select("doc_id", F.explode(document_pieces(F.col("text"), tokenizer_path, capacity)).alias("p"))
    return pack_pieces(found.select("doc_id", "p.*"), capacity)
