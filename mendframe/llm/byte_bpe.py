"""Byte-level BPE: encode texts to token ids and decode them again.

Pre-tokenisation runs without regular expressions. Each code point gets a class, each class
is a transition function of a small automaton, and an associative scan over those functions
gives the automaton's state at every position of a whole batch at once. Token boundaries
follow from states and classes; the slices between them feed a cached merge of byte pairs.

The boundaries are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import text_values

# Unicode's White_Space code points other than the plain blank.
WHITE_SPACE = [9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes. SHORT and LONG are apostrophes that open 's 't 'm 'd and 're 've 'll.
LETTER, NUMBER, BLANK, SPACE, OTHER, SHORT, LONG, END = range(8)
# States: what the last character leaves open.
FRESH, JOINS, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT = range(7)


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH}.get(state, IN_LETTERS)
    if kind in (SHORT, LONG) and state not in (JOINS, IN_OTHERS):
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return {NUMBER: IN_NUMBERS, BLANK: JOINS, SPACE: FRESH, END: FRESH}.get(kind, IN_OTHERS)


def _begins(state: int, kind: int) -> bool:
    """Whether a character other than white space begins a token after ``state``."""
    if kind == LETTER:
        return state not in (JOINS, IN_LETTERS, ONE_LEFT, TWO_LEFT)
    return state not in (JOINS, IN_NUMBERS if kind == NUMBER else IN_OTHERS)


def _transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the class functions: the function of each class, products, and values."""
    states = range(7)
    functions = [tuple(states)] + [tuple(_next_state(s, kind) for s in states) for kind in range(8)]
    functions = list(dict.fromkeys(functions))
    index = {f: i for i, f in enumerate(functions)}
    for f in functions:
        for g in tuple(functions):
            for product in (tuple(g[f[s]] for s in states), tuple(f[g[s]] for s in states)):
                if product not in index:
                    index[product] = len(functions)
                    functions.append(product)
    of_class = [index[tuple(_next_state(s, kind) for s in states)] for kind in range(8)]
    products = [[index[tuple(g[f[s]] for s in states)] for g in functions] for f in functions]
    return np.array(of_class, np.uint8), np.array(products, np.uint8), np.array(functions, np.uint8)


OF_CLASS, PRODUCTS, VALUES = _transition_tables()
LONG_PIECE = 48
NO_PAIR = np.iinfo(np.int64).max
CACHED = 300_000
BEGINS = np.array([[_begins(s, kind) for kind in range(8)] for s in range(7)])


def scan(functions: np.ndarray) -> np.ndarray:
    """The composition of all functions up to each position, by a blocked associative scan."""
    if len(functions) < 64:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = PRODUCTS[out[i - 1], out[i]]
        return out
    width = int(len(functions) ** 0.5)
    rows = -(-len(functions) // width)
    padded = np.zeros(rows * width, np.uint8)
    padded[: len(functions)] = functions
    steps = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):
        steps[i] = PRODUCTS[steps[i - 1], steps[i]]
    before = np.concatenate((np.zeros(1, np.uint8), scan(steps[-1])[:-1]))
    return PRODUCTS[before, steps].T.reshape(-1)[: len(functions)]


@lru_cache(maxsize=1)
def _code_point_classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            table[code] = LETTER if category == "L" else NUMBER
    table[WHITE_SPACE] = SPACE
    table[32] = BLANK
    return table


def boundaries(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts as one byte string, where its tokens start, and the first token of each text.

    Texts are parted by a line feed, which is a slice of its own and belongs to no text.
    """
    joined = b"\n".join([*texts, b""])
    raw = np.frombuffer(joined, np.uint8)
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    codes = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
    kinds = _code_point_classes()[codes]
    parted = np.searchsorted(at, np.cumsum([len(text) + 1 for text in texts]) - 1)
    kinds[parted] = END
    quotes = np.flatnonzero(codes == 39)
    quotes = quotes[quotes + 2 < len(codes)]
    second, third = codes[quotes + 1], codes[quotes + 2]
    kinds[quotes[np.isin(second, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quotes[np.any([(second == a) & (third == b) for a, b in pairs], axis=0)]] = LONG

    states = VALUES[scan(OF_CLASS[kinds]), FRESH]
    before = np.concatenate((np.array([FRESH], np.uint8), states[:-1]))
    white = (kinds == BLANK) | (kinds == SPACE)
    after_white = np.concatenate(([False], white[:-1]))
    last_white = np.concatenate((~white[1:] & (kinds[1:] != END), [False]))
    begins = np.where(white, ~after_white | last_white, BEGINS[before, kinds])
    begins[parted] = True
    begins[parted[:-1] + 1] = True
    starts = np.flatnonzero(begins)
    return joined, at[starts], np.searchsorted(starts, np.concatenate(([0], parted[:-1] + 1)))


class PairMerger:
    """Merges byte pairs of many pieces at once.

    Ids are ranks, so a pair of neighbours that forms a token is looked up by its two ids. In
    each round every piece merges its pair of lowest rank, the leftmost on ties, until no
    piece has neighbours that form a token.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        # The ids of a piece as 32-bit integers in one byte string, which joins fast and takes little room.
        self.known: dict[bytes, bytes] = {}
        splits = [(token[:i], token[i:], rank) for token, rank in ranks.items() for i in range(1, len(token))]
        pairs = sorted((ranks[a] << 32 | ranks[b], rank) for a, b, rank in splits if a in ranks and b in ranks)
        self.pairs, self.pair_ranks = np.array([*pairs, (NO_PAIR, NO_PAIR)], np.int64).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left << 32 | right
        at = np.searchsorted(self.pairs, codes)
        return np.where(self.pairs[np.minimum(at, len(self.pairs) - 1)] == codes, self.pair_ranks[np.minimum(at, len(self.pairs) - 1)], NO_PAIR)

    def learn(self, pieces: set[bytes]) -> None:
        """Make sure that ``known`` holds the ids of all these pieces; it is emptied first when it grows too large."""
        missing = pieces - self.known.keys()
        if len(self.known) + len(missing) > CACHED:
            self.known.clear()
            missing = pieces
        rest: dict[int, list[bytes]] = {}
        for piece in missing:
            if piece in self.ranks:
                self.known[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                self.known[piece] = np.array(merge_long(piece, self.ranks), "<i4").tobytes()
            else:
                rest.setdefault(len(piece), []).append(piece)
        for same in rest.values():
            self.merge(same)

    def merge(self, pieces: list[bytes]) -> None:
        """Pieces of one length: one column per remaining part."""
        rows = np.arange(len(pieces))
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = lowest == NO_PAIR
            found, width = ids[done].astype("<i4").tobytes(), 4 * ids.shape[1]
            self.known.update((pieces[row], found[i * width : (i + 1) * width]) for i, row in enumerate(rows[done].tolist()))
            rows, ids, ranks, at, lowest = rows[~done], ids[~done], ranks[~done], at[~done], lowest[~done]
            if not len(rows):
                break
            line = np.arange(len(rows))
            ids[line, at] = lowest
            columns = np.arange(ids.shape[1])
            ids = ids[columns != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), -1)
            if ranks.shape[1]:
                left, right = at > 0, at < ranks.shape[1]
                ranks[line[left], at[left] - 1] = self.rank(ids[line[left], at[left] - 1], ids[line[left], at[left]])
                ranks[line[right], at[right]] = self.rank(ids[line[right], at[right]], ids[line[right], at[right] + 1])


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece, from a queue of pairs: the cost does not grow with the square of its length."""
    ends = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    queue = [(rank, i, i + 2) for i in range(len(piece) - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, left, end = heapq.heappop(queue)
        middle = ends[left]
        if not left < middle < end or ends[middle] != end:
            continue
        ends[left], ends[middle] = end, -1
        if end < len(piece):
            before[end] = left
            if (rank := ranks.get(piece[left : ends[end]])) is not None:
                heapq.heappush(queue, (rank, left, ends[end]))
        if left and (rank := ranks.get(piece[before[left] : end])) is not None:
            heapq.heappush(queue, (rank, before[left], end))
    found, i = [], 0
    while i < len(piece):
        found.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return found


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token per line, base64 text and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each id."""
    return {rank: token for token, rank in read_ranks(path).items()}


@lru_cache(maxsize=2)
def _merger(path: str) -> PairMerger:
    return PairMerger(read_ranks(path))


def encode_texts(texts: list[bytes], merger: PairMerger) -> list[np.ndarray]:
    """The ids of each text."""
    joined, starts, firsts = boundaries(texts)
    cuts = [*starts.tolist(), len(joined)]
    pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    bounds = [*firsts.tolist(), len(pieces)]
    merger.learn(set(pieces))
    ids = list(map(merger.known.__getitem__, pieces))
    # The last slice before the next text is the parting line feed.
    return [np.frombuffer(b"".join(ids[a : b - 1]), "<i4") for a, b in zip(bounds, bounds[1:], strict=False)]


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of each text, ``array<int>``; a null or empty text has none.

    ``ranks_path`` names a rank file that every worker can read.
    """

    def start():
        merger = _merger(ranks_path)
        return lambda texts: encode_texts(texts, merger)

    return text_values(text, start, "array<int>")


def encode_with_offsets(text: Column, ranks_path: str) -> Column:
    """Like ``encode``, as a struct of ``ids`` and ``offsets``: the byte at which each token begins in the text."""

    def start():
        merger = _merger(ranks_path)

        def tokens(texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
            ids = encode_texts(texts, merger)
            lengths = [merger.lengths[row] for row in ids]
            return ids, [np.cumsum(row, dtype=np.int32) - row for row in lengths]

        return tokens

    return text_values(text, start, "struct<ids: array<int>, offsets: array<int>>")


def span_bytes(ids: np.ndarray, offsets: np.ndarray, first: int, end: int, tokens: dict[int, bytes]) -> bytes:
    """The text's bytes from ``first`` up to ``end``; the offsets find the tokens that touch them, and only those are decoded."""
    a, b = max(np.searchsorted(offsets, first, "right") - 1, 0), np.searchsorted(offsets, end)
    if a >= b:
        return b""
    return b"".join(map(tokens.__getitem__, ids[a:b].tolist()))[first - offsets[a] : end - offsets[a]]


def decode_span(tokens: Column, first: Column, end: Column, ranks_path: str) -> Column:
    """The text's bytes from ``first`` up to ``end``, from ``encode_with_offsets``; only tokens that touch them are decoded."""

    def run(batches):
        names = _token_bytes(ranks_path)
        for ids, offsets, firsts, ends in batches:
            spans = zip(ids, offsets, firsts.to_pylist(), ends.to_pylist(), strict=True)
            yield pa.array([span_bytes(i.values.to_numpy(), o.values.to_numpy(), a, b, names) for i, o, a, b in spans], pa.binary())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary").asNondeterministic()(tokens["ids"], tokens["offsets"], first, end)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that the ids stand for."""

    def run(batches):
        tokens = _token_bytes(ranks_path)
        for batch in batches:
            # One text's ids at a time become Python objects.
            rows = (batch[i].values.to_pylist() for i in range(len(batch)))
            yield pa.array([b"".join(map(tokens.__getitem__, row)) for row in rows], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary").asNondeterministic()(ids)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its token count and digests of its ids and of the bytes decoded from them.

    One worker encodes a text, decodes the whole of it by its offsets and hashes both, so that no
    ids travel. A null text counts as an empty one, repeated rows each get their result, and only
    ``doc_id`` and ``text`` are read, whatever other columns are called.
    """

    def start():
        merger, tokens = _merger(ranks_path), _token_bytes(ranks_path)
        names = {i: str(i) for i in tokens}

        def digests(texts: list[bytes]) -> tuple[list[int], list[str], list[str]]:
            counts, of_ids, of_bytes = [], [], []
            for text, ids in zip(texts, encode_texts(texts, merger), strict=True):
                lengths = merger.lengths[ids]
                decoded = span_bytes(ids, np.cumsum(lengths) - lengths, 0, len(text), tokens)
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(decoded).hexdigest())
            return counts, of_ids, of_bytes

        return digests

    found = text_values(F.col("text"), start, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
