"""BPE encoding and decoding with a vocabulary in the JSON format of byte-level tokenizers.

A word is held as one contiguous array of part boundaries and, beside it, the merge rank of
each pair of neighbouring parts. The lowest rank is found by scanning the array, its inner
boundary is deleted and the ranks on either side are looked up again, until no pair can
merge. Words are short, so scanning beats keeping a queue; a long word (a line of base64, a
text without blanks) goes through a queue instead. Each distinct word is merged once per
worker and kept while there is room.

Special tokens written out in a text become those tokens, as is the default of such
vocabularies. A null text counts as an empty one, which has no tokens; repeated rows each get
their result, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import text_values

# How byte-level vocabularies of this format cut a text into words: L, N and S stand for letters, numbers and white space.
WORDS = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Bytes that the vocabulary file writes as the character of the same number.
PRINTABLE = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]

BEYOND_FIRST_PLANE = re.compile("[\U00010000-\U0010ffff]")
NEVER = 1 << 40
LONG_WORD = 256
CACHED_WORDS = 400_000


def byte_of_character() -> dict[str, int]:
    """The byte that each character of the vocabulary file stands for; the others follow from 256 on, in order."""
    rest = [b for b in range(256) if b not in set(PRINTABLE)]
    return {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_pattern(last: int) -> re.Pattern[str]:
    """``WORDS`` for texts of code points up to ``last``, letters and numbers written as ranges."""
    kinds = "".join(unicodedata.category(chr(code))[0] for code in range(last + 1))
    ranges = {k: "".join(f"{chr(m.start())}-{chr(m.end() - 1)}" for m in re.finditer(f"{k}+", kinds)) for k in "LN"}
    return re.compile(WORDS.format(S=WHITE_SPACE, **ranges))


class Vocabulary(dict):
    """Encodes words to ids and ids to bytes. As a dictionary it keeps the ids of words met so far, as 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges") and spec["normalizer"] is None
        split = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
        if not plain or not split or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        bytes_of = byte_of_character()

        def raw(token: str) -> bytes:
            return bytes(map(bytes_of.__getitem__, token)) if all(c in bytes_of for c in token) else token.encode()

        # Ids are kept as little-endian 32-bit integers, ready to be joined.
        self.ids = {raw(token): i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        # Of all ways to part a token, only the one it was learnt by is ever left when its rank comes up, so its bytes tell the pair.
        self.ranks = {raw(left) + raw(right): rank for rank, (left, right) in enumerate(pairs)}
        self.special = {token["content"]: token["id"].to_bytes(4, "little") for token in added}
        self.tokens = {i: raw(token) for token, i in [*model["vocab"].items(), *((token["content"], token["id"]) for token in added)]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.parting = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        # A pattern without the many ranges beyond the first plane is three times as fast, and nearly all texts can use it.
        self.words, self.all_words = word_pattern(0xFFFF), word_pattern(sys.maxunicode)

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        bounds = self.merge(raw) if len(raw) <= LONG_WORD else self.merge_long(raw)
        found = b"".join([self.ids[raw[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)])
        if len(raw) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def merge(self, word: bytes) -> list[int]:
        """The boundaries of the word's tokens, both ends included."""

        rank = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [rank(word[i : i + 2], NEVER) for i in range(len(word) - 1)]
        while ranks and (lowest := min(ranks)) < NEVER:
            at = ranks.index(lowest)
            del bounds[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(word[bounds[at - 1] : bounds[at + 1]], NEVER)
            if at < len(ranks):
                ranks[at] = rank(word[bounds[at] : bounds[at + 2]], NEVER)
        return bounds

    def merge_long(self, word: bytes) -> list[int]:
        """The same boundaries from a queue of pairs, whose cost grows little faster than the word."""
        end = {i: i + 1 for i in range(len(word))}
        start = {i + 1: i for i in range(len(word))}
        queue: list[tuple[int, int, int, int]] = []

        def offer(a: int | None, b: int | None) -> None:
            if a in end and b in end and (rank := self.ranks.get(word[a : end[b]])) is not None:
                heapq.heappush(queue, (rank, a, b, end[b]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, c = heapq.heappop(queue)
            # A pair is stale once either part has merged with another.
            if end.get(a) != b or end.get(b) != c:
                continue
            del end[b], start[b]
            end[a], start[c] = c, a
            offer(start.get(a), a)
            offer(a, c)
        return [*sorted(end), len(word)]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        parts = self.parting.split(text) if self.parting else [text]
        words = self.all_words if BEYOND_FIRST_PLANE.search(text) else self.words
        # Every second part is a special token.
        return b"".join(
            self.special[part] if i % 2 else b"".join(map(self.__getitem__, words.findall(part))) for i, part in enumerate(parts)
        )

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of each text, ``array<int>``. ``path`` names a vocabulary file that every worker can read."""

    def start():
        known = vocabulary(path)
        return lambda texts: [np.frombuffer(known.encode(text.decode()), "<i4") for text in texts]

    return text_values(text, start, "array<int>")


def decode(ids: Column, path: str) -> Column:
    """The text of each array of token ids, special tokens written out; null stays null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(path)
        for batch in batches:
            rows = (batch[i].values for i in range(len(batch)))
            yield pa.array([None if row is None else known.decode(row.to_numpy(zero_copy_only=False)) for row in rows], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: ``n_tokens`` and SHA-256 digests of its ids and of the text decoded from them.

    Encoding, decoding and hashing share a worker, so that no ids travel. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """

    def start():
        known = vocabulary(path)

        def digests(texts: list[bytes]) -> tuple[list[int], list[str], list[str]]:
            counts, of_ids, of_texts = [], [], []
            for text in texts:
                ids = known.encode(text.decode())
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_texts.append(hashlib.sha256(known.decode(np.frombuffer(ids, "<u4")).encode()).hexdigest())
            return counts, of_ids, of_texts

        return digests

    found = text_values(F.col("text"), start, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
