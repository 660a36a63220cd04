"""Run functions over whole texts in bounded Arrow batches.

Every text operator of this package follows one pattern: a function takes a list of
UTF-8 texts and returns one value (or one struct) per text. Spark sends the text column
in batches of bounded size; a batch is cut again here so that the arrays built from it
stay small, however long single texts are. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

TextFunction = Callable[[list[bytes]], Sequence[Any]]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``limit`` bytes; a longer text is alone in its range."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def text_values(column: Column, start: Callable[[], TextFunction], returns: str) -> Column:
    """One value per text. ``start`` runs once per task and gives the function for its texts.

    ``returns`` is a DDL type. For a struct the function returns one sequence per field, otherwise one sequence.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            texts = [text or b"" for text in batch.cast(pa.binary()).to_pylist()]
            parts = []
            for a, b in slices(texts):
                found = function(texts[a:b])
                if not pa.types.is_struct(kind):
                    parts.append(pa.array(found, kind))
                else:
                    fields = [pa.array(values, kind.field(i).type) for i, values in enumerate(found)]
                    parts.append(pa.StructArray.from_arrays(fields, fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Marked as non-deterministic so that the optimizer never evaluates it twice for one row.
    return F.arrow_udf(run, returns).asNondeterministic()(column.cast("string"))


class WorkerCache(dict):
    """Values computed once per distinct key; emptied when it holds ``limit`` keys, so memory stays bounded."""

    def __init__(self, compute: Callable[[bytes], Any], limit: int = 250_000) -> None:
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: bytes) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_keys(texts: list[bytes], blanks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key per word of all texts, and each text's number of words.

    Words are runs of bytes outside ``blanks`` (a table of 256 flags that must hold the line feed).
    All words are hashed at once: a polynomial's prefix sums give the value of any slice.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    up, down = _powers(len(raw))
    inside = np.concatenate(([False], ~blanks[raw]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)))
    keys = mix((sums[ends] - sums[starts]) * down[starts])
    limits = np.cumsum([len(text) + 1 for text in texts])
    return keys, np.diff(np.searchsorted(starts, limits), prepend=0)
