"""Log-probabilities of whole texts under an n-gram model of the corpus.

The model is a weighted backoff automaton. Its states are the root and the known words; the
arc from word u over word v exists if the pair occurs in the training documents, and every
state has a failure arc to the root that carries the state's backoff weight. One traversal
from left to right carries the state and adds up the weights.

Neither the text nor the model has to fit into one place. Documents are dealt to blocks. Each
block sends the sorted keys of its own n-grams, with its training counts, to the part that
owns their key range; that part adds up the counts of all blocks and answers each block with
the totals in the order of its keys. So a block builds exactly the part of the automaton that
its texts can reach, with counts from the whole corpus, and a frequent word costs one entry
per block, not one per occurrence.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import slices, word_keys

# Stands for the end of a text, counted like a word.
END = np.uint64(0x5851F42D4C957F2D)
PAIR = np.uint64(0xD1342543DE82EF95)
# Bytes of text whose n-grams one key range answers for.
RANGE_BYTES = 8 << 20


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, an end token after each text included, and the tokens per text."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in slices(texts):
        words, own = word_keys([text.lower() for text in texts[a:b]])
        keys.append(np.insert(words, np.cumsum(own), END))
        counts.append(own + 1)
    return np.concatenate(keys), np.concatenate(counts)


def pair_keys(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A key per token for the pair that it ends; 0 for the first token of a text, which ends none."""
    pairs = np.zeros(len(tokens), np.uint64)
    pairs[1:] = (tokens[:-1] * PAIR) ^ (tokens[1:] >> np.uint64(7)) * END ^ tokens[1:]
    pairs[np.cumsum(counts) - counts] = 0
    return pairs


def block_texts(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    texts = [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]
    return texts, table["held_out"].to_numpy()


def ngrams(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Tokens per text, whether each text is held out, and the n-gram keys of order 1 and 2."""
    texts, held_out = block_texts(table)
    tokens, counts = token_keys(texts)
    return counts, held_out, tokens, [tokens, pair_keys(tokens, counts)]


def edges(parts: int) -> np.ndarray:
    """First keys of ``parts`` equal ranges of the 64-bit keys."""
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def packed(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, equal bytes side by side, so that the shuffle's compression shrinks them."""
    steps = np.diff(keys, prepend=np.zeros(1, np.uint64))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)
    return np.cumsum(steps, dtype=np.uint64)


def count_requests(parts: int):
    """Per block, order and key range: the block's distinct keys in order and their training counts."""

    def request(table: pa.Table) -> pa.Table:
        counts, held_out, _, orders = ngrams(table)
        train = np.repeat(~held_out, counts)
        rows, starts = [], edges(parts)
        for order, keys in enumerate(orders, 1):
            distinct, at = np.unique(keys, return_inverse=True)
            own = np.bincount(at[train], minlength=len(distinct)).astype("<u4")
            cuts = [*np.searchsorted(distinct, starts).tolist(), len(distinct)]
            rows += [
                {"part": part, "order": order, "block": table["block"][0].as_py(), "keys": packed(distinct[a:b] - starts[part]), "counts": own[a:b].tobytes()}
                for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            ]
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("order", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return request


TOTALS = "block long, `order` int, part long, counts binary, n_tokens long, n_types long"


def add_up(table: pa.Table) -> pa.Table:
    """Answer the requests of one key range: total counts per key, and the range's tokens and types."""
    keys = [unpacked(part) for part in table["keys"].to_pylist()]
    own = np.concatenate([np.frombuffer(part, "<u4") for part in table["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=own).astype("<u8") if len(own) else np.zeros(0, "<u8")
    answers = np.split(totals[at], np.cumsum([len(part) for part in keys])[:-1])
    n = len(table)
    return pa.table({
        "block": table["block"], "order": table["order"], "part": table["part"], "counts": pa.array([a.tobytes() for a in answers], pa.binary()),
        "n_tokens": pa.array([int(totals.sum())] * n, pa.int64()), "n_types": pa.array([int((totals > 0).sum())] * n, pa.int64()),
    })


class BackoffAutomaton:
    """The states and arcs that one block's texts can reach, as arrays of log10 weights.

    A word's probability without context is add-one smoothed, (c + 1) / (N + V + 1). After a
    known word u it is (c(uv) + m p(v)) / (c(u) + m): an arc where c(uv) > 0, else the failure
    arc's weight m / (c(u) + m) and the root's arc. Probabilities after any state sum to one.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, n_tokens: int, n_types: int, weight: float) -> None:
        self.total = n_tokens + n_types + 1
        self.weight = weight
        self.words, self.pairs = words, pairs

    def arcs(self, word_at: np.ndarray, pair_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: the weight of its root arc, of its state's failure arc, and of its own arc (NaN if absent)."""
        count = self.words[word_at]
        root = np.log10((count + 1) / self.total)
        fail = np.log10(self.weight / (count + self.weight))
        together = self.pairs[pair_at]
        before = np.concatenate((np.zeros(1), count[:-1]))
        own = np.log10((together + self.weight * (count + 1) / self.total) / (before + self.weight))
        return root, fail, np.where(together > 0, own, np.nan)


def traverse(root: list[float], fail: list[float], own: list[float]) -> float:
    """One pass over a text's arcs: take the state's arc for the next token, or fail to the root first."""
    score = backoff = 0.0
    for from_root, next_backoff, arc in zip(root, fail, own, strict=True):
        score += arc if arc == arc else backoff + from_root
        backoff = next_backoff
    return score


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def block_scores(weight: float):
    """Scores of one block's documents; ``weight`` is the automaton's."""

    return lambda docs, totals: score_block(docs, totals, weight)


def score_block(docs: pa.Table, totals: pa.Table, weight: float) -> pa.Table:
    if not len(docs):
        return pa.table({name: pa.array([], kind) for name, kind in (("doc_id", pa.int64()), ("held_out", pa.bool_()), *((n, pa.int64()) for n in ("n_tokens", "n_known", "train_tokens")), *((n, pa.float64()) for n in ("base_score", "score")))})
    counts, held_out, _, orders = ngrams(docs)
    answers = totals.sort_by([("order", "ascending"), ("part", "ascending")]).to_pylist()
    n_tokens, n_types = (sum(row[name] for row in answers if row["order"] == 1) for name in ("n_tokens", "n_types"))
    known = [np.frombuffer(b"".join(row["counts"] for row in answers if row["order"] == order), "<u8").astype(float) for order in (1, 2)]
    word_at, pair_at = (np.unique(keys, return_inverse=True)[1] for keys in orders)
    # Key 0 stands where a text begins and no pair ends.
    first = np.cumsum(counts) - counts
    automaton = BackoffAutomaton(*known, n_tokens, n_types, weight)
    root, fail, own = automaton.arcs(word_at, pair_at)
    own[first] = np.nan
    ends = np.cumsum(counts)
    score = [traverse(root[a:b].tolist(), fail[a:b].tolist(), own[a:b].tolist()) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": counts,
        "n_known": np.add.reduceat((known[0][word_at] > 0).astype(np.int64), first), "train_tokens": np.full(len(counts), n_tokens),
        "base_score": np.add.reduceat(root, first), "score": np.array(score),
    })


def score_documents(docs: DataFrame, folds: int = 7, held_out_fold: int = 2, weight: float = 300.0) -> DataFrame:
    """Per document its log10 probability (``score``), learnt from all documents but the held-out fold.

    A document is held out if the crc32 of its id as text leaves ``held_out_fold`` modulo
    ``folds``. ``base_score`` is the score without context, ``n_known`` counts tokens that occur
    in training documents. Null and empty texts consist of the end token. Rows without an id
    count as training rows. Without training documents every token has probability 1.

    Blocks number twice as many as the shuffle partitions, so they grow with a well-sized cluster
    job. Key ranges follow the amount of text, so that small inputs on many partitions send few
    messages. Words are compared by 64-bit keys. ``weight`` is the number of
    observations that a word's probability without context counts for after a known word.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    volume = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = max(1, -(-volume // RANGE_BYTES))
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("block")
    dealt = docs.select(block, "doc_id", F.coalesce(fold == held_out_fold, F.lit(False)).alias("held_out"), "text").repartition(parts, "block")
    requests = dealt.groupBy("block").applyInArrow(count_requests(ranges), "part long, `order` int, block long, keys binary, counts binary")
    totals = requests.groupBy("part", "order").applyInArrow(add_up, TOTALS)
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(block_scores(weight), SCORES)
