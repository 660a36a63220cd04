"""Rule counts and a likelihood-ratio filter that keeps documents like trusted ones.

Two multinomials over hashed byte trigrams are counted: one over all documents, one over
documents labelled good. A document's score is the mean log ratio of the two over its
trigrams, so length does not matter, and a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import slices, text_values

BUCKETS = 1 << 15
SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))

RULES = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, llr: double>"


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams, and each text's number of them; texts under three bytes have none."""
    raw = np.frombuffer(b"".join(texts) + b"\0\0", np.uint8).astype(np.uint32)
    codes = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    buckets = ((codes * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32)
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    # Trigrams that run into the next text belong to none.
    own = np.ones(len(buckets), bool)
    for back in (1, 2):
        own[(ends - back)[sizes >= back]] = False
    return buckets[own], np.maximum(sizes - 2, 0)


def trigram_counts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Per trigram bucket: how often it occurs in all documents (``raw``) and in trusted ones (``trusted``).

    Each task sends at most one row per bucket, so what is shuffled does not depend on text size.
    """
    marked = docs.join(F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts = [text or b"" for text in batch.column(0).cast(pa.binary()).to_pylist()]
            good = np.array(batch.column(1).fill_null(False).to_pylist(), bool)
            for a, b in slices(texts):
                buckets, sizes = trigrams(texts[a:b])
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[np.repeat(good[a:b], sizes)], minlength=BUCKETS)
        at = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(totals[0][at]), pa.array(totals[1][at])], ["bucket", "raw", "trusted"])

    counted = marked.select("text", "trusted").mapInArrow(count, "bucket int, raw long, trusted long")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log P(trusted) - log P(raw) per bucket, add-one smoothed; zeros if no document is trusted.

    At most ``BUCKETS`` rows reach the Spark driver.
    """
    totals = np.zeros((2, BUCKETS))
    for row in counts.collect():
        totals[:, row.bucket] = row.raw, row.trusted
    if not totals[1].sum():
        return np.zeros(BUCKETS, np.float32)
    shares = (totals + 1) / (totals.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more, the first one included."""
    if len(words) < 4:
        return 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    numbers: dict[tuple, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in windows), np.int64, len(windows))
    twice = np.bincount(ids)[ids] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= twice
    return int(covered.sum())


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    code_points = sum(map(len, words)) - len(text.translate(None, CODE_POINT_STARTS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(words), code_points, len(text.translate(None, NOT_SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


# Every byte but those that continue a code point.
CODE_POINT_STARTS = bytes(b for b in range(256) if b & 0xC0 != 0x80)


def text_rules(text: Column, ratios: np.ndarray) -> Column:
    """Rule counts and the mean log ratio of each text, as a struct; all zero for a null or empty text."""

    def start():
        def judge(texts: list[bytes]):
            buckets, sizes = trigrams(texts)
            sums = np.concatenate(([0.0], np.cumsum(ratios[buckets], dtype=np.float64)))
            ends = np.cumsum(sizes)
            means = (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)
            return [*zip(*map(rule_counts, texts), strict=True), means]

        return judge

    return text_values(text, start, RULES)


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = -0.5, trusted: int = 20_000, min_words: int = 50) -> Column:
    """A struct column for ``docs``: each text's rule counts, ``llr``, ``base_failed`` and ``kept``.

    ``labels`` (``doc_id``, ``quality``) names trusted documents; a sample of at most
    ``trusted`` of them, drawn by hash, fits the target counts. The raw counts cover every
    document. A text fails the rules if it has fewer than ``min_words`` words or if over half
    of them stand in repeated three-word windows; of the others those with a mean log ratio
    of at least ``threshold`` are kept. Null and empty texts fail. Without trusted documents
    every ratio is 0.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    sample = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted)
    ratios = log_ratios(trigram_counts(docs.select("doc_id", "text"), sample))

    def verdict(rule: Column) -> Column:
        failed = (rule.n_words < min_words) | (100 * rule.n_repeat_words > 50 * rule.n_words)
        counts = [rule[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "llr")]
        return F.struct(*counts, failed.alias("base_failed"), (~failed & (rule.llr >= threshold)).alias("kept"))

    # The lambda binds the counts, so that each text is read once for all fields.
    return F.transform(F.array(text_rules(F.col("text"), ratios)), verdict)[0]
