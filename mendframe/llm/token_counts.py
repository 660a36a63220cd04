"""Count each text's tokens without building its token ids.

A sentencepiece vocabulary in which no piece runs across the start of a word splits every
text into independent pre-tokens: blanks and the characters up to the next blank. Each
distinct pre-token is encoded once per worker; a text's count is the sum, over its
pre-tokens' frequencies, of frequency times pieces. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import text_values

PRE_TOKEN = re.compile(rb" +[^ ]*")
WORD_START = "▁"
CACHED = 500_000


@lru_cache(maxsize=1)
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any(WORD_START in piece.lstrip(WORD_START) for piece in map(model.id_to_piece, range(model.vocab_size()))):
        raise ValueError(f"{path}: pieces run across word starts, so texts cannot be split into pre-tokens")
    return model, {}


def count_texts(texts: list[bytes], model, pieces: dict[bytes, int]) -> list[int]:
    """Tokens per text. ``pieces`` keeps the counts of pre-tokens between calls."""
    # The model writes blanks as word starts, so a word start written out in a text is a blank to it.
    frequencies = [Counter(PRE_TOKEN.findall(b" " + text.replace(WORD_START.encode(), b" "))) if text else Counter() for text in texts]
    missing = list(set().union(*frequencies) - pieces.keys())
    if len(pieces) + len(missing) > CACHED:
        pieces.clear()
        missing = list(set().union(*frequencies))
    # The model puts a blank before what it encodes, so each pre-token gives up one of its own.
    pieces.update(zip(missing, map(len, model.encode([token[1:].decode() for token in missing])), strict=True))
    pieces[b" "] = 1
    return [sum(n * pieces[token] for token, n in found.items()) for found in frequencies]


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of each text, without begin or end tokens; 0 for a null or empty text."""

    def start():
        model, pieces = _model(model_path)
        return lambda texts: count_texts(texts, model, pieces)

    return text_values(text, start, "long")


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than ``limit`` tokens."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
