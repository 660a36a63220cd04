"""Propose regular expressions for the forms in which free texts of a field are written.

A text is cut into numbers, words, blanks and marks. Numbers, blanks and month names turn into classes, and
so do words, unless many of the field's texts share them. Texts that then look alike share a pattern.
Rare patterns are merged into wider ones, so that a field gets a few hundred patterns at most, whatever the
number of its texts. The patterns mean the same to Java and to Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.functions.patterns import MONTH, MONTH_NAMES
from mendframe.sources.sinks import materialize

# Letters of most scripts, without currency signs, dashes and other marks.
LETTERS = r"A-Za-z\xc0-\u1fff\u3040-\ud7ff"
# No repeated groups: Java would run out of stack on very long texts.
BLANKS = r"[\s\xa0]+"
NUMBER = r"\d[\d.,]*"
WORD = f"[{LETTERS}]+"
WORDS = rf"[{LETTERS}][{LETTERS}\s\xa0]*"
TOKEN = f"(?s){NUMBER}|{WORD}|{BLANKS}|."
PHRASE_TOKEN = f"(?s){NUMBER}|{WORDS}|{BLANKS}|."
# The widest patterns: texts without and with a digit.
NO_DIGIT, SOME_DIGIT = r"\D+", r"\D*\d[\s\S]*"


def _pattern(text: Column, token: str, words) -> Column:
    """The pattern of a text cut by ``token``; ``words`` turns a token of letters into its part of the pattern."""

    def part(found: Column) -> Column:
        return (
            F.when(found.rlike(r"^\d"), NUMBER)
            .when(found.rlike(f"^{BLANKS}$"), BLANKS)
            .when(found.rlike(f"^{WORD}"), words(found))
            .otherwise(F.regexp_replace(found, r"^([!-/:-@\[-`{-~])$", r"\\$1"))
        )

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(token), F.lit(0)), part), "")


def propose_patterns(
    texts: DataFrame, field: str = "field", text: str = "text", word_share: float = 0.05, least_share: float = 0.01
) -> DataFrame:
    """One row per ``field`` and ``pattern``, with the number of ``texts`` assigned to it and an ``example``.

    Each text is assigned to one pattern, which matches it from start to end. Words stay as they are if
    at least three of the field's texts and a share of ``word_share`` have them. A pattern with less than a share of
    ``least_share`` of the field's texts gives way to one in which any words may stand for its words,
    and if that is as rare, to one of two that only ask whether there is a digit. Null texts are left out;
    an empty text has the empty pattern.
    """
    counted = texts.where(F.col(text).isNotNull()).groupBy(F.col(field).alias("field"), F.col(text).alias("text")).agg(F.count("*").alias("texts"))
    # Equal texts are one row from here on.
    counted = materialize(counted)
    totals = counted.groupBy("field").agg(F.sum("texts").alias("total"))
    words = counted.select("field", "texts", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    shared = words.groupBy("field", "word").agg(F.sum("texts").alias("texts")).join(F.broadcast(totals), "field")
    # Few words can have such a share: a text's mean number of words over the share, for any number of texts.
    shared = shared.where((F.col("texts") >= 3) & (F.col("texts") >= word_share * F.col("total")))
    fields = totals.join(shared.groupBy("field").agg(F.collect_list("word").alias("shared")), "field", "left")

    def word(found: Column) -> Column:
        known = F.coalesce(F.array_contains(F.col("shared"), found), F.lit(False))
        return F.when(found.isin(*MONTH_NAMES), MONTH).when(known, found).otherwise(WORD)

    # One row per field, so this table is small.
    judged = counted.join(F.broadcast(fields), "field")
    any_text = F.when(F.col("text") == "", "").when(F.col("text").rlike(r"\d"), SOME_DIGIT).otherwise(NO_DIGIT)
    levels = [_pattern(F.col("text"), TOKEN, word), _pattern(F.col("text"), PHRASE_TOKEN, lambda _: F.lit(WORDS)), any_text]
    names = [f"level{i}" for i in range(len(levels))]
    left = judged.select("field", "total", "texts", F.col("text").alias("example"), *[level.alias(name) for level, name in zip(levels, names, strict=True)])
    kept = []
    for i, name in enumerate(names):
        # A pattern decides which wider one it belongs to, so what is left needs no look at single texts.
        left = left.groupBy("field", "total", *names[i:]).agg(F.sum("texts").alias("texts"), F.min("example").alias("example"))
        common = F.lit(name == names[-1]) | (F.col("texts") >= least_share * F.col("total"))
        kept.append(left.where(common).select("field", F.col(name).alias("pattern"), "texts", "example"))
        left = left.where(~common)
    found = reduce(DataFrame.unionByName, kept)
    return found.groupBy("field", "pattern").agg(F.sum("texts").alias("texts"), F.min("example").alias("example"))
