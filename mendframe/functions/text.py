"""Column functions that parse free text: money amounts, dates, durations and ids.

Every function maps a ``Column`` to a ``Column`` built from native Spark
expressions, so the parsing runs inside whole-stage code generation with no
Python in the hot path. A value that cannot be parsed becomes ``NULL`` rather
than failing the job, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendframe.functions import patterns as P

_MONEY_RANGE = P.java_regex(P.MONEY_RANGE, "s")
_CITATION = P.java_regex(P.CITATION)
_MONEY_WORD = P.java_regex(P.MONEY_WORD, "i")
_MONEY_DIGITS = P.java_regex(P.MONEY_DIGITS, "i")
_MONEY_EITHER = P.java_regex(f"(?:{P.MONEY_WORD}|{P.MONEY_DIGITS})", "i")
_DATE_ANY = P.java_regex(
    f"(?:{P.DATE_MONTH_DAY_YEAR}|{P.DATE_NUMERIC}|{P.DATE_MONTH_YEAR}|{P.DATE_YEAR})", "s"
)
_DURATION = P.java_regex(P.DURATION)
_PLAIN_MINUTES = P.java_regex(P.PLAIN_MINUTES, "i")
_BLANKS = P.UNICODE_BLANK + "+"


def join_text(values: Column, sep: str) -> Column:
    """Join an ``array<string>`` with ``sep``; ``NULL`` stays ``NULL``."""
    return F.array_join(values, sep)


def extract_imdb_id(link: Column) -> Column:
    """First ``tt`` plus seven digits in ``link``, else ``NULL`` (eight digits are cut to seven)."""
    return F.regexp_substr(link, F.lit(P.java_regex(P.IMDB_ID)))


def matches(text: Column, java_pattern: str) -> Column:
    """True where ``java_pattern`` occurs anywhere in ``text``."""
    return text.rlike(java_pattern)


def money_word_found(text: Column) -> Column:
    """True where a word-form amount ("$1.5 million") occurs, ignoring case."""
    return matches(text, _MONEY_WORD)


def money_digits_found(text: Column) -> Column:
    """True where a digit-form amount ("$1,234,567") occurs, ignoring case."""
    return matches(text, _MONEY_DIGITS)


def collapse_money_range(text: Column) -> Column:
    """Replace a range's span, from the first ``$`` to the last dash not before a letter, with ``$``.

    The upper end of "$10–12 million" survives as "$12 million".
    """
    return F.regexp_replace(text, _MONEY_RANGE, "\\$")


def strip_citations(text: Column) -> Column:
    """Delete footnote markers such as ``[3]`` and the blanks after them."""
    return F.regexp_replace(text, _CITATION, "")


def money_token(text: Column) -> Column:
    """Leftmost word-form or digit-form amount in ``text``; the word form wins at one position."""
    return F.regexp_substr(text, F.lit(_MONEY_EITHER))


def money_value(token: Column) -> Column:
    """Dollar value of a token from ``money_token``.

    A word-form token gives its number times a million or a billion. A
    digit-form token drops ``$`` and commas and reads the rest as a decimal,
    so "$1.234" is 1.234; a token that still does not read as a number is ``NULL``.
    """
    is_word = token.rlike("(?i)illi?on$")
    word_number = F.regexp_replace(token, r"[$a-zA-Z\p{IsWhite_Space}]", "").try_cast("double")
    scale = F.when(F.lower(token).contains("b"), F.lit(1e9)).otherwise(F.lit(1e6))
    digits_number = F.regexp_replace(token, r"[$,\p{IsWhite_Space}]", "").try_cast("double")
    return F.when(is_word, word_number * scale).otherwise(digits_number)


def parse_box_office(raw: Column) -> Column:
    """Dollar amount from a box-office value held as ``array<string>`` pieces."""
    text = collapse_money_range(join_text(raw, ""))
    return money_value(money_token(text))


def parse_budget(raw: Column) -> Column:
    """Dollar amount from a budget value; pieces join with a blank and citations go."""
    text = strip_citations(collapse_money_range(join_text(raw, " ")))
    return money_value(money_token(text))


def date_token(text: Column) -> Column:
    """Leftmost date-like token: "Month D, YYYY", "YYYY-MM-DD" (any separators), "Month YYYY" or "YYYY".

    Matching is case-sensitive; at one position the forms are tried in that order.
    """
    return F.regexp_substr(text, F.lit(_DATE_ANY))


def date_value(token: Column) -> Column:
    """Date of a token from ``date_token``; a missing day or month is 1, an impossible date ``NULL``."""
    tok = F.regexp_replace(token, _BLANKS, " ")
    first = F.substring(tok, 1, 1)
    starts_with_month = first.rlike("[A-Z]")
    month_day_year = F.try_to_date(tok, "MMMM d, yyyy")
    month_year = F.try_to_date(tok, "MMMM yyyy")
    numeric = F.try_to_date(
        F.concat_ws("-", F.substring(tok, 1, 4), F.substring(tok, 6, 2), F.substring(tok, 9, 2)),
        "yyyy-MM-dd",
    )
    year_only = F.try_to_date(tok, "yyyy")
    parsed = (
        F.when(token.isNull(), F.lit(None))
        .when(starts_with_month & tok.contains(","), month_day_year)
        .when(starts_with_month, month_year)
        .when(F.length(tok) == 10, numeric)
        .otherwise(year_only)
    )
    # Year 0 does not exist in the calendar that callers in Python and pandas use.
    return F.when(F.year(parsed) >= 1, parsed)


def parse_release_date(raw: Column) -> Column:
    """Release date from a value held as ``array<string>`` pieces joined with no separator."""
    return date_value(date_token(join_text(raw, "")))


def parse_running_time(raw: Column) -> Column:
    """Minutes from a running-time value held as ``array<string>`` pieces.

    The leftmost of "<h> hours <m>" or "<m> m" decides: the minutes form wins
    when its number is not 0, else ``60 * h + m``. Text with no match is 0; a
    ``NULL`` value stays ``NULL``.
    """
    text = join_text(raw, "")

    def group(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, _DURATION, i).try_cast("double"), F.lit(0.0))

    hours, minutes, only_minutes = group(1), group(2), group(3)
    value = F.when(only_minutes == 0, hours * 60 + minutes).otherwise(only_minutes)
    return F.when(text.isNotNull(), value)


def starts_with_minutes(text: Column) -> Column:
    """True where ``text`` starts with optional digits, optional blanks, then ``m`` or ``M``."""
    return matches(text, _PLAIN_MINUTES)
