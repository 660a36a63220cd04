"""Text patterns for the film-record fields, and their translation to Java regex.

The patterns are written in the familiar Python/PCRE notation. Spark evaluates
regular expressions with ``java.util.regex``, whose ``\\s`` matches only ASCII
white space; ``java_regex`` widens it to every Unicode white-space character so
that no-break spaces and similar blanks in scraped text count as blanks.
"""

from __future__ import annotations

# Any Unicode white space, in Java regex syntax.
UNICODE_BLANK = r"[\p{IsWhite_Space}]"


def java_regex(pattern: str, flags: str = "") -> str:
    """Return ``pattern`` with ``\\s`` widened to Unicode white space and ``flags`` prefixed.

    ``flags`` holds inline flag letters, e.g. ``"i"`` (ignore case) or ``"s"``
    (``.`` also matches line breaks).
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            out.append(UNICODE_BLANK if nxt == "s" else ch + nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    prefix = f"(?{flags})" if flags else ""
    return prefix + "".join(out)


# Film-record patterns. Their exact text decides which values parse, so they are
# kept here together, in the order the cleaning steps apply them.
IMDB_ID = r"tt\d{7}"                                   # an imdb title id: tt plus seven digits
MONEY_WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"            # "$12.5 million", "$1 billon"; matched ignoring case
MONEY_DIGITS = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"  # "$1,234,567"; matched ignoring case
MONEY_RANGE = r"\$.*[-—–](?![a-z])"                     # "$10–12 million": from the first $ to the last dash
CITATION = r"\[\d+\]\s*"                                # footnote markers such as "[3] "
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"
DATE_MONTH_DAY_YEAR = MONTH + r"\s[123]\d,\s\d{4}"     # "July 11, 1990"
DATE_NUMERIC = r"\d{4}.[01]\d.[0123]\d"                 # "1990-07-04", "1990/07/04"
DATE_MONTH_YEAR = MONTH + r"\s\d{4}"                    # "July 1990"
DATE_YEAR = r"\d{4}"                                    # "1990"
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"       # hours and minutes, or minutes; case-sensitive
PLAIN_MINUTES = r"^\d*\s*m"                             # starts with a number of minutes; ignoring case

# Alternate-title keys folded into one map (exact spellings; the hyphenated
# McCune-Reischauer is the one listed).
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul",
    "Hebrew", "Hepburn", "Japanese", "Literally", "Mandarin", "McCune-Reischauer",
    "Original title", "Polish", "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)
