"""Find licence notices in texts by matching them against whole licence texts and usual notices.

All templates share one suffix automaton over their words: the notices that name a licence, and
the licence texts in ``license_texts``, whole and by paragraph. A text is streamed through it:
at each word the automaton's state gives the longest template passage that ends there.
Long matches of one template are chained where both orders agree. A chain is reported if it
covers enough of the template's words and also those that tell the licence from the others: its
name in a notice, or a passage that stands in no other licence's text. Fixed phrases
such as "mit license" are counted wherever their words stand next to each other.
"""

from __future__ import annotations

import pkgutil
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.llm.batches import text_values

# Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence names by label, each with what may follow it in a notice.
NAMES = [
    ("mit", "MIT License", ""),
    ("mit", "Expat License", ""),
    ("apache", "Apache License", ", Version 2.0"),
    ("apache", "Apache 2.0", " License"),
    ("gpl", "GNU General Public License", ", version 2"),
    ("gpl", "GNU General Public License", ", version 3"),
    ("gpl", "GNU GPL", " version 3"),
    ("lgpl", "GNU Lesser General Public License", ", version 3"),
    ("lgpl", "GNU Lesser General Public License", ", version 2.1"),
    ("lgpl", "GNU Library General Public License", ", version 2"),
    ("lgpl", "GNU LGPL", " version 3"),
    ("agpl", "GNU Affero General Public License", ", version 3"),
    ("agpl", "GNU AGPL", " version 3"),
    ("gfdl", "GNU Free Documentation License", ", Version 1.3"),
    ("mpl", "Mozilla Public License", ", Version 2.0"),
    ("mpl", "Mozilla Public License", ", Version 1.1"),
    ("epl", "Eclipse Public License", ", Version 2.0"),
    ("epl", "Eclipse Public License", ", Version 1.0"),
    ("bsd", "BSD License", ""),
    ("bsd", "BSD 2-Clause", " License"),
    ("bsd", "BSD 3-Clause", " License"),
    ("bsd", "2-Clause BSD", " License"),
    ("bsd", "3-Clause BSD", " License"),
    ("isc", "ISC License", ""),
    ("zlib", "zlib License", ""),
    ("boost", "Boost Software License", ", Version 1.0"),
    ("artistic", "Artistic License", " 2.0"),
    ("ofl", "SIL Open Font License", ", Version 1.1"),
    ("unlicense", "The Unlicense", ""),
    ("cc0", "Creative Commons CC0", " 1.0 Universal"),
    ("cc0", "CC0 1.0", " Universal"),
]
for _version, _kind in (("4.0", " International"), ("3.0", " Unported"), ("2.5", " Generic"), ("2.0", " Generic")):
    _fixed = "NoDerivatives" if _version == "4.0" else "NoDerivs"
    for _terms, _long in (
        ("", ""), ("-NC", "-NonCommercial"), ("-SA", "-ShareAlike"), ("-ND", f"-{_fixed}"),
        ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", f"-NonCommercial-{_fixed}"),
    ):
        NAMES.append((f"cc-by{_terms.lower()}", f"Creative Commons Attribution{_long} {_version}", f"{_kind} License"))
        NAMES.append((f"cc-by{_terms.lower()}", f"CC BY{_terms} {_version}", ""))

FRAMES = (
    "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.",
    "This work is licensed under a {}.", "This work is licensed under the {}.",
)

# Notices as (label, text), and the licence name in each.
NOTICES = {(label, frame.format(name + more)): name for label, name, rest in NAMES for more in {"", rest} for frame in FRAMES}

TEXTS = (
    "apache-2.0", "artistic-1.0", "boost-1.0", "bsd-3-clause", "cc0-1.0", "gfdl-1.2", "gfdl-1.3", "gpl-1", "gpl-2",
    "gpl-3", "isc", "lgpl-2", "lgpl-2.1", "lgpl-3", "mit", "mpl-1.1", "mpl-2.0", "unlicense", "zlib",
)
PARAGRAPH_WORDS = 15


def paragraphs(text: str) -> list[str]:
    """A licence text's paragraphs and list items; headings and short ones join what follows."""
    found, held = [], ""
    for part in re.split(r"\n\s*\n|\n(?=\s*(?:\d+\.|\(?[a-z]\)|\*)\s)", text):
        held = f"{held} {part}".strip()
        if len(held.split()) >= PARAGRAPH_WORDS:
            found.append(held)
            held = ""
    if held:
        found[-1] = f"{found[-1]} {held}"
    return found


def license_text(name: str) -> str:
    return pkgutil.get_data(__name__, f"license_texts/{name}.txt").decode()


# Whole texts stand beside their paragraphs, which are often quoted alone.
TEMPLATES = [
    *NOTICES,
    *((name.split("-")[0], part) for name in TEXTS for text in [license_text(name)] for part in (text, *paragraphs(text))),
]

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a blank.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

FIELDS = (
    "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double, "
    "spans: array<struct<label: string, first: long, words: long>>>"
)


class TemplateAutomaton:
    """A suffix automaton of all templates' words; each state knows where its passages end in every template.

    ``names`` gives the words that tell a template's licence; a template without an entry is told by
    any passage of ``TELLING`` words or more that no other label's templates have.
    """

    def __init__(self, templates: list[tuple[str, str]], names: dict[tuple[str, str], str]) -> None:
        self.labels = [label for label, _ in templates]
        worded = [text.encode().translate(TO_WORDS).split() for _, text in templates]
        self.sizes = [len(words) for words in worded]
        self.ids = {word: i + 1 for i, word in enumerate(sorted({word for words in worded for word in words}))}
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        prefixes: list[list[int]] = []
        for template, words in enumerate(worded):
            last = 0
            prefixes.append([])
            for at, word in enumerate(words):
                last = self._extend(last, self.ids[word])
                self.ends[last].add((template, at))
                prefixes[-1].append(last)
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in reversed(by_length):
            if self.link[state]:
                self.ends[self.link[state]] |= self.ends[state]
        # The fewest words with which a state's passages stand under one label only.
        self.telling = [NEVER] * len(self.link)
        for state in by_length:
            if len({self.labels[template] for template, _ in self.ends[state]}) == 1:
                self.telling[state] = min(self.telling[self.link[state]], max(TELLING, self.length[self.link[state]] + 1))
        self.told_by = [[self.telling[state] for state in states] for states in prefixes]
        self.names: dict[int, tuple[int, int]] = {}
        for template, key in enumerate(templates):
            if key in names:
                name = names[key].encode().translate(TO_WORDS).split()
                first = next(i for i in range(self.sizes[template]) if worded[template][i : i + len(name)] == name)
                self.names[template] = first, first + len(name) - 1
        self.notice_ends = [[end for end in ends if end[0] in self.names] for ends in self.ends]

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.arcs.append(arcs)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """The state for passages that end in ``word`` after ``source`` and are no longer than that."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.arcs[source].get(word) == target:
            self.arcs[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (known := self.arcs[last].get(word)) is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.arcs[last]:
            self.arcs[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.arcs[last][word])
        return new

    def passages(self, words: list[int], start: int) -> list[tuple[int, int, int]]:
        """Maximal template passages in a run of known words: (state, end in text, words)."""
        found, state, length = [], 0, 0
        for at, word in enumerate([*words, 0]):
            before, had = state, length
            while state and word not in self.arcs[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.arcs[state]:
                state, length = self.arcs[state][word], length + 1
            if length <= had and had >= MIN_MATCH:
                found.append((before, start + at - 1, had))
        return found

    def matches(self, words: list[int], start: int) -> list[tuple[int, int, int, int]]:
        """Maximal matches in a run of known words: (template, end in template, end in text, words)."""
        return [(template, end, at, had) for state, at, had in self.passages(words, start) for template, end in self.ends[state]]

    def tells(self, template: int, end: int, words: int) -> bool:
        """Whether a match covers words that tell the template's licence from the others."""
        if template in self.names:
            first, last = self.names[template]
            return end - words < first and last <= end
        return words >= self.told_by[template][end]


MIN_MATCH = 3
TELLING = 6
NEVER = 1 << 30
MIN_COVER = 0.6
MAX_GAP = 8


def chains(matches: list[tuple[int, int, int, int]], automaton: TemplateAutomaton) -> list[tuple[float, int, int, int]]:
    """Chained matches per template: (share of the template covered, template, first text word, words spanned).

    A match joins the open chain of its template if it follows it in text and template with
    few words between. Chains that do not tell their licence from the others are left out.
    """
    closed, open_chains = [], {}
    for template, end, at, words in sorted(matches, key=lambda m: (m[0], m[2], m[1])):
        chain = open_chains.get(template)
        if chain and at > chain["at"] and end > chain["end"] and at - words - chain["at"] < MAX_GAP:
            new = min(words, end - chain["end"], at - chain["at"])
            chain.update(at=at, end=end, covered=chain["covered"] + new, told=chain["told"] or automaton.tells(template, end, words))
        elif chain is None or at - words >= chain["at"] or words > chain["covered"]:
            if chain:
                closed.append((template, chain))
            open_chains[template] = {"first": at - words + 1, "at": at, "end": end, "covered": words, "told": automaton.tells(template, end, words)}
    closed += open_chains.items()
    return [(c["covered"] / automaton.sizes[t], t, c["first"], c["at"] - c["first"] + 1) for t, c in closed if c["told"]]


def joined_spans(spans: set[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans (label, first word, words) in order, those of one label that overlap as one."""
    found: list[tuple[str, int, int]] = []
    for label, first, words in sorted(spans):
        if found and found[-1][0] == label and first < (end := found[-1][1] + found[-1][2]):
            found[-1] = label, found[-1][1], max(end, first + words) - found[-1][1]
        else:
            found.append((label, first, words))
    return found


@lru_cache(maxsize=1)
def _automaton() -> TemplateAutomaton:
    return TemplateAutomaton(TEMPLATES, NOTICES)


def scan_text(text: bytes, automaton: TemplateAutomaton) -> tuple:
    words = text.translate(TO_WORDS).split()
    named: dict[str, list[int]] = {}
    if b"license" in words:
        spaced = b" " + b" ".join(words) + b" "
        for phrase, label in PHRASES.items():
            at = spaced.find(sought := f" {phrase} ".encode())
            word = before = 0
            while at >= 0:
                word += spaced.count(b" ", before, at)
                named.setdefault(label, []).append(word)
                before, at = at, spaced.find(sought, at + 1)
    places = [place for found in named.values() for place in found]
    known = np.fromiter((automaton.ids.get(word, 0) for word in words), np.int32, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], known > 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= MIN_MATCH
    runs = [(known[a:b].tolist(), a) for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    passages = [passage for run in runs for passage in automaton.passages(*run)]
    if any(had >= automaton.telling[state] for state, _, had in passages):
        matches = [match for run in runs for match in automaton.matches(*run)]
    else:
        # Only notices can be told here, so the many places of common words in licence texts are not looked at.
        matches = [(template, end, at, had) for state, at, had in passages for template, end in automaton.notice_ends[state]]
    found = chains(matches, automaton)
    spans = joined_spans({(automaton.labels[t], first, n) for share, t, first, n in found if share >= MIN_COVER})
    labels = {label for label, _, _ in spans} | named.keys()
    score = min(1.0, max([0.0, *(share for share, _, _, _ in found)]))
    joined = ",".join
    return (
        len(words), len(places), min(places, default=None), max(places, default=None), joined(sorted(named)), joined(sorted(labels)),
        max(score, float(bool(named))), [dict(zip(("label", "first", "words"), span, strict=True)) for span in spans],
    )


def license_notices(text: Column) -> Column:
    """Licence phrases and covered template spans of each text, as a struct; word positions count from 0.

    A null or empty text has no words, no places, empty labels and score 0. Text of any length
    is read whole; repeated notices each count as a place and a span.
    """

    def start():
        automaton = _automaton()
        return lambda texts: list(zip(*(scan_text(text, automaton) for text in texts), strict=True))

    return text_values(text, start, FIELDS)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): its licence notices. Other columns are left out."""
    return docs.select("doc_id", license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")
