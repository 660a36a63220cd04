"""A plain-Python model of the record-cleaning rules, written from their specification.

It processes rows one at a time with Python's ``json`` and ``re`` modules and
serves as the brute-force reference for the Spark jobs in tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

DIRECTOR_KEYS = ("Director", "Directed by")
MERGED = {
    "director": ("Directed by", "Director"),
    "writers": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "composers": ("Theme music composer", "Music by", "Composer(s)"),
    "distributor": ("Distributed by", "Distributor"),
    "editors": ("Edited by", "Editor(s)"),
    "producers": ("Produced by", "Producer(s)"),
    "country": ("Country of origin", "Country"),
}
SINGLE = {
    "starring": "Starring",
    "cinematography": "Cinematography",
    "based_on": "Based on",
    "language": "Language",
    "box_office_raw": "Box office",
    "budget_raw": "Budget",
    "release_date_raw": "Release date",
    "running_time_raw": "Running time",
}
_ABSENT = object()

W = r"\$\s*[0-9]+\.?[0-9]*\s*[mb]illi?on"
D = r"\$\s*[0-9]{1,3}(?:[,.][0-9]{3})+(?!\s[mb]illion)"
RANGE = r"\$.*[-—–](?![a-z])"
CITE = r"\[[0-9]+\]\s*"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
F1 = rf"(?:{MONTHS})\s[123][0-9],\s[0-9]{{4}}"
F2 = r"[0-9]{4}.[01][0-9].[0123][0-9]"
F3 = rf"(?:{MONTHS})\s[0-9]{{4}}"
F4 = r"[0-9]{4}"
DURATION = r"([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m"


def _json_text(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def as_text(v):
    if v is _ABSENT or v is None:
        return None
    return v if isinstance(v, str) else _json_text(v)


def as_array(v):
    if v is _ABSENT or v is None:
        return None
    if isinstance(v, list):
        return [e if isinstance(e, str) or e is None else _json_text(e) for e in v]
    return [as_text(v)]


def parse_doc(doc: str) -> dict:
    obj = json.loads(doc)
    if not isinstance(obj, dict):
        raise ValueError("not an object")
    return obj


def kept(rows):
    """(record_no, obj) of docs passing the key filter."""
    out = []
    for record_no, _src, doc in rows:
        obj = parse_doc(doc)
        if any(k in obj for k in DIRECTOR_KEYS) and "imdb_link" in obj and "No. of episodes" not in obj:
            out.append((record_no, obj))
    return out


def imdb_id(obj):
    link = as_text(obj.get("imdb_link", _ABSENT))
    if link is None:
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def clean_records(rows) -> dict:
    """record_no -> clean record dict, one per imdb id (smallest record_no)."""
    best = {}
    for record_no, obj in kept(rows):
        key = imdb_id(obj)
        if key not in best or record_no < best[key][0]:
            best[key] = (record_no, obj)
    out = {}
    for key, (record_no, obj) in best.items():
        rec = {"record_no": record_no, "imdb_id": key}
        for name in ("url", "imdb_link", "title"):
            rec[name] = as_text(obj.get(name, _ABSENT))
        for name, keys in MERGED.items():
            present = [k for k in keys if k in obj]
            rec[name] = as_array(obj[present[0]]) if present else None
        for name, k in SINGLE.items():
            rec[name] = as_array(obj.get(k, _ABSENT))
        out[record_no] = rec
    return out


def money(raw, sep: str, strip_citations: bool):
    if raw is None:
        return None
    t = sep.join(e for e in raw if e is not None)
    t = re.sub(RANGE, "$", t, flags=re.S)
    if strip_citations:
        t = re.sub(CITE, "", t)
    m = re.search(f"({W}|{D})", t, flags=re.I)
    if not m:
        return None
    tok = m.group(0)
    if re.fullmatch(W, tok, flags=re.I):
        number = float(re.sub(r"[$\sa-zA-Z]", "", tok))
        return number * (1e9 if "b" in tok.lower() else 1e6)
    try:
        return float(tok.replace("$", "").replace(",", "").strip())
    except ValueError:
        return None


def release_date(raw):
    if raw is None:
        return None
    t = "".join(e for e in raw if e is not None)
    m = re.search(f"({F1}|{F2}|{F3}|{F4})", t, flags=re.S)
    if not m:
        return None
    tok = re.sub(r"\s", " ", m.group(0))
    try:
        if re.fullmatch(F1, tok):
            return dt.datetime.strptime(tok, "%B %d, %Y").date()
        if re.fullmatch(F2, tok, flags=re.S):
            return dt.date(int(tok[0:4]), int(tok[5:7]), int(tok[8:10]))
        if re.fullmatch(F3, tok):
            return dt.datetime.strptime(tok, "%B %Y").date()
        return dt.date(int(tok), 1, 1)
    except ValueError:
        return None


def running_time(raw):
    if raw is None:
        return None
    t = "".join(e for e in raw if e is not None)
    m = re.search(DURATION, t)
    if not m:
        return 0.0
    h, n, p = (float(g) if g else 0.0 for g in m.groups())
    return p if p != 0 else 60 * h + n


# ---------------------------------------------------------------- catalog and matching

CATALOG_STRICT_INT = ("budget", "id")


def _int_or_none(text):
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        return None


def _float_or_none(text):
    if text is None:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def clean_catalog(rows):
    """Typed non-adult catalog rows (dicts); raises on a bad strict value."""
    out = []
    for r in rows:
        if r["adult"] != "False":
            continue
        c = {k: v for k, v in r.items() if k != "adult"}
        for k in CATALOG_STRICT_INT:
            c[k] = _int_or_none(r[k])
            if c[k] is None:
                raise ValueError(f"bad {k}")
        c["popularity"] = _float_or_none(r["popularity"])
        if c["popularity"] is None:
            raise ValueError("bad popularity")
        c["release_date"] = None if r["release_date"] is None else dt.date.fromisoformat(r["release_date"])
        for k in ("revenue", "runtime", "vote_average"):
            c[k] = _float_or_none(r[k])
        c["vote_count"] = _int_or_none(r["vote_count"])
        c["video"] = r["video"] == "True"
        out.append(c)
    return out


def films(record_rows):
    """Clean records with parsed values."""
    out = []
    for rec in clean_records(record_rows).values():
        rec = dict(rec)
        rec["box_office"] = money(rec["box_office_raw"], "", False)
        rec["budget"] = money(rec["budget_raw"], " ", True)
        rec["release_date"] = release_date(rec["release_date_raw"])
        rec["running_time"] = running_time(rec["running_time_raw"])
        out.append(rec)
    return out


def matched(record_rows, catalog_rows):
    """(film, catalog row) pairs with equal non-null imdb id."""
    by_id = {}
    for c in clean_catalog(catalog_rows):
        if c["imdb_id"] is not None:
            by_id.setdefault(c["imdb_id"], []).append(c)
    return [(f, c) for f in films(record_rows) if f["imdb_id"] is not None for c in by_id.get(f["imdb_id"], [])]


def conflict(f, c):
    a, b = f["release_date"], c["release_date"]
    return a is not None and b is not None and a > dt.date(1996, 1, 1) and b < dt.date(1965, 1, 1)


def _fill(primary, fallback):
    return fallback if primary == 0 else primary


def movies(record_rows, catalog_rows):
    out = []
    for f, c in matched(record_rows, catalog_rows):
        if conflict(f, c):
            continue
        out.append(
            {
                "imdb_id": f["imdb_id"], "kaggle_id": c["id"], "title": c["title"],
                "original_title": c["original_title"], "tagline": c["tagline"],
                "belongs_to_collection": c["belongs_to_collection"], "wikipedia_url": f["url"],
                "imdb_link": f["imdb_link"],
                "runtime": None if c["runtime"] is None else _fill(c["runtime"], f["running_time"]),
                "budget": None if c["budget"] is None else _fill(float(c["budget"]), f["budget"]),
                "revenue": None if c["revenue"] is None else _fill(c["revenue"], f["box_office"]),
                "release_date": c["release_date"], "popularity": c["popularity"],
                "vote_average": c["vote_average"], "vote_count": c["vote_count"], "genres": c["genres"],
                "original_language": c["original_language"], "overview": c["overview"],
                "spoken_languages": c["spoken_languages"], "country": f["country"],
                "production_companies": c["production_companies"],
                "production_countries": c["production_countries"], "distributor": f["distributor"],
                "producers": f["producers"], "director": f["director"], "starring": f["starring"],
                "cinematography": f["cinematography"], "editors": f["editors"], "writers": f["writers"],
                "composers": f["composers"], "based_on": f["based_on"],
                "_video": c["video"],
            }
        )
    return out
