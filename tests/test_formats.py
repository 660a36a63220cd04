"""Proposed patterns on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from mendframe.functions.patterns import MONTH_NAMES
from mendframe.operators.formats import propose_patterns

FORMS = ["€{} million", "¥{} billion", "{} crore rupees", "about {} dollars", "{} marks by {}"]


def test_the_commonest_patterns_tell_five_forms_apart(spark):
    random.seed(5)
    texts = {form: [form.format(random.choice([random.randint(1, 999), random.randint(10, 9999) / 10]), random.choice(MONTH_NAMES)) for _ in range(200)] for form in FORMS}
    rows = [("box_office", text) for some in texts.values() for text in some]
    found = propose_patterns(spark.createDataFrame(rows, "field string, text string").repartition(5)).collect()
    top = sorted(found, key=lambda row: -row.texts)[:5]
    assert sum(row.texts for row in top) >= 950
    for row in top:
        assert sum(any(re.fullmatch(row.pattern, text) for text in some) for some in texts.values()) == 1


def test_every_text_has_a_pattern_that_matches_it(spark):
    random.seed(6)
    parts = ["$", "12", "1,200.5", " ", "\xa0", "(", ")", "[3]", "million", "été", "日本", "–", "\\", "_", "\n", "😀", "July", "^", "a-b"]
    rows = [(random.choice("ab"), "".join(random.choices(parts, k=random.randint(0, 6)))) for _ in range(600)]
    rows += [("a", "x " * 20_000), ("a", None), ("c", "only one"), ("c", "only one")]
    df = spark.createDataFrame(rows, "field string, text string")
    proposed = propose_patterns(df)
    found = proposed.collect()
    # Java reads the patterns as Python does.
    assert proposed.where("not regexp_like(example, concat('^(?:', pattern, ')$'))").count() == 0
    assert len({(row.field, row.pattern) for row in found}) == len(found)
    sums = Counter()
    for row in found:
        assert re.fullmatch(row.pattern, row.example), row
        sums[row.field] += row.texts
    assert sums == Counter(field for field, text in rows if text is not None)
    for field, text in rows:
        assert text is None or any(re.fullmatch(row.pattern, text) for row in found if row.field == field)


def test_no_texts_give_no_patterns(spark):
    assert propose_patterns(spark.createDataFrame([("a", None)], "field string, text string")).collect() == []
