"""Approximate matching and suggested countries against a comparison of all pairs."""

import random

from thermocline.operators.similar import similar_texts
from thermocline.plans.facts import suggestions


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    draw = random.Random(1)
    texts, others = ([*{"".join(draw.choices("abé𝄞 ", k=draw.randrange(8))) for _ in range(60)}] for _ in range(2))
    frames = [spark.createDataFrame([(x,) for x in [*side, side[0], None]], "name string") for side in (texts, others)]
    found = {tuple(r) for r in similar_texts(*frames).collect()}
    assert found == {(a, b, d) for a in texts for b in others if (d := edits(a, b)) <= 2}


def test_suggestions_equal_all_pairs(spark):
    names = [(1, "Nova  Terra", "NVT"), (2, "Nova-Terra", "NVA"), (3, "Côte Bleue", "CTB"), (4, "Oz", "OZZ"), (5, "Nova Terra", "NVT")]
    labels = ["former nova terra", "novaterra", "cote bleu", "republic of cote  bleue", "x", "oz and more", "unknown", "", "nova " * 300 + "terra"]
    codes = spark.createDataFrame(names, "country_id long, name string, code string")
    rows = suggestions.suggested_codes(spark.createDataFrame([(x, i) for i, x in enumerate(labels)] + [(None, 9)], "label string, rows long"), codes).collect()
    expected = set()
    for i, label in enumerate(labels):
        words, best = label.split(" "), {}
        for start in range(len(words)):
            for end in range(start + 1, min(start + 8, len(words)) + 1):
                for country_id, name, code in names:
                    d = edits(" ".join(words[start:end]), " ".join(name.lower().split()))
                    if d <= 2:
                        best[code] = min(best.get(code, (9,)), (d, country_id, name))
        expected |= {(label, code, name, d, i) for code, (d, _, name) in best.items()}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
