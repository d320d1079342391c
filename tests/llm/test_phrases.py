"""Phrases against plain counting, and the merge of occurrence relations."""

import random
import re
from collections import Counter

import pytest
from samples import odd_texts

from cellmix.llm.collocations import collocations


def plain_phrases(rows, longest, least, covered, top):
    total, counts = Counter(), Counter()
    for text, lang in rows:
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[k : k + size]) for k in range(len(words) - size + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = lambda p, q: len(q) > len(p) and p[0] == q[0] and any(q[k : k + len(p) - 1] == p[1:] for k in range(1, len(q)))
    out = {}
    for phrase, a in found.items():
        if not any(inside(phrase, other) and 100 * b >= covered * a for other, b in found.items()):
            lang, *words = phrase
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            out.setdefault(lang, []).append((-(2_000_000 * a // (left + right)), -a, " ".join(words).encode(), left, right))
    return sorted((lang, k, p.decode(), -a, left, right, total[lang], -s) for lang, own in out.items() for k, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1))


@pytest.mark.parametrize(("least", "covered", "top"), [(3, 80, 2000), (8, 60, 7)])
def test_phrases_equal_plain_counts(spark, least, covered, top):
    pick = random.Random(least)
    words = ["Ab", "b", "c", "é", "d-d", "The", "of"]
    texts = ["".join(w + pick.choice((" ", " ", " ", "  ", "\t", ", ", "\n", "")) for w in pick.choices(words, range(7, 0, -1), k=pick.randint(0, 60))) for _ in range(150)]
    texts += [*odd_texts(40), "one two three four five " * 40, "x" * 70_000, "stop. go! " * 30]
    rows = [(text, pick.choice(("en", "en", "de", None))) for text in texts] + [("again and again", "en")] * 9
    table = spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], "text string, lang string, phrase int").repartition(5)
    assert sorted(map(tuple, collocations(table, least=least, covered=covered, top=top).collect())) == plain_phrases(rows, 4, least, covered, top)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations(spark.createDataFrame([(None, None), ("", "en"), ("a b", "en")], "text string, lang string")).collect() == []
