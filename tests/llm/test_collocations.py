import random
import re
from collections import Counter

import pytest

from tests.llm.rows import table
from udara.llm import collocations


def expected(rows, wanted):
    """Ranked phrases by counting every phrase of up to three words."""
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        gone = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * candidates[part]}
        ranked = []
        for phrase, a in candidates.items():
            if phrase not in gone:
                cuts = [(1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        total = sum(a for p, a in own.items() if len(p) == 1)
        found += [(lang, n + 1, text.decode(), -a, left, right, total, -score)
                  for n, (score, a, text, left, right) in enumerate(sorted(ranked)[:wanted])]
    return found


@pytest.mark.parametrize("wanted, reach", [(5, 2), (30, 0.1), (4000, 2)])
def test_phrases_match_full_counts(spark, monkeypatch, wanted, reach):
    monkeypatch.setattr(collocations, "FIRST_REACH", reach)
    monkeypatch.setattr(collocations, "GATHERED", 500)
    rng = random.Random(2)
    words = [f"w{n}" for n in range(12)] + ["Ünder", "É", "new", "york"]
    texts = []
    for _ in range(150):
        parts = [rng.choice(words) for _ in range(60)]
        for place in range(0, 60, 15):
            parts[place:place] = rng.choice([["New", "York", "city"], ["salt", "and", "pepper"], ["ad", "hoc"], ["one", "two", "one", "two"], ["x."]])
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for p in parts))
    documents = table(spark, texts[:100]).union(table(spark, texts[100:], odd=False, lang="de")).repartition(4)
    rows = [(r["lang"], r["text"]) for r in documents.collect()]
    found = sorted(tuple(r) for r in collocations.collocations(documents, wanted).collect())
    assert found == sorted(expected(rows, wanted))


def test_no_phrases_without_documents(spark):
    assert collocations.collocations(table(spark, []).where("false")).count() == 0
