import itertools

import pytest

from tests.llm.rows import prose, table
from udara.llm import near_copies
from udara.llm.components import components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Smallest document reached by links, from all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("block", [500, 8])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = []
    for n in range(12):
        words = prose(n, 150).split()
        for edits in range(6):
            texts.append(" ".join(f"new{n}{edits}" if edits and k % (150 // edits) == 7 * n % 20 else w
                                  for k, w in enumerate(words)))
    texts += [texts[0], texts[0].upper(), "a b c", "A b  c", "a b"]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(table(spark, texts)).collect()}
    assert [found[n] for n in range(len(texts))] == expected(texts)
    assert found[900] == found[900][:1] + (900,) == (0, 900) and found[901] == (0, 901) and found[902] == (0, 902)


def test_no_documents(spark):
    assert near_copies.near_copies(table(spark, []).where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(10, 60)] + [(3, 3), (5, 4), (None, 1)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {**{n: 10 for n in range(10, 61)}, 4: 4, 5: 4}
