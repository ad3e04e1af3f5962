import hashlib
import random

from tests.llm.rows import prose, table
from udara.llm import decontamination, fingerprints, licences
from udara.llm.neighbours import edited_fingerprints


def test_verbatim_and_paraphrased_passages_are_found(spark):
    items = [prose(1000 + n, 25 + n) for n in range(12)]
    texts = [prose(n, 200) for n in range(40)]
    texts[3] = f"{texts[3]} {items[2].upper()}. {texts[4]}"
    words = items[5].split()
    texts[7] = f"{texts[7]} {' '.join(w for k, w in enumerate(words) if k % 8)} {texts[8]}"
    loose = ["other" if k % 4 == 1 else w for k, w in enumerate(items[6].split())]
    texts[9] = f"{' '.join(loose)} {texts[9]}"
    rows = [(n, t, None) for n, t in enumerate(items)] + [(50, None, None), (51, "", None), (52, "...", "x")]
    rows[6] = (6, items[6], loose[0])
    rows.append((60, items[6], "absent"))
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(table(spark, texts), benchmark).collect()}
    assert found == {(3, 2), (7, 5), (9, 6)}
    assert decontamination.leaks(table(spark, texts), benchmark.where("false")).count() == 0


def test_passages_of_any_length_are_found_for_a_large_benchmark(spark):
    items = [prose(5000 + n, (7, 12, 30, 90, 400)[n % 5]) for n in range(3000)]
    texts = [f"{prose(n, 150)} {items[n]} {prose(100 + n, 150)}" for n in range(50)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(table(spark, texts), benchmark).where("overlap = 1").collect()}
    assert {(n, n) for n in range(50)} - found == set()


def test_scattered_words_are_no_match_beside_a_long_passage(spark):
    question = [f"asked{n}" for n in range(15)]
    filler = [f"plain{n}" for n in range(700)]
    scattered = filler[:100] + question[:10] + [w for n in range(5) for w in [*filler[100 * n + 100:100 * n + 200], question[10 + n]]]
    texts = [" ".join(scattered), " ".join(filler[:300] + question + filler[300:])]
    benchmark = spark.createDataFrame([(1, " ".join(question), "absent"), (2, prose(3, 2000), "absent")],
                                      "item_id bigint, text string, answer string")
    found = decontamination.leaks(table(spark, texts), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 1)]


def test_common_subsequence_length():
    assert decontamination.common_in_order([1, 2, 3, 4, 2], [9, 2, 3, 2, 4]) == 3
    assert decontamination.common_in_order([1], []) == 0


def test_edited_text_follows_descending_ids(spark):
    texts = [prose(n, 10 + 9 * n) for n in range(30)]
    found = {r["doc_id"]: r for r in edited_fingerprints(table(spark, texts)).collect()}
    order = {**dict(enumerate(texts)), 900: "", 901: "", 902: " \n\t ", 903: "!?! ... 123", 904: "x", -(1 << 63): "a row without an id"}
    ids = sorted(order, reverse=True)
    assert sorted(found, reverse=True) == ids
    for own, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = order[own], len(order[own]) // 3
        edited = text[:len(text) - cut] + order[after][:cut]
        assert found[own]["n_chars"] == len(text)
        assert found[own]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[own]["fingerprint"] == fingerprints.fingerprint(text)
        assert found[own]["edited_fingerprint"] == fingerprints.fingerprint(edited)


def test_anchors_depend_on_the_passage_alone():
    passage = prose(5, 100)
    alone, inside = (set(fingerprints.anchors(t)[1].tolist()) for t in (passage, f"{prose(6, 50)} {passage} {prose(7, 50)}"))
    assert alone <= inside
    same = fingerprints.fingerprint(passage)
    assert fingerprints.likeness(same, same) == 1 and fingerprints.likeness(same, fingerprints.fingerprint(prose(8, 100))) < 0.1


def test_short_texts_have_fingerprints_of_their_own():
    texts = [prose(n, 9)[:24 + n % 15] for n in range(300)]
    prints = {t: fingerprints.fingerprint(t) for t in texts}
    assert "" not in prints.values() and len(set(prints.values())) == len(prints)


def test_short_and_very_long_texts_stay_alike_after_an_edit():
    letters = random.Random(1)
    texts = ["".join(letters.choices("abcdefghij klmnop", k=12 + n)) for n in range(200)]
    for text, after in zip(texts, texts[1:]):
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        own = fingerprints.fingerprint(text)
        assert fingerprints.likeness(own, fingerprints.fingerprint(edited)) > 0
        assert fingerprints.likeness(own, fingerprints.fingerprint(after)) < 0.3
    # Passages far behind the start keep places of their own: swapping two halves of them moves every anchor.
    filler = "\n" * 4_500_000
    first, second = prose(1, 3000), prose(2, 3000)
    own, swapped = (fingerprints.fingerprint(filler + t) for t in (first + second, second + first))
    assert fingerprints.likeness(own, swapped) < 0.8


def test_licence_families(spark):
    texts = [prose(n, 60) for n in range(20)]
    texts[1] += "\nLicensed under the Apache License, Version 2.0."
    texts[2] = "Released under the MIT license!\n" + texts[2]
    texts[3] += "\nThis work is licensed under the GNU General Public License, version 3."
    documents = table(spark, texts)
    found = licences.scan(documents, *licences.fit(documents)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(1, 1, "Apache-2.0"), (2, 0, "MIT"), (3, 1, "GPL")}


def test_licence_notices_unlike_all_templates(spark):
    notices = {0: ("All rights reserved.", "all-rights-reserved"), 1: ("// SPDX-License-Identifier: MIT", "MIT"),
               2: ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL"), 3: ("SPDX-License-Identifier: Zlib", "unknown"),
               4: ("SPDX-License-Identifier: (MIT OR Apache-2.0)", "unknown"), 5: ("Released under the Artistic License", "unknown"),
               6: ("Licensed under the Apache License, Version 2.0. All rights reserved.", "Apache-2.0")}
    texts = [prose(n, 60) + (f"\n{notices[n][0]}" if n in notices else "\nShe lost her driving licence.") for n in range(20)]
    documents = table(spark, texts)
    found = licences.scan(documents, *licences.fit(documents)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(n, 1, family) for n, (_, family) in notices.items()}


def test_wrapped_licence_notices_are_reported_once(spark):
    texts = [prose(n, 60) for n in range(20)]
    texts[1] = ("# This program is free software: you can redistribute it and/or modify\n"
                "# it under the terms of the GNU General Public License as published by\n# its authors.\n" + texts[1])
    texts[2] += "\n * This library is licensed under the GNU Lesser\n * General Public License.\n\n" + texts[3]
    texts[4] += "\nReleased under the MIT License\nLicensed under the Apache License, Version 2.0"
    documents = table(spark, texts)
    found = licences.scan(documents, *licences.fit(documents)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(1, 0, "GPL"), (2, 1, "LGPL"), (4, 1, "MIT"), (4, 2, "Apache-2.0")]
