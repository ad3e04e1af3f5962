import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import prose, table
from udara.llm import packing
from udara.llm.token_counts import TokenTotals
from udara.llm.tokens import BYTE_BPE_SPECIAL, byte_bpe
from udara.session import scratch_dir


def test_closest_fill_is_the_best_choice():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths, room = rng.integers(1, 40, 8), int(rng.integers(5, 90))
        sums = {0}
        for length in lengths.tolist():
            sums |= {s + length for s in sums if s + length <= room}
        chosen = packing.closest_fill(np.bincount(lengths, minlength=100), room)
        assert sum(chosen) == max(sums)
        assert all(chosen.count(n) <= (lengths == n).sum() for n in chosen)


def test_pieces_give_back_every_document(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [prose(n, 5 + 37 * n) for n in range(40)] + ["Ünï　\x1c  çode\n\n<|endoftext|> don't", prose(1, 6000)]
    documents = table(spark, texts)
    pieces = packing.packed(documents, byte_bpe(spark, special=BYTE_BPE_SPECIAL)).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (ends - pieces["length"] == pieces["offset"]).all() and ends.max() <= 1024
    assert pieces["length"].sum() > 0.97 * 1024 * pieces["sequence_id"].nunique()
    for row in documents.where("doc_id IS NOT NULL").collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        own = pieces[pieces["doc_id"] == row["doc_id"]].sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        assert set(own["doc_tokens"]) == {len(ids)}
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + n]) for a, n in zip(own["start"], own["length"])]
    assert packing.packed(documents.where("false"), byte_bpe(spark)).count() == 0


def test_totals_follow_signed_changes(spark):
    totals, encoding = TokenTotals(spark, scratch_dir(spark, "totals")), byte_bpe(spark)
    assert totals.totals().count() == 0
    first = spark.createDataFrame([("one two", "a", "en", 1), ("three", "a", "en", None), (None, None, None, 1)],
                                  "text string, source string, lang string, sign int")
    for _ in range(2):  # a repeated batch counts once
        totals.commit("first", first, encoding)
    revised = spark.createDataFrame([("one two", "a", "en", -1), ("one two four five", "a", "en", 1), (None, None, None, -1)],
                                    first.schema)
    totals.commit("second", revised, encoding)
    tokens = len(encoding.value.encode_ordinary("one two four five")) + len(encoding.value.encode_ordinary("three"))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "byte_bpe_50k", 2, 22, tokens)]
