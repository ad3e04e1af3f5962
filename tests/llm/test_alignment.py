import base64
import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import prose, table
from udara.llm import alignment
from udara.llm.textarrays import SLICE_BYTES


def overlaps(ends_a, ends_b):
    """All pairs of tokens whose bytes overlap, from all pairs there are."""
    spans_a, spans_b = (list(zip([0, *ends], ends)) for ends in (ends_a, ends_b))
    return [(i, j) for i, (a, b) in enumerate(spans_a) for j, (c, d) in enumerate(spans_b) if max(a, c) < min(b, d)]


def test_links_and_groups_match_all_pairs():
    rng = random.Random(5)
    for loss in (0, 0.05, 0.4):
        for size in (0, 1, 7, 90):
            ends = list(range(1, size + 1)) + [size + 1]
            a, b = ([e for e in ends[:-1] if rng.random() >= loss] + ends[-1:] for _ in range(2))
            left, right, groups = alignment.align(a, b)
            assert list(zip(left, right)) == overlaps(a, b)
            assert [a[left[k - 1]] for k in groups] == sorted(set(a) & set(b))
    assert alignment.align([], []) == ([], [], [])


def expected(texts):
    """The job's rows by plain loops over both tokenizers' whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts_a = [ranks[n] for n in ids_a]
        parts_b = [bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode() for n in ids_b]
        if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
            rows.append(None)
            continue
        ends_a, ends_b = ([sum(map(len, parts[:k + 1])) for k in range(len(parts))] for parts in (parts_a, parts_b))
        links = [(ids_a[i], ids_b[j]) for i, j in overlaps(ends_a, ends_b)]
        counts.update(links)
        common = sorted(set(ends_a) & set(ends_b))
        groups = ";".join("|".join(",".join(str(n) for n, e in zip(ids, ends) if low < e <= high) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
                          for low, high in zip([0, *common], common))
        rows.append((len(ids_a), len(ids_b), len(common), links, hashlib.sha256(groups.encode()).hexdigest()))
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (*r[:3], len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]),
                                                      sum(counts[x] for x in r[3]), r[4]) for r in rows]


def test_documents_match_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_PAIRS", 300)
    # Made-up texts with special tokens as plain text, runs of spaces, other scripts and the sign that stands for a space.
    texts = [prose(n, 4 + 9 * n).replace("s ", "s, ") for n in range(25)] + [
        " starts with a space", "ends with one ", "  two  spaces   three", "tab\tand\n\nlines \n x", "a ▁ sign", "<s> </s> <|endoftext|> <0x41>",
        "é café été 猫が好き ﬁ 🙂 don't", " ", "a", "non breaking   x", "same words", "same words", "x" * 3000]
    documents = table(spark, texts).repartition(3)
    rows = documents.select("doc_id", "text").collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.aligned(documents, alignment.tokenizers(spark)).collect()}
    assert len(found) == len(rows)
    for row, want in zip(rows, expected([r["text"] for r in rows])):
        assert found[row["doc_id"]] == want, row
    assert alignment.aligned(documents.where("false"), alignment.tokenizers(spark)).count() == 0


def test_stored_rows_stay_small_however_many_texts_a_task_has(spark):
    texts = [prose(n, 4000) for n in range(40)]
    chunks = alignment.aligned_chunks(table(spark, texts).coalesce(1), alignment.tokenizers(spark))
    sizes = [len(r["pair"]) for r in chunks.select("pair").collect()]
    assert len(sizes) > 3
    assert max(sizes) < 4 * SLICE_BYTES
