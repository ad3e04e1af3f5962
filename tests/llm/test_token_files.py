import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.rows import prose, table
from udara.llm import piececache, token_files, wavelet
from udara.session import scratch_dir


def opened(ids, lengths=()):
    stream = io.BytesIO()
    rows = pa.record_batch([pa.array(range(len(lengths)), pa.int64()), pa.array(lengths, pa.int64())], schema=wavelet.DOCUMENTS)
    wavelet.write(stream, np.array(ids, np.uint32), rows)
    return wavelet.TokenFile(pa.BufferReader(stream.getvalue()))


def test_every_question_matches_the_plain_ids(monkeypatch):
    monkeypatch.setattr(wavelet, "BLOCK", 64)
    rng = random.Random(3)
    for most in (1, 2, 9, 70_000):
        ids = [rng.randrange(most) for _ in range(500)]
        file = opened(ids, [200, 0, 300])
        assert file.ids().tolist() == ids and file.documents["n_tokens"].to_pylist() == [200, 0, 300]
        assert [file.token(n) for n in range(0, 500, 7)] == ids[::7]
        for token in {*ids[:20], most, most + 5}:
            places = [n for n, i in enumerate(ids) if i == token]
            assert file.occurrences(token) == len(places)
            assert file.occurrences(token, 100, 333) == sum(100 <= n < 333 for n in places)
            assert [file.find(token, k) for k in range(len(places))] == places


def test_file_without_tokens():
    assert opened([]).ids().tolist() == [] and opened([]).occurrences(3) == 0


def test_files_give_back_every_document(spark, monkeypatch):
    # Made-up texts with special tokens, contractions, combining marks and odd white space.
    texts = [prose(n, 5 + 37 * n).replace("s ", "s, ") for n in range(40)] + [
        "Ünï　\x1c  çode\n\n<|endoftext|> don't", "a<|endoftext|>.b <|ENDOFTEXT|> é café, Σας ΣΑΣ", prose(1, 6000),
        "it's 1234 o'clock... (\"really?!\") x-y/z\x0b\x0cend", " \r\n", "same", "same"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = table(spark, texts).repartition(5)
    folder = scratch_dir(spark, "tokens")
    found = token_files.read(token_files.write(documents, token_files.word_bpe(spark), folder), folder).collect()
    rows = sorted(documents.select("doc_id", "text").collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    start = 0
    assert len(found) == len(rows)
    for own, row in zip(sorted(found, key=lambda r: r["start"]), rows):
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(own) == (row["doc_id"], start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.read(token_files.write(documents.where("false"), token_files.word_bpe(spark), folder), folder).count() == 0


def test_cache_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(piececache, "MOST_IDS", 50)
    cache = piececache.PieceCache(lambda pieces: [[[ord(c) for c in p.strip()] for p in pieces]])
    for n in range(30):
        texts = [prose(n, 20), "", prose(n + 1, 3)]
        for part in token_files.text_slices(pa.array(texts)):
            (ids, starts), = cache(part, *token_files.word_pieces(part))
            assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [[ord(c) for c in t if c != " "] for t in texts]
