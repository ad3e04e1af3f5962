import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import prose, table
from udara.llm import jobs, language, quality, samples, toxicity


@pytest.mark.parametrize("job, label, folds, kept, least", [
    (jobs.toxicity_scores, "toxic", 5, 0, 0.95), (jobs.quality_scores, "quality", 3, 1, 0.99)])
def test_held_out_labels_are_predicted(spark, data_root, job, label, folds, kept, least):
    tables = os.path.join(data_root, "sf0.1")
    found = job(spark, tables).toPandas()
    assert len(found) == jobs.read(spark, tables, "documents").count()
    assert found["score"].between(0, 1).all() and (found["predicted"] == (found["score"] >= 0.5)).all()
    assert [zlib.crc32(str(i).encode()) % folds == kept for i in found["doc_id"]] == found["held_out"].tolist()
    judged = found[found["held_out"]].merge(jobs.read(spark, tables, "labels").toPandas(), on="doc_id")
    assert (judged["predicted"] == judged[label]).mean() >= least


def test_held_out_languages_are_identified(spark, sf001):
    found = jobs.languages(spark, sf001).toPandas()
    judged = found[found["held_out"]].merge(jobs.read(spark, sf001, "documents").select("doc_id", "lang").toPandas())
    assert (judged["lang_pred"] == judged["lang"]).mean() > 0.98


def test_odd_rows_have_scores(spark):
    good, bad = [prose(n) for n in range(12)], [prose(n) + " rotten" * 5 for n in range(12, 24)]
    documents = table(spark, good + bad)
    labels = documents.where("doc_id < 24").select("doc_id", (F.col("doc_id") >= 12).cast("int").alias("toxic"),
                                                   (F.col("doc_id") < 12).cast("int").alias("quality"))
    for module, name in ((toxicity, "toxicity"), (quality, "quality_score")):
        rows = module.score(documents, module.fit(documents, labels, F.lit(True))).collect()
        assert len(rows) == 30 and all(0 <= r[name] <= 1 and r["part"] == "x" for r in rows)
        assert all((r[name] >= 0.5) == (name == "toxicity") for r in rows if r["doc_id"] in range(12, 24))
        unlabelled = module.fit(documents, labels.where("false"), F.lit(True))
        assert {r[name] for r in module.score(documents, unlabelled).collect()} == {0.5}
        assert module.score(documents.where("false"), unlabelled).count() == 0


def test_a_score_is_the_texts_own():
    """Scores of texts alone, together and in other orders are the same; short and empty texts stand between the others."""
    rng = random.Random(4)
    texts = [prose(n, n % 9) + " rotten vile" * (n % 2) + " " + prose(n, 3) for n in range(60)] + ["", " ", "vile", "rotten vile", "a"] * 3
    labels = np.array(["vile" in t for t in texts], np.int64)
    shares = dict(enumerate(np.bincount(labels).tolist()))
    model = toxicity.train(texts, labels, shares)
    alone = {t: model.scores(pa.array([t]))[0] for t in texts}
    for _ in range(4):
        rng.shuffle(texts)
        assert np.allclose(model.scores(pa.array(texts)), [alone[t] for t in texts], atol=1e-6)


def test_text_without_letters_has_no_language(spark):
    documents = table(spark, ["the cat and the dog", "der Hund und die Katze"]).withColumn("_found", F.lit("kept"))
    known = documents.withColumn("lang", F.when(F.col("doc_id") == 1, "de").otherwise(F.col("lang")))
    found = {r["doc_id"]: r for r in language.identify(known, language.fit(known)).collect()}
    assert [found[i]["language"] for i in (0, 1, 900, 901, 902, 903)] == ["en", "de", "und", "und", "und", "und"]
    assert found[900]["language_score"] == 0 and found[900]["_found"] == "kept"
    nothing = language.fit(documents.where("false"))
    assert {r["language"] for r in language.identify(documents, nothing).collect()} == {"und"}


def test_every_labelled_document_is_learnt_from(spark):
    """Each of 4,000 documents of a label has an equal part in the model, also the last by any order."""
    count = 4000
    documents = spark.range(2 * count).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(
        F.lit("some plain words "), F.when(F.col("id") % 2 == 1, "rotten").otherwise("fresh")).alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    rows = samples.labelled(documents, labels, "toxic", F.lit(True))
    assert samples.label_counts(rows) == {0: count, 1: count}

    def learner(weights, parts):
        for texts, marks in parts:
            weights["seen"] += [len(texts), marks.sum()]

    seen = samples.learn_from_all(rows, 2 * count, {"seen": np.zeros(2)}, learner)["seen"]
    assert seen.tolist() == [2 * count, count]


def test_passes_leave_no_copies_of_a_large_model_on_disk(spark):
    """A pass that changes one weight of 4 million keeps less on disk than one copy of the model."""
    rows = table(spark, ["one text"] * 4).where("doc_id < 4").select("text", F.lit(1).alias("label"))
    folder = spark.sparkContext._temp_dir

    def stored():
        top = os.path.dirname(folder)
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(top) for name in names)

    def learner(weights, parts):
        for texts, _ in parts:
            weights["many"][5] += len(texts)

    before, weights = stored(), {"many": np.ones(1 << 22, np.float32)}
    for _ in range(3):
        weights = samples.learn_from_all(rows, 4, weights, learner)
    assert (weights["many"] != 1).sum() == 1
    deadline = time.monotonic() + 10
    while stored() - before > 1 << 24 and time.monotonic() < deadline:
        time.sleep(0.2)
    assert stored() - before < 1 << 24
