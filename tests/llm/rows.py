"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Rows that every operator must stand: null and empty texts, white space, signs, one letter, no id.
ODD = [(900, None, None, None, None), (901, "", "en", "a", 0), (902, " \n\t ", None, "a", 4), (903, "!?! ... 123", "en", None, 11),
       (904, "x", "en", "a", 1), (None, "a row without an id", "en", "a", 19)]


def prose(seed, words=80, vocabulary="river stone cloud paper window garden letter winter summer music silver table"):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary.split()) + rng.choice(["", "s", "ed", str(rng.randrange(40))]) for _ in range(words))


def table(spark, texts, odd=True, lang="en"):
    """Documents numbered from 0, followed by the odd rows; a further column has a name that operators may use inside."""
    rows = [(n, text, lang, f"s{n % 3}", len(text)) for n, text in enumerate(texts)] + (ODD if odd else [])
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS part", "'y' AS label")
