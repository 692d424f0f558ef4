"""Small document tables made up for these tests, with odd rows."""

import re

import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, row int, counts string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{chr(97 + i % 26)}{i}" for i in rng.integers(0, vocabulary, n))


def documents(spark, texts, ids=None):
    """Texts with ids 0.. and two more columns whose names the jobs also use inside."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "a", 1, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def odd_texts(seed=0):
    rng = np.random.default_rng(seed)
    base = words(rng, 120)
    near = [re.sub(rf"^((?:\S+ ){{{k}}})\S+", r"\1changed", base) for k in (3, 30, 60)]
    return [None, "", "  \n\t", "one", base, base, *near, base.upper(), "ab" * 700, "é" * 450,
            words(rng, 3000), words(rng, 50), words(rng, 50) + "\n" + words(rng, 30)]
