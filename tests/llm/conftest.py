import random

import pytest

SCHEMA = "doc_id long, text string, doc string, name string, names string, spans string, kept string, row string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts with copies, edits, shared passages and odd rows; extra columns clash with internal names."""
    rng = random.Random(5)
    syllables = ["the", "of", "an", "ti", "on", "ré", "ß", "lo", "wer", "st"]

    def prose(words):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))

    texts = [prose(rng.choice([3, 20, 60, 200, 500])) for _ in range(40)]
    passage = prose(50)
    texts += [texts[3], texts[4] + " end", f"{prose(40)} {passage} {prose(9)}", f"{passage}\n{prose(30)}"]
    long = prose(150).split()
    for k in range(6):
        edited = list(long)
        edited[k * 20] = "edit"
        texts.append(" ".join(edited))
    texts += ["", None, " \t\n", "a", "word " * 120, "x" * 3000, " é \x1f!", "AB ab", "ab AB"]
    rows = [(k * 3, text) for k, text in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[6]), (None, None)]
    return spark.createDataFrame([(*row, *["x"] * 6) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)
