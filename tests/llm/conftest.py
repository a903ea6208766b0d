"""Small document tables for the corpus operators. All texts in these tests are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, shared passages, and empty, null, blank, very long and non-Latin texts."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randrange(1, 400)) for _ in range(60)]
    long = made_up_text(rng, 6000)
    passage = made_up_text(rng, 60)
    texts += [texts[3], texts[3], f"  {texts[3]}\n", texts[4].replace(" ", "\t"), texts[5] + " tail", long, long + " more words"]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(10, 16)]
    texts += ["", None, " \n\t", "one", "one two", "One TWO", "a " * 50, "x y " * 40, "é ö ñ 漢字 😀 " * 30, f"{passage} {passage}"]
    rng.shuffle(texts)
    return [(i * 3 + 1, text, None if i % 7 == 0 else "en", None if i % 9 == 0 else f"s{i % 3}", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
