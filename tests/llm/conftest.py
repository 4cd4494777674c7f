"""Small corpora that the tests build, odd rows included. All texts and secrets are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, ids int, kept string, n_words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and stone river Light, under seven green walks over it. é über 42").lower() if rng.random() < 0.05 else
                    "".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(7)
    base = [sentence(rng, n) for n in (3, 60, 80, 120, 200, 400)]
    near = base[3].replace(base[3].split()[50], "changed", 1)
    passage = base[4][:700]
    return [*base, base[1], near, base[2] + " tail", f"{base[0]} {passage} {base[5][:300]}", None, "", " \n\t", "one two three four",
            "One TWO three four", "...", "a" * 5_000, "ab " * 3_000, "x\ny\nx\n" * 30, "naïve café ́ ſecret=12345678 \U0001F600", base[1], base[1]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Ids with a null and a repeated one; columns that bear the names of results."""
    ids = [*range(len(texts) - 2), None, 3]
    return spark.createDataFrame([(i, t, "en", None if k % 4 == 0 else f"host{k % 3}", 0, 1, "x", "y") for k, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
