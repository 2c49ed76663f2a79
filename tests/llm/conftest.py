"""Small made-up documents that every corpus test shares."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, repeats string, shard int"


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Nulls, empty and very long texts, copies, near copies and shared passages, made up for the tests."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeéßnñ") for _ in range(rnd.randint(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))

    passage = prose(150)
    base = prose(600)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "A", 4: "It's 42, <|endoftext|> İstanbul éa b ... 中文 done."}
    out |= {i: prose(rnd.randint(3, 700)) for i in range(5, 30)}
    out |= {i: prose(50) + passage + prose(60) for i in range(30, 36)}
    out |= {i: base for i in range(36, 40)}
    out |= {i: base.replace(base.split()[i], "changed", 1) for i in range(40, 46)}
    out |= {46: "ab " * 3000, 47: prose(9000), 48: "x" * 5000}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, "mine", 9) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark, texts):
    """The same with every third row twice and some rows without id."""
    rows = [(None if i % 11 == 0 else i, t, "en", None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[::3], SCHEMA)
