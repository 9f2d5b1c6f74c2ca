"""Rows for the corpus operators.  All texts, pages and vectors are made up for the tests."""

import os
import random

import pytest

from marquee.llm.tokens import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, shard string, score string, _row string"


@pytest.fixture(scope="session")
def words():
    draw = random.Random(3)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(1, 7))) for _ in range(3000)]


@pytest.fixture(scope="session")
def texts(words):
    """Plain, empty, null, repeated, near and very long texts, and ones with odd white space."""
    draw = random.Random(5)
    line = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = line(60), line(300)
    near = base.split()
    near[100:102] = ["new", "words"]
    out = [None, "", " ", "\n\n", "one", "Tab\there.\r\n  Two  spaces", "é İ 日本 naïve", line(30_000), base, base, " ".join(near)]
    out += [f"{line(20)}\n{shared}\n{line(15)}" for _ in range(4)] + [line(draw.randint(1, 200)) for _ in range(120)]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Columns beside the text carry names that the operators use themselves; one row occurs twice, one id is null."""
    rows = [(i, t, "en", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, "no id", None, None, None, None)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return {name: read_tokenizer(os.path.join(folder, name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
