import os
import random

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: prose, copies, near copies, shared passages, and texts that are null, blank, odd or very long."""
    base, passage = prose(1, 200), prose(2, 70)
    words = base.split()
    return [base, base, " ".join([*words[:100], "changed", *words[101:]]), None, "", " \t\n", "one two", "ONE two", "!!! ???",
            f"{prose(3, 30)} {passage} {prose(4, 30)}", f"{passage} {prose(5, 40)}", prose(6, 9000), "日本語 ΑΣ É'S <|endoftext|> x1234", "a" * 3000,
            *[prose(k, 120) for k in range(10, 30)]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, length int, spans string").repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
