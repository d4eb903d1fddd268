import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, n_lines string, doc string, size string, toxicity string"


def made_up_texts(seed: int = 0) -> list[str | None]:
    """Invented texts: prose, copies, near copies, shared lines, odd spacing, short, empty and long ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abdeilnorstuéß") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared = [prose(9) + "." for _ in range(3)]
    texts: list[str | None] = []
    for i in range(40):
        lines = [prose(draw.randint(1, 30)) for _ in range(draw.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(draw.randint(0, len(lines)), f"  {shared[i % 2].upper() if i % 6 else shared[i % 2]}\t")
        texts.append("\n".join(lines))
    base = prose(120).split()
    for i in range(12):
        copy = list(base)
        for _ in range(i // 2):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0], None, None, "", " \n\t\n", "one", "one two three", "\n", "a b c a b c a b c", prose(30_000), "x" * 50_000]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The made-up texts with further columns whose names the operators use themselves."""
    sources = [None, "a", "b", "a", "c", ""]
    rows = [(i, text, sources[i % 6], "other", "other", "other", "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
