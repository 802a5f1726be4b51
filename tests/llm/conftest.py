import random

import pytest


def prose(rng, words):
    """Invented words, so that two texts share nothing by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, a shared passage, odd rows, and
    columns named like those the operators add."""
    rng = random.Random(11)
    rows = [prose(rng, rng.randint(5, 300)) for _ in range(60)]
    passage = prose(rng, 90)
    for k in range(12):
        words = rows[k + 20].split()
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
        rows.append(f"{prose(rng, 30)} {passage} {prose(rng, 30)}")
        rows.append(rows[5])
    rows += [None, "", " \n ", "one", "one", "Two Words", "é" * 900, prose(rng, 40_000), "a" * 1500]
    data = [(k, text, f"s{k % 3}" if k % 7 else None, "x", "y", 1.0) for k, text in enumerate(rows)]
    data.append(data[3])
    return spark.createDataFrame(
        data, "doc_id long, text string, source string, shard string, node string, score double").repartition(3)


@pytest.fixture(scope="session")
def rows(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]
