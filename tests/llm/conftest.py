import random

import pytest

COLUMNS = "doc_id long, text string, source string, row string, id int, digest int, slice int, key int, vector int, score int, size int, part int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null and repeated ids, null, empty, blank and very long texts, copies, near copies, columns named like inner ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeinrstlo") for _ in range(rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", "", ".", ",", ".\n"]) for _ in range(n))

    base, shared, long = prose(120), prose(70), prose(30_000)
    words = base.split(" ")
    texts = [None, None, "", " \n ", "One.", "one.", base, base.upper(), base, long, long + " end", "aaaa " * 900, "é漢字😀" * 300]
    texts += [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(3, 60, 7)]
    texts += [prose(40) + " " + shared + " " + prose(40) for _ in range(3)] + [prose(rng.randint(1, 200)) for _ in range(30)]
    rows = [(i if i != 8 else None, t, rng.choice(["a", "b", "B", None])) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (9, "another text under a used id", "a")]
    return spark.createDataFrame([(*r, "x", 1, 2, 3, 4, 5, 6, 7, 8) for r in rows], COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
