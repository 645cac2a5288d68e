from __future__ import annotations

import pytest

#: Made-up texts: nulls, blanks, copies, near copies and a very long one.
WORDS = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = " ".join(WORDS)
    rows = [
        (1, base, "a"), (2, base, "a"), (2, base, "a"), (3, base.replace("w30", "x"), None), (4, None, None), (5, "", "b"), (None, "one", "b"),
        (7, "  \n ", "b"), (8, "é😀 " * 9000, "c"), (9, " ".join(reversed(WORDS)), "c"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
