"""Small made-up documents with odd rows, and readers for the shared tables."""

from __future__ import annotations

import os
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = "The quick brown fox jumps over the lazy dog while seven small birds watch from a very old oak tree near the river"
# Made up for the tests: copies that differ in case, near copies, NULLs, repeated rows and a long text.
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE + " today"), (4, None), (5, ""), (6, " \n\t "), (7, "one two"),
         (8, "One  two"), (9, "ÄPFEL apfel"), (10, "äpfel apfel"), (11, BASE), (11, BASE), (None, BASE), (None, None),
         (12, "word " * 3000), (13, " ".join(f"w{i}" for i in range(4000))),
         (14, " ".join(f"w{i}" for i in range(100, 4000))), (15, "a\x00b ퟿ \U0001F600 x y z")]


def odd_documents(spark):
    """The texts with columns whose names an operator might use itself."""
    rows = [(i, text, None if n % 4 == 0 else f"s{n % 3}", "x", n, "y") for n, (i, text) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, norm string, key int, word string")


def table(spark, folder: str, name: str):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def groups_of(edges, nodes):
    """Smallest reachable node of every node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}
