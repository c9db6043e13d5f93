import os
import random

import pytest

# Python workers import the library too, wherever the tests are started.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def rows():
    """``(doc_id, text)``: made-up texts with shared passages, copies, repeated rows, NULLs and odd white space."""
    deal = random.Random(7)
    words = ["alpha", "Beta", "gamma", "délta", "epsilon", "zeta,", "ETA", "theta.", "日本", "iota"] + [f"w{i}" for i in range(300)]
    text = lambda n: "".join(deal.choice(words) + deal.choice([" "] * 9 + ["\n"]) for _ in range(n))
    shared, footer = text(130), "\n  All Rights RESERVED \t\n"
    found = [(i, text(deal.choice([3, 60, 200]))) for i in range(40)]
    found += [(i, text(40) + shared[deal.randrange(200):] + text(30) + footer) for i in range(40, 52)]
    found += [(i, found[45][1]) for i in range(60, 66)]
    found += [(70, text(6000)), (71, "ab " * 400), (72, "x" * 3000), (73, "one two"), (74, "\x1c \x85  z")]
    found += [(80, None), (81, ""), (82, " \n\t\n"), (83, "\n"), (None, shared), (None, None), (5, found[5][1]), (5, "another text " * 30)]
    return found


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 1, "k", 2) for i, t in rows], "doc_id long, text string, source string, position int, key string, keep int").repartition(5)


@pytest.fixture(scope="session")
def sorted_rows():
    return lambda found: sorted((tuple(r) for r in found), key=repr)
