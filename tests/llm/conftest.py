import pytest

FILLER = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple neem oak pine".split()


def prose(seed: int, n: int) -> str:
    """Invented text whose words depend on the seed, so different seeds share no long run."""
    return " ".join(f"{FILLER[(seed * 7 + i * i) % 16]}{(seed * 31 + i * 17) % 97}" for i in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, repeats, a shared id, a very long text, and columns named like results."""
    long_text = prose(5, 30_000)
    rows = [(1, prose(1, 80)), (2, prose(1, 80)), (2, prose(1, 80)), (3, None), (4, ""), (5, long_text), (None, prose(6, 60)),
            (6, "é" * 70 + " \n\n"), (7, prose(7, 90)), (7, prose(8, 90)), (8, "a" * 5000), (9, prose(1, 80) + " more"),
            (10, "   "), (11, "naïve Ünïcode text. " * 20), (None, None)]
    return spark.createDataFrame([(i, t, 0.5, True, "x") for i, t in rows],
                                 "doc_id long, text string, score double, kept boolean, spans string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
