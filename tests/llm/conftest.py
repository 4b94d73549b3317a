import pytest

COLUMNS = "doc_id long, text string, lang string, n int, gram long, quality double, replaced int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty and long texts, repeats and column names that the
    operators use themselves."""
    prose = "The river rose in the night. By dawn it had reached the old mill, and nobody slept. "
    rows = [
        (1, prose * 3),
        (1, prose * 3),
        (2, prose * 3 + "Then it fell."),
        (3, None),
        (None, "A text without an id, which is kept."),
        (None, None),
        (4, ""),
        (5, " \n\t "),
        (6, "word " * 30_000),
        (7, "été ИВАН 中文   \x1c ''s <|endoftext|> 1 2 3"),
    ]
    return spark.createDataFrame([(*row, "en", 1, 2, 0.5, 3) for row in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabulary(spark):
    from station_climate.llm.tokens import read_vocabulary

    return read_vocabulary(spark)
