import os

import pytest

# Spark starts its Python workers in other folders, so they need to be told where the library is.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

PROSE = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree near our house"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table from (doc_id, text) pairs, with an extra column named like ones the operators add."""

    def make(rows):
        rows = [(i, text, "en", "s", len(text or ""), "own") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, very long and non-ASCII texts."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, PROSE), (5, PROSE), (6, PROSE + "\n" + PROSE), (7, "ÉTÉ 漢字 🙂"),
        (8, (PROSE + ".\n") * 3000), (9, "x"), (10, "a\n\nb  c\r\n"), (10, "a\n\nb  c\r\n"), (None, "no id here"),
    ]
