"""Small made-up documents for the corpus operators, odd rows included."""

import pytest

WORDS = "harbour lantern copper meadow whisper granite velvet orchard thunder pebble saddle ribbon".split()


def prose(seed: int, words: int = 60) -> str:
    """Made-up text that hardly repeats itself: the words carry numbers in letters."""
    letters = "abcdefghij"
    return " ".join(
        WORDS[(seed * 7 + k) % 12] + "".join(letters[int(d)] for d in str(seed * 1000 + k)) for k in range(words)
    )


@pytest.fixture(scope="session")
def documents(spark):
    near = prose(1).split()
    near[30] = "changed"
    rows = [
        (1, prose(1), "en", "a", 5),
        (2, " ".join(near), "en", "a", 5),
        (3, prose(1).upper(), None, "a", 5),
        (4, prose(2), "de", "b", 5),
        (5, None, "en", "b", None),
        (6, "", None, None, 0),
        (7, " \n\t ", "de", "b", 3),
        (8, "One word", "en", None, 8),
        (9, "one WORD", "en", "c", 8),
        (10, "x" * 300_000, "de", "c", None),
        (11, prose(3) + " " + prose(3), "de", "c", None),
        (11, prose(3) + " " + prose(3), "de", "c", None),  # a repeated row
    ]
    # "score", "kept" and "shard" are names that operators add themselves.
    schema = "doc_id long, text string, lang string, source string, score long"
    frame = spark.createDataFrame(rows, schema)
    return frame.selectExpr("*", "'x' AS kept", "1 AS shard", "2 AS tokens")
