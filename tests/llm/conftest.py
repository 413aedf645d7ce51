import pytest

#: Invented words with accents, punctuation, digits, runs of white space and special strings.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  two   three\n\n four\t five 's it's 12 345 (6)",
    " leading and trailing ",
    "é à l'été — “quoted” …  ñandú ▁ x ▁▁ y z 　 w",
    "a<|endoftext|> b <s> c </s>d <unk>",
    "日本語 の text 한국어 \U0001f600 \U0001f600x",
    "x" * 5000,
    "the same words again " * 20000,
    "the same words again " * 20000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests, with a missing id, a repeated row and columns whose names results also use."""
    rows = [(None if i == 4 else i, text, "en", f"src{i % 3}", 7, "x") for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int, score string").repartition(3)
