import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "digest string, copy string, row string, size string, label string, fingerprint string, kept string, words string")

LONG = " ".join(f"word{i % 977} is number {i}" for i in range(6000))
# Texts made up for the tests: copies, near copies, odd characters, licence wording.
TEXTS = [
    None, "", " \t\n", "one", "one", "o n\te", "One two", LONG, LONG + " end", LONG.replace(" ", "  "),
    "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0", "日本語   naïve \x00 𓀀 a▁b <|endoftext|> x",
    "permission is hereby granted, free of charge, to any person obtaining a copy of THAT software", "!!! ??? ...",
    "the quick brown fox jumps over the lazy dog " * 30, "the quick brown fox jumps over the lazy dog " * 30 + "again",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents: null ids and values, empty and long texts, repeated rows, clashing columns."""
    extra = ("x",) * 8
    rows = [(i, t, "en", ["b", "a", None][i % 3], None if t is None else len(t), *extra) for i, t in enumerate(TEXTS)]
    rows += [rows[6], rows[6], (None, "no id here", None, "a", None, *extra), (None, "one", None, None, None, *extra)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
