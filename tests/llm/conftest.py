"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import re

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def words(text):
    """Lower-cased words as the operators count them."""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture()
def odd_documents(spark):
    """Documents with NULLs, white space only, repeated rows, a long text and a column named like a result."""
    # Texts made up for the test.
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n ", "en", "a", 4), (4, "one", "en", "b", 3),
            (5, "same words in both of these texts", "en", None, 33), (6, "same words in both of these texts", "en", "b", 33),
            (7, "Übergröße naïve 東京 \U0001f600 end", "de", "a", 25), (8, "long " * 40_000 + "<|endoftext|> tail", "en", "a", 200_018),
            (8, "long " * 40_000 + "<|endoftext|> tail", "en", "a", 200_018)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.selectExpr("*", "'kept' AS score", "'kept' AS fingerprint", "'kept' AS id")
