"""Filtering stages on odd tables: nulls, repeated rows, clashing column names, very long words.

All texts here are made up for the tests.
"""

import pytest
from marquee.llm.words import Words

COLUMNS = "doc_id long, text string, own_id string, gone int, _id int, _lines int, `a.b` string"
ITEMS = "item_id string, text string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, f"own {i}", 1, 2, 3, "dotted") for i, t in rows], COLUMNS)


def test_long_words_differ_by_the_order_of_their_parts():
    a, b = b"a" * 4096, b"b" * 4096
    hashes = Words([a + b, b + a, a + b + b" short", a.upper() + b]).hashes.tolist()
    assert hashes[0] == hashes[2] == hashes[4] and len(set(hashes)) == 3
