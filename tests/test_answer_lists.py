"""Evidence lists and features as numbers, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from anamnesis.functions import parse_list
from anamnesis.operators.answer_lists import KnownAnswers, distinct_items, load_tokens

# Made up for the test: usual lists, empty and missing ones, and broken literals.
LITERALS = ["['a', 'b_@_1', 'a']", "[]", None, "", "['x']", "[, ]", "['a',, 'é b']", "a,b", "['']", "[' a']"]


def test_literals_are_read_as_by_parse_list(spark):
    rows = spark.createDataFrame(list(enumerate(LITERALS)), "id int, evidences string")
    wanted = {r["t"] for r in rows.select(F.explode(parse_list("evidences")).alias("t")).collect()}
    found = [r["t"] for r in distinct_items(rows, "evidences", "t").collect()]
    assert sorted(found) == sorted(wanted)
    known = KnownAnswers.of([("q", t, t) for t in sorted(wanted)])
    numbered = known.number(rows.withColumn("lists", parse_list("evidences")), "evidences").collect()
    assert len(numbered) == len(LITERALS)
    for r in numbered:
        assert [known.tokens[n] for n in r["tokens"]] == (r["lists"] or [])


def test_loaded_tokens_stay_in_the_row_of_their_case(spark):
    rows = spark.createDataFrame([(1, "['b', 'x', 'a', 'b']"), (2, "[]"), (3, None), (4, "['x']")], "id int, evidences string")
    found = {r["id"]: (r["positions"], r["questions"], r["options"])
             for r in load_tokens(rows, "evidences", [("a", 7, 70), ("b", 8, 80)]).collect()}
    assert found == {1: ([1, 3, 4], [8, 7, 8], [80, 70, 80]), 2: ([], [], []), 3: ([], [], []), 4: ([], [], [])}
