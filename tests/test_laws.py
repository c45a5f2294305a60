"""Laws of the generic operators: numbering, running sums, sampling and splits do not depend on partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from anamnesis.functions import parse_list, split_token
from anamnesis.operators.keys import assign_ids, insert_if_absent, running_totals, upsert
from anamnesis.plans.cases import keyed_sample
from anamnesis.plans.catalogue import question_root_ancestor


@pytest.fixture(scope="module")
def rows(spark):
    # One hot key holding a third of the rows, to exercise range partitioning.
    data = [("hot" if i % 3 == 0 else f"k{i % 17}", i, float(i % 7)) for i in range(600)]
    return spark.createDataFrame(data, "k string, i long, v double")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_assign_ids_is_dense_and_ordered(spark, rows, parts):
    got = assign_ids(rows.repartition(parts), ["k", "i"], name="id", start=1, partitions=parts).collect()
    expected = sorted(((r["k"], r["i"]) for r in rows.collect()))
    by_id = sorted(got, key=lambda r: r["id"])
    assert [r["id"] for r in by_id] == list(range(1, len(expected) + 1))
    assert [(r["k"], r["i"]) for r in by_id] == expected


def test_running_totals_match_brute_force(rows):
    got = running_totals(rows, ["k", "i"], ["v"], partitions=5).collect()
    ordered = sorted(rows.collect(), key=lambda r: (r["k"], r["i"]))
    running, expected = 0.0, {}
    for r in ordered:
        running += r["v"]
        expected[(r["k"], r["i"])] = running
    assert all(abs(r["v_cum"] - expected[(r["k"], r["i"])]) < 1e-9 for r in got)


def test_keyed_sample_laws(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "case_id")
    small = {r["case_id"] for r in keyed_sample(ids, "case_id", 0.1).collect()}
    again = {r["case_id"] for r in keyed_sample(ids.repartition(7), "case_id", 0.1).collect()}
    large = {r["case_id"] for r in keyed_sample(ids, "case_id", 0.15).collect()}
    assert small == again and small <= large
    n, f = 20000, 0.15
    assert abs(len(large) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    for lo in range(0, n, n // 10):
        m = n // 10
        count = sum(lo <= x < lo + m for x in large)
        assert abs(count - m * f) <= 4 * math.sqrt(m * f * (1 - f))


def test_upsert_keeps_the_latest(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 5, "keep")], "k string, t int, v string")
    source = spark.createDataFrame([("a", 3, "new"), ("a", 2, "late"), ("c", 1, "add")], "k string, t int, v string")
    got = {r["k"]: r["v"] for r in upsert(target, source, ["k"], "t").collect()}
    assert got == {"a": "new", "b": "keep", "c": "add"}
    again = insert_if_absent(target, target, ["k"])
    assert again.count() == 0


def test_parse_list_and_tokens(spark):
    # Made-up evidence lists covering empty lists, repeated tokens and values holding the separator.
    df = spark.createDataFrame([("[]",), ("['a', 'b_@_V_1', 'a']",), ("['x_@_1_@_2']",)], "e string")
    got = [r["t"] for r in df.select(parse_list("e").alias("t")).collect()]
    assert got == [[], ["a", "b_@_V_1", "a"], ["x_@_1_@_2"]]
    tok = df.select(F.explode(parse_list("e")).alias("t")).select(split_token("t").alias("s")).collect()
    assert [(r["s"]["name"], r["s"]["value"]) for r in tok] == [("a", "1"), ("b", "V_1"), ("a", "1"),
                                                                ("x", "1_@_2")]


def test_root_ancestor_with_cycle(spark):
    links = [(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 5), (8, None)]
    df = spark.createDataFrame(links, "question_id long, parent_question_id long")
    got = {r["question_id"]: (r["root_question_id"], r["depth"]) for r in question_root_ancestor(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (None, None), 6: (None, None),
                   7: (None, None), 8: (8, 0)}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_wide_table_equals_a_pivot_of_the_long_table(spark, request, folder):
    from anamnesis.plans.profiles import DEMOGRAPHICS, long_table, question_column_list, wide_table
    from anamnesis.plans.store import store_for
    store = store_for(spark, request.getfixturevalue(folder))
    cols = question_column_list(store)
    pivoted = (long_table(store).groupBy("patient_id", *DEMOGRAPHICS)
               .pivot("question", [t for t, _, _ in cols]).agg(F.min("answer")))
    pivoted = pivoted.toDF("patient_id", *DEMOGRAPHICS, *[c for _, c, _ in cols])
    pivoted = pivoted.select("patient_id", *DEMOGRAPHICS,
                             *[F.coalesce(pivoted[c], F.lit("0")).alias(c) for _, c, _ in cols])
    wide = wide_table(store).select(*pivoted.columns)
    assert wide.count() == pivoted.count()
    assert wide.exceptAll(pivoted).count() == 0 and pivoted.exceptAll(wide).count() == 0


def test_pair_counts_match_brute_force(spark):
    import itertools
    from collections import Counter

    from anamnesis.operators.cooccurrence import pair_counts
    rows = [(["a", "b", "c"],), (["b", "c"],), ([],), (None,), (["c", "z"],), (["a", None, "c"],),
            (["a", "b", "c", "d"],), (["d"],)]
    items = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows * 3, "items array<string>").repartition(3)
    got = {(r["key_a"], r["key_b"]): r["rows"] for r in pair_counts(df, "items", items).collect()}
    want = Counter()
    for (held,) in rows * 3:
        kept = sorted({x for x in (held or []) if x in items})
        want.update(itertools.combinations(kept, 2))
    assert got == dict(want)
