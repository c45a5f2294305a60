"""Streaming jobs: restart from a checkpoint, arrival order and repeats do not change the result."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from anamnesis.plans.cases import current_versions
from anamnesis.sources.tables import CASE_ROWS_SCHEMA
from anamnesis.streaming import jobs

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


# Made-up deliveries: a correction, a late older version, exact repeats and an empty list.
BATCHES = [
    [("f_001.csv", 1, 30, "F", "Rhume", "['kaka', 'monika_@_7', 'no_such_key']", "cough", ts(2)),
     ("f_001.csv", 2, 60, "M", "Angor", "['monika_@_2', 'pevo']", "pain", ts(2)),
     ("f_001.csv", 2, 60, "M", "Angor", "['monika_@_2', 'pevo']", "pain", ts(2))],
    [("f_001.csv", 1, 31, "F", "Rhume", "['vomipe', 'kaka', 'kaka']", "cough", ts(5, 3)),
     ("f_002.csv", 1, 9, None, "Rhume", "[]", "cough", ts(5, 23))],
    [("f_001.csv", 1, 29, "F", "Rhume", "['monika_@_3']", "cough", ts(3)),
     ("f_002.csv", 1, 9, None, "Rhume", "[]", "cough", ts(5, 23))],
]


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CASE_ROWS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], CASE_ROWS_SCHEMA)


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return {name: os.path.join(base, name) for name in ("source", "checkpoint", "sink")}


def test_daily_intake_survives_restart(spark, folders):
    os.makedirs(folders["source"])
    write_batches(spark, os.path.join(folders["source"], "a"), BATCHES[:1])
    src = os.path.join(folders["source"], "*", "*")
    jobs.run_daily_intake(spark, src, folders["checkpoint"], folders["sink"])
    write_batches(spark, os.path.join(folders["source"], "b"), BATCHES[1:])
    out = {r["delivery_day"].day: r for r in
           jobs.run_daily_intake(spark, src, folders["checkpoint"], folders["sink"]).collect()}
    assert set(out) == {2, 3, 5}
    assert (out[2]["rows_received"], out[2]["new_lines"], out[2]["corrections"], out[2]["repeats"]) == (3, 2, 0, 1)
    assert (out[3]["rows_received"], out[3]["new_lines"], out[3]["corrections"]) == (1, 0, 1)
    assert (out[5]["rows_received"], out[5]["new_lines"], out[5]["corrections"], out[5]["repeats"]) == (3, 1, 1, 1)
    assert sum(r["new_lines"] for r in out.values()) == 3


def test_case_ingest_matches_batch_merge(spark, folders):
    write_batches(spark, folders["source"], list(reversed(BATCHES)))
    got = jobs.run_case_ingest(spark, os.path.join(folders["source"], "*"), folders["checkpoint"], folders["sink"])
    expected = current_versions(all_rows(spark))
    cols = ["source_file", "line_no", "age", "sex", "pathology", "evidences", "initial_evidence", "delivered_at"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    versions = {(r["source_file"], r["line_no"]): (r["versions"], r["first_delivered_at"]) for r in got.collect()}
    assert versions[("f_001.csv", 1)][0] == 3
    assert versions[("f_001.csv", 2)][0] == 1
    assert versions[("f_002.csv", 1)][0] == 1


def test_answer_load_keeps_current_versions_only(spark, folders, sf_dir):
    from anamnesis.plans.normalize import resolve_tokens
    from anamnesis.plans.store import store_for
    write_batches(spark, folders["source"], BATCHES)
    got = jobs.run_answer_load(spark, os.path.join(folders["source"], "*"), sf_dir, folders["checkpoint"], folders["sink"])
    current = current_versions(all_rows(spark))
    expected = resolve_tokens(store_for(spark, sf_dir), current, ["source_file", "line_no"]).where(
        F.col("reason").isNull()).select("source_file", "line_no", "position", "question_id", "option_id")
    assert sorted(got.collect()) == sorted(expected.collect())
    positions = sorted((r["source_file"], r["line_no"], r["position"]) for r in got.collect())
    assert positions == [("f_001.csv", 1, 1), ("f_001.csv", 1, 2), ("f_001.csv", 1, 3),
                         ("f_001.csv", 2, 1), ("f_001.csv", 2, 2)]


def test_daily_intake_matches_brute_force_with_a_hot_line(spark):
    import datetime as dt
    from collections import defaultdict
    base = dt.datetime(2026, 3, 1, 12, 0)
    triples = [("hot.csv", 1, base + dt.timedelta(days=d, hours=h), 1 + h % 3) for d in range(6) for h in range(0, 24, 4)]
    triples += [("f.csv", n, base + dt.timedelta(days=n % 4), 1) for n in range(1, 9)]
    triples += [("f.csv", 3, base + dt.timedelta(days=5), 2)]
    df = spark.createDataFrame(triples, "source_file string, line_no bigint, delivered_at timestamp, rows bigint")
    got = {r["delivery_day"]: (r["rows_received"], r["new_lines"], r["corrections"], r["repeats"])
           for r in jobs.daily_intake(df).collect()}
    first = {}
    for f, n, t, _ in triples:
        first[(f, n)] = min(first.get((f, n), t), t)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for f, n, t, rows in triples:
        day = want[t.date()]
        day[0] += rows
        day[1 if t == first[(f, n)] else 2] += 1
        day[3] += rows - 1
    assert got == {d: tuple(v) for d, v in want.items()}
