"""Physical plans: case rows are never shuffled for lookups, no row-at-a-time Python, no cartesian products."""

import pytest

from anamnesis.plans import answer_analytics, evaluation, exploration, normalize, profiles
from anamnesis.plans.cases import current_cases, merge_versions
from anamnesis.plans.normalize import resolve_tokens
from anamnesis.plans.profiles import build_long_table, dedupe_profiles, long_table, patient_answers, wide_table
from anamnesis.plans.store import StageStore, store_for


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_outside_broadcasts(df) -> list[str]:
    """Shuffle exchanges of the physical plan that do not feed a broadcast (lookup-sized) side."""
    found = []

    def walk(node, under_broadcast):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            walk(node.inputPlan(), under_broadcast)
            return
        if name == "BroadcastExchange":
            under_broadcast = True
        elif name == "Exchange" and not under_broadcast:
            found.append(node.simpleStringWithNodeId())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i), under_broadcast)

    walk(df._jdf.queryExecution().executedPlan(), False)
    return found


def test_long_table_uses_broadcast_joins_only(spark, sf_dir):
    store = store_for(spark, sf_dir)
    text = plan(build_long_table(store))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_token_resolution_is_narrow(spark, sf_dir):
    store = store_for(spark, sf_dir)
    resolved = resolve_tokens(store, current_cases(store), ["case_id"])
    assert shuffles_outside_broadcasts(resolved) == []
    assert "BatchEvalPython" not in plan(resolved)


def test_tokens_are_resolved_once_for_all_tables(spark, sf_dir, monkeypatch):
    resolved = []
    monkeypatch.setattr(normalize, "resolve_tokens", lambda *given: resolved.append(1) or resolve_tokens(*given))
    store = StageStore(spark, sf_dir)
    for table in (normalize.answers, normalize.token_rejects, long_table):
        table(store)
    assert len(resolved) == 1


class WatchedStore(StageStore):
    """Keeps the physical plan of each stage that it builds."""

    def stage(self, name, build):
        def watched():
            built = build()
            self.plans[name] = plan(built)
            return built
        return super().stage(name, watched)


def test_answers_of_a_case_are_never_gathered_again(spark, sf_dir):
    store = WatchedStore(spark, sf_dir)
    store.plans = {}
    for build in (profiles.feature_rows, wide_table):
        build(store)
    assert [name for name, text in store.plans.items() if "collect_list(struct(question" in text] == []
    assert "Exchange" not in store.plans["wide_table"]


def test_symptoms_are_matched_within_each_case(spark, sf_dir):
    store = WatchedStore(spark, sf_dir)
    store.plans = {}
    evaluation.symptom_match(store)
    assert "Aggregate" not in store.plans["symptom_match"] and "Join" not in store.plans["symptom_match"]


def test_profile_dedupe_combines_on_the_map_side(spark, sf_dir):
    store = store_for(spark, sf_dir)
    text = plan(dedupe_profiles(patient_answers(long_table(store))))
    assert "partial_min" in text and "partial_count" in text


def test_case_rows_are_shuffled_once_to_merge_and_number_them(spark, sf_dir):
    assert len(shuffles_outside_broadcasts(merge_versions(store_for(spark, sf_dir).table("case_rows")))) == 1


def test_cases_are_numbered_over_several_blocks_of_lines(spark):
    rows = spark.createDataFrame(
        [(file, line, 30, "M", "p", "[]", "e", day) for file, line, day in [
            ("b", 1, 1), ("a", 250_000, 1), ("a", 7, 1), ("a", 7, 2), ("a", 100_000, 1), ("a", 99_999, 1)]],
        "source_file string, line_no long, age int, sex string, pathology string, evidences string, "
        "initial_evidence string, delivered_at int")
    found = [tuple(r) for r in merge_versions(rows).select("case_id", "source_file", "line_no", "delivered_at").sort("case_id").collect()]
    assert found == [(0, "a", 7, 2), (1, "a", 99_999, 1), (2, "a", 100_000, 1), (3, "a", 250_000, 1), (4, "b", 1, 1)]


def test_scan_prunes_columns(spark, sf_dir):
    store = store_for(spark, sf_dir)
    text = plan(current_cases(store).select("case_id", "age"))
    assert "ReadSchema: struct<case_id:bigint,age:int>" in text


@pytest.mark.parametrize("job", [
    profiles.top_answers, exploration.crosstab_pathology_sex, exploration.age_band_severity_counts,
    answer_analytics.multi_answer_questions, answer_analytics.evidence_cooccurrence,
], ids=lambda f: f.__name__)
def test_no_python_rows_or_cartesian_products(spark, sf_dir, job):
    text = plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text



def test_wide_table_is_a_projection_of_the_answer_arrays(spark, sf_dir):
    store = store_for(spark, sf_dir)
    assert shuffles_outside_broadcasts(wide_table(store)) == []
