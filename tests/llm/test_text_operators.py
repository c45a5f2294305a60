"""Contamination, mixing, URL rules, duplicates, token counts and token files against brute force."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anamnesis.llm import decontaminate, exact_duplicates, mixing, token_counts, token_files, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_contamination(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == item[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(name))
    return (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 10])
def test_contamination_equals_brute_force(spark, make_docs, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(decontaminate.benchmark_sets, "__defaults__", (10, 1, block_bytes))
    passage = " ".join(f"w{i}" for i in range(60, 75))
    items = [(2, passage), (10, passage.upper() + "!"), (3, "cat SAT"), (4, None), (5, ""), (6, "never seen here")]
    texts = texts[:10] + texts[12:] + ["prefix, " + passage.replace(" ", ", ") + " end", passage]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    report = decontaminate.contamination_report(make_docs(texts), benchmark).collect()
    assert len(report) == len(texts)
    for row in report:
        assert tuple(row[1:]) == brute_contamination(texts[row.doc_id], items), texts[row.doc_id]
    left = decontaminate.remove_contaminated(make_docs(texts), benchmark).select("doc_id").collect()
    assert {r[0] for r in left} == {i for i, t in enumerate(texts)
                                    if not brute_contamination(t, items[:2])[4]}


def test_short_items_condemn_only_where_they_stand_out(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "of course")], "item_id int, text string")
    texts = ["Quiz of the day\n who wrote hamlet \nA long answer follows here", "So: who wrote Hamlet?",
             "Nobody here knows who wrote Hamlet, or when it was", "It is, of course, only\nan everyday phrase", None]
    assert sorted(r.doc_id for r in decontaminate.remove_contaminated(make_docs(texts), benchmark).collect()) == [2, 3, 4]


def test_contamination_of_and_by_nothing(spark, make_docs):
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.contamination_report(make_docs(["a b", None]), nothing).agg(F.sum("n_hit")).first()[0] == 0
    assert decontaminate.contamination_report(make_docs([]), nothing).count() == 0


def test_mix_meets_targets_and_takes_whole_documents(make_docs):
    rng = np.random.default_rng(3)
    sources = [["big", "mid", "tiny", None][k] for k in rng.choice(4, 600, p=[0.7, 0.2, 0.02, 0.08])]
    texts = [" ".join(f"{i}x{j}" for j in range(rng.integers(0, 300))) or None for i in range(600)]
    docs = make_docs(texts, sources)
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    sizes = {s: sum(len(WORD.findall(t or "")) for t, x in zip(texts, sources) if x == s) for s in set(sources)}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, mixing.source_targets([sizes[s] for s in order], [5, 2, 1, 5])))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source in order:
        rows = [plan[i] for i in range(600) if sources[i] == source]
        assert all((r.source_size, r.target) == (sizes[source], pytest.approx(targets[source])) for r in rows)
        assert sum(r.taken for r in rows) == pytest.approx(targets[source], abs=mixing.BLOCK_WORDS)
        assert sum(r.taken % max(r.size, 1) > 0 for r in rows) <= 2 * (1 + sizes[source] // mixing.SHARD_WORDS)
    assert all(r.taken <= 3 * r.size for r in plan.values())
    mixed = mixing.mix_documents(docs.repartition(7))
    assert mixed.columns == docs.columns
    taken = {}
    for row in mixed.collect():
        assert row.text in texts[row.doc_id]
        taken[row.doc_id] = taken.get(row.doc_id, 0) + len(WORD.findall(row.text))
    assert taken == {i: r.taken for i, r in plan.items() if r.taken}


def test_mix_takes_rows_without_an_id_or_with_the_same_one(make_docs):
    texts = [" ".join(f"{i}x{j}" for j in range(50)) for i in range(12)]
    texts[8:] = [texts[8]] * 4  # rows 8 to 11 repeat each other in full
    docs = make_docs(texts, ["one"] * 12, [None] * 4 + [5] * 4 + [9] * 4)
    assert sorted(r.text for r in mixing.mix_documents(docs, block_words=1).collect()) == sorted(texts)


def test_mix_of_empty_tables(make_docs):
    assert mixing.plan_mix(make_docs([])).count() == 0
    assert [r.taken for r in mixing.plan_mix(make_docs([None, " "])).collect()] == [0, 0]


def test_apportionment_goes_to_the_highest_quotients():
    weights, seats = [53.0, 24.0, 0.0, 23.0, 7.5], 41
    won = [0] * 5
    for _ in range(seats):
        won[max(range(5), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
    assert mixing.apportion(weights, seats) == won


def brute_verdict(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = lower(host)
    best = None
    for kind, rule in rules:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            best = max(best or (0,), (len(rule), rule, kind))
    return host, path, best and best[1], best[2] if best else default


@pytest.mark.parametrize("bits", [url_rules.BITS_PER_KEY, 1])
def test_url_verdicts_equal_brute_force(spark, bits, monkeypatch):
    monkeypatch.setattr(url_rules, "BITS_PER_KEY", bits)  # filters that are nearly full err often, the cascade never
    urls = [None, "", "no scheme.net/", "http://", "x://a.NET", "http://net/", "http://internet/", "a://b://net/x",
            "http://a.example.net/en/1?q=/de/", "http://example.net/en", "https://Example.com/de/#x", "http://a.org/fr/\n",
            "http://example.net?x/en/"]
    urls += [f"http://h{i}.{d}/{p}/{i}" for i in range(40) for d in ("example.net", "example.com", "x.org", "net")
             for p in ("en", "de", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    for row in url_rules.judge_urls(pages, url_rules.RULES).collect():
        assert tuple(row[1:]) == brute_verdict(urls[row.page_id], url_rules.RULES), urls[row.page_id]
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: (F.length(text) % 5).cast("string")])
def test_duplicates_equal_brute_force(spark, make_docs, texts, tmp_path, digest):
    texts = texts + texts[::-1] + ["É", "é"]
    ids = list(range(len(texts)))
    ids[3] = ids[4]  # a repeated id
    make_docs(texts, ids=ids).repartition(3).write.parquet(str(tmp_path / "d"))
    groups = {}
    for i, text in zip(ids, texts):
        groups.setdefault(lower(text), []).append(i)
    expected = sorted((i, max(groups[lower(t)]), len(groups[lower(t)])) for i, t in zip(ids, texts))
    found = exact_duplicates.find_duplicates(spark, str(tmp_path / "d"), digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_duplicates_of_nothing(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "d"))
    assert exact_duplicates.find_duplicates(spark, str(tmp_path / "d")).count() == 0


def test_duplicate_state_goes_on_with_later_files(spark, tmp_path):
    def deliver(rows):
        spark.createDataFrame(rows, "doc_id long, digest string, file string, row long").write.mode("append").parquet(
            str(tmp_path / "in"))
        state = exact_duplicates.update_state(spark, str(tmp_path / "in"), str(tmp_path / "state"))
        return {r.digest: (r.group_size, r.keep.doc_id) for r in state.collect()}

    assert deliver([(1, "a", "f", 0), (2, "b", "f", 1)]) == {"a": (1, 1), "b": (1, 2)}
    assert deliver([(9, "a", "g", 0)]) == {"a": (2, 9), "b": (1, 2)}


def test_prefix_token_counts_equal_the_library(make_docs, texts):
    path = token_counts.vocabulary_path()
    library = Tokenizer.from_file(path)
    tokens = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for row in token_counts.prefix_counts(make_docs(texts), path, 5).collect():
        text = texts[row.doc_id] or ""
        counts = np.cumsum(np.frombuffer(row.steps, np.int8), dtype=int)
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), tokens(text))
        if len(text) < 500 and "<|" not in text:
            for k in range(1, len(text) + 1):
                assert counts[len(text[:k].encode()) - 1] == tokens(text[:k]), text[:k]
            fitting = [i + 1 for i, n in enumerate(counts) if n <= 5]
            assert row.budget_bytes == max(fitting, default=0)


def test_token_files_hold_every_id_in_order(spark, make_docs, texts, tmp_path):
    ids = [i * 7 % len(texts) for i in range(len(texts))]
    library = Tokenizer.from_file(token_files.vocabulary_path())
    token_files.write_token_files(make_docs(texts, ids=ids).repartition(5), str(tmp_path / "t"),
                                  token_files.vocabulary_path(), shard_tokens=50)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect())
    start = 0
    assert len(found) == len(texts)
    for row, text in zip(found, (t for _, t in sorted(zip(ids, texts), key=lambda x: x[0]))):
        expected = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row[1:]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    assert token_files.encode_documents(make_docs([])).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).zipf(1.4, 3001) % 700
    matrix = token_files.WaveletMatrix(token_files.WaveletMatrix.planes_of(ids), len(ids))
    assert (matrix.ids() == ids).all()
    for token in (0, 1, 2, 5, 699, 5000):
        places = np.flatnonzero(ids == token)
        assert [matrix.select(token, k) for k in range(min(20, len(places)))] == places[:20].tolist()
        assert matrix.select(token, len(places)) == -1
        assert [matrix.rank(token, at) for at in range(0, 3002, 97)] == [
            int((ids[:at] == token).sum()) for at in range(0, 3002, 97)]
    assert [matrix.access(i) for i in range(0, 3001, 53)] == ids[::53].tolist()
