"""Near duplicates, repeated passages, the language model, quality and the pipeline on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from anamnesis.llm import language_model, near_duplicates, quality, repeated_passages
from anamnesis.llm.words import word_hashes


def words_of(text, lower=True):
    data = (text or "").encode()
    return (bytes(b + 32 if 65 <= b <= 90 else b for b in data) if lower else data).split()


@pytest.fixture(scope="module")
def copied(texts):
    """Texts with chains of edited copies, copies in other case, and a passage that many share."""
    rng = random.Random(5)
    fresh = lambda n: [f"v{rng.randrange(4000)}" for _ in range(n)]
    found = list(texts)
    for size in (6, 12, 60, 300):
        base = fresh(size)
        for _ in range(12):
            base = list(base)
            for _ in range(max(1, size // 60)):
                base[rng.randrange(size)] = "edited"
            found.append(" ".join(base))
    passage = fresh(50)
    found += [" ".join(fresh(rng.randrange(60)) + passage + fresh(rng.randrange(60))) for _ in range(25)]
    return found + [found[-1].upper(), found[-2], " ".join(passage + passage)]


def test_groups_equal_all_pairs(make_docs, copied):
    sets = []
    for text in copied:
        w = words_of(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    smallest = list(range(len(copied)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((smallest[i], smallest[j]), reverse=True)
                smallest = [new if x == old else x for x in smallest]
    found = near_duplicates.near_duplicate_groups(make_docs(copied)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), smallest[i]) for i in range(len(copied))}
    kept = near_duplicates.keep_one_of_each(make_docs(copied))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(smallest)


def test_one_of_several_equal_rows_is_kept(make_docs):
    docs = make_docs(["a b c", "a b c", "other words", "d e f", "A b c"], ids=[1, 1, 1, 2, 3])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a b c"), (1, "other words"), (2, "d e f")]


def test_repeated_windows_are_removed_like_brute_force(make_docs, copied):
    window = repeated_passages.WINDOW_WORDS
    texts = [words_of(t, False) for t in copied]
    seen = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    for row in repeated_passages.repeated_word_report(make_docs(copied).repartition(3)).collect():
        own = texts[row.doc_id]
        gone = {i + k for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for k in range(window)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept.encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)


def test_no_documents_at_all(make_docs):
    nothing = make_docs([])
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert repeated_passages.repeated_word_report(nothing).count() == 0
    model, table = language_model.train(nothing)
    assert language_model.score_texts(nothing, model, table).count() == 0
    assert [r.score for r in language_model.score_texts(make_docs([None]), model, table).collect()] == [0.0]


@pytest.mark.parametrize("vocabulary, hot_pairs", [(65_535, 1 << 17), (20, 3)])
def test_model_adds_up_to_one_after_every_word(make_docs, vocabulary, hot_pairs):
    rng = np.random.default_rng(2)
    train = [" ".join(f"w{k}" for k in rng.zipf(1.5, 30) % 60) for _ in range(60)]
    model, table = language_model.train(make_docs(train), vocabulary, hot_pairs)
    known, held = sorted({w for t in train for w in t.split()}), {(r.before, r.word): (r.gain, r.n) for r in table.collect()}
    # After any beginning, the text ends or goes on with one of the known words or a new one.
    for start in ("w1 w2", "w3", "never"):
        ended = 10 ** language_model.score_texts(make_docs([start]), model, table).first().score
        steps = [prefix_probability(model, held, f"{start} {w}") for w in [*known, "unseen"]]
        assert (sum(steps) + ended) / prefix_probability(model, held, start) == pytest.approx(1, abs=1e-6)


def prefix_probability(model, held, text):
    """The probability that a text begins so, from the model's own tables."""
    codes = model.codes(word_hashes(text.encode())).tolist()
    score = 0.0
    for before, word in zip([0, *codes], codes):
        score += word_terms(model, held, word)[0] + word_terms(model, held, before)[1]
        score += held.get((before, word), (0.0, 0))[0]
    return 10 ** score


def word_terms(model, held, code):
    """A word's own log10 probability and the back-off weight after it."""
    if code >= 0:
        return np.log10(max(1, model.counts[code]) / model.mass), model.backoff[code]
    gain, n = held.get((code, 0), (0.0, model.once + 1))
    return np.log10(n / model.mass), gain - np.log10(n / (model.once + 1))


@pytest.mark.parametrize("cached_words, cached_pairs", [(65_535, 1 << 17), (20, 3), (0, 0)])
def test_scores_equal_brute_force_whatever_is_cached(make_docs, cached_words, cached_pairs):
    rng = np.random.default_rng(7)
    made = lambda n: [" ".join(f"w{k}" for k in rng.zipf(1.3, 40) % 300) for _ in range(n)]
    # "rare pair" stands six times and more, but both words are outside a small cache; nothing else follows "rare".
    train = made(50) + ["rare pair"] * 7
    texts = made(10) + ["rare pair", "rare w1", "pair rare", "new words", "", "rare pair"]
    ended = lambda t: [*t.split(), None]
    words = Counter(w for t in train for w in ended(t))
    pairs = Counter(p for t in train for p in zip(["<s>", *t.split()], ended(t)))
    discounts = language_model.good_turing(Counter(pairs.values()))
    once = sum(n == 1 for n in words.values()) + 1
    mass = sum(words.values()) + once
    followers = {}
    for (before, word), n in pairs.items():
        followers.setdefault(before, {})[word] = n

    def probability(before, word):
        after = followers.get(before, {})
        kept = {w: n * discounts[n if n <= language_model.DISCOUNTED else 0] for w, n in after.items()}
        total = sum(after.values())
        total += total == sum(kept.values())
        if word in after:
            return kept[word] / total
        free = (1 - sum(kept.values()) / total) / (1 - sum(words[w] for w in after) / mass) if after else 1
        return free * words.get(word, once) / mass

    model, table = language_model.train(make_docs(train), cached_words, cached_pairs)
    found = {r.doc_id: r.score for r in language_model.score_texts(make_docs(texts), model, table).collect()}
    assert found == {i: pytest.approx(sum(np.log10(probability(*p)) for p in zip(["<s>", *t.split()], ended(t))))
                     for i, t in enumerate(texts)}


def test_quality_is_learnt_and_constant_without_labels(spark, make_docs):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light", "evening"]) for _ in range(60))
    texts = [good() if i % 3 else good().replace(" ", "!!! $$$ ").upper() for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240, 2)] + [(999, 1), (1, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(make_docs(texts), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(make_docs(texts), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(1, 240, 2))
    unlabelled = quality.fit_quality(make_docs(texts), labels.limit(0))
    assert quality.keep_good(make_docs(texts), unlabelled).count() == len(texts)


def test_pipeline_stages_keep_the_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir)
        assert result.columns == docs.columns, name
        docs = spark.createDataFrame(result.toPandas(), docs.schema)
        if name != "source mix":
            assert docs.count() <= left
            left = docs.count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.count() == docs.count() > 0
