"""Lists of evidence tokens as numbers, so that what a case tells stays in the case's own row.

Tokens and the (question, answer) texts that they stand for are numbered in the
order of these texts; the catalogue bounds both. Looking all tokens of a batch up
at once costs less than a row for each token, and nothing has to be shuffled to
bring the answers of a case together again.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNANSWERED = "0"


def lists_of(rows: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    """One list for each of ``count`` rows from values with their row numbers in ascending order."""
    ends = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def flattened(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row number of every list element, and the elements."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def listed(literals: pa.Array) -> pa.ListArray:
    """The strings of Python-style list literals, read as ``functions.parse_list`` does; null for an empty list."""
    for mark in "[]'":
        literals = pc.replace_substring(literals, mark, "")
    return pc.split_pattern(pc.if_else(pc.equal(literals, ""), pa.scalar(None, literals.type), literals), ", ")


def distinct_items(rows: DataFrame, literals: str, name: str) -> DataFrame:
    """The distinct strings, as ``name``, in a column of list literals; each batch gives its own ones once."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pc.unique(listed(batch.column(0)).flatten())], [name])

    return rows.select(literals).mapInArrow(distinct, StructType().add(name, "string")).distinct()


def distinct_elements(rows: DataFrame, lists: str, name: str) -> DataFrame:
    """The distinct values, as ``name``, in a column of lists; each batch gives its own ones once."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pc.unique(batch.column(0).flatten())], [name])

    return rows.select(lists).mapInArrow(distinct, StructType().add(name, rows.schema[lists].dataType.elementType)).distinct()


def number_elements(rows: DataFrame, lists: str) -> DataFrame:
    """``rows`` with the strings in a column of lists as numbers, which sort as the strings do.

    For rows that are shuffled or read many times; the distinct strings must be few.
    """
    known = [r["element"] for r in distinct_elements(rows, lists, "element").sort("element").collect()]
    kept = [c for c in rows.columns if c != lists]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(known, pa.string())
        for batch in batches:
            owners, flat = flattened(batch.column(lists))
            numbers = lists_of(owners, pc.index_in(flat, value_set=strings), len(batch))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], numbers], [*kept, lists])

    return rows.mapInArrow(number, StructType([*rows.select(*kept).schema, *StructType.fromDDL(f"{lists} array<int>")]))


def load_tokens(cases: DataFrame, evidences: str, known: list[tuple[str, int, int]]) -> DataFrame:
    """``cases`` with the tokens of their list literals that are in ``known``: (token, question id, option id).

    ``positions`` counts from 1 in the literal; ``questions`` and ``options`` have the ids.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array([token for token, _, _ in known], pa.string())
        ids = [pa.array([row[k] for row in known], pa.int64()) for k in (1, 2)]
        for batch in batches:
            rows, flat = flattened(listed(batch.column(evidences)))
            found = pc.index_in(flat, value_set=tokens)
            loaded = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
            owners, found = rows[loaded], found.drop_null()
            positions = pa.array((loaded - np.searchsorted(rows, owners) + 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[lists_of(owners, x, len(batch)) for x in (positions, *[i.take(found) for i in ids])]],
                [*batch.schema.names, "positions", "questions", "options"])

    made = StructType.fromDDL("positions array<int>, questions array<long>, options array<long>")
    return cases.mapInArrow(load, StructType([*cases.schema, *made]))


@dataclasses.dataclass
class KnownAnswers:
    """Loadable tokens in the order of their question and answer texts, and these texts without repeats."""

    tokens: list[str]
    answer_of: np.ndarray
    answers: list[tuple[str, str]]

    @classmethod
    def of(cls, known: list[tuple[str, str, str]]) -> KnownAnswers:
        """From (question, answer, token), sorted."""
        answers = list(dict.fromkeys((question, answer) for question, answer, _ in known))
        places = {answer: i for i, answer in enumerate(answers)}
        return cls([token for _, _, token in known],
                   np.array([places[question, answer] for question, answer, _ in known], dtype=np.int64), answers)

    @property
    def question_of(self) -> np.ndarray:
        """The number of each answer's question; questions count in the order of their texts."""
        places = {q: i for i, q in enumerate(dict.fromkeys(q for q, _ in self.answers))}
        return np.array([places[q] for q, _ in self.answers], dtype=np.int64)

    def number(self, cases: DataFrame, evidences: str) -> DataFrame:
        """``cases`` with their tokens as numbers, in place of the column ``evidences`` of list literals.

        ``tokens`` has the number of every token, null for one that is not known;
        those are in ``rejected`` with their position from 1. ``answered`` has the
        smallest answer of each question text, sorted by question.
        """
        tokens, answer_of, question_of = self.tokens, self.answer_of, self.question_of
        kept = [c for c in cases.columns if c != evidences]

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, many = pa.array(tokens, pa.string()), max(len(answer_of), 1)
            for batch in batches:
                rows, flat = flattened(listed(batch.column(evidences)))
                found = pc.index_in(flat, value_set=known)
                missing = found.is_null().to_numpy(zero_copy_only=False)
                places = found.drop_null().to_numpy(zero_copy_only=False)
                given = np.unique(rows[~missing] * many + answer_of[places])
                owner, answer = given // many, given % many
                question = question_of[answer]
                first = np.ones(len(given), dtype=bool)
                first[1:] = (owner[1:] != owner[:-1]) | (question[1:] != question[:-1])
                starts = np.searchsorted(rows, rows[missing])
                rejected = pa.StructArray.from_arrays(
                    [pa.array((np.flatnonzero(missing) - starts + 1).astype(np.int32)), flat.filter(pa.array(missing))],
                    ["position", "token"])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in kept], lists_of(rows, found, len(batch)),
                     lists_of(owner[first], pa.array(answer[first].astype(np.int32)), len(batch)),
                     lists_of(rows[missing], rejected, len(batch))], [*kept, "tokens", "answered", "rejected"])

        made = StructType.fromDDL(
            "tokens array<int>, answered array<int>, rejected array<struct<position:int,token:string>>")
        return cases.mapInArrow(numbered, StructType([*cases.select(*kept).schema, *made]))

    def texts(self, numbers: str) -> Column:
        """An array of answer numbers as (question, answer) texts."""
        known = F.from_json(F.lit(json.dumps([{"question": q, "answer": a} for q, a in self.answers])),
                            "array<struct<question:string,answer:string>>")
        return F.transform(numbers, lambda i: F.get(known, i))

    def without_unanswered(self, numbers: str) -> Column:
        """An array of answer numbers without those that say '0'."""
        silent = F.from_json(F.lit(json.dumps([a == UNANSWERED for _, a in self.answers])), "array<boolean>")
        return F.filter(numbers, lambda i: ~F.get(silent, i))


def name_features(profiles: DataFrame, columns: list[tuple[str, str, bool]]) -> DataFrame:
    """``profiles`` with ``active``, the sorted names of their features, in place of sex, initial_evidence and answers.

    ``columns`` has the text, column name and binary flag of each question. A binary
    question answered '1' gives its column name; any other question, the sex and
    the initial evidence give column name + '_' + value.
    """
    kept = [c for c in profiles.columns if c not in ("sex", "initial_evidence", "answers")]
    places = {text: i for i, (text, _, _) in enumerate(columns)}
    binary = np.array([b for _, _, b in columns], dtype=bool)
    named = [name for _, name, _ in columns]

    def level(column: str, values: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(column, pc.fill_null(values, "null"), "_")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = pa.array(named, pa.string()), pa.array(list(places), pa.string())
        open_columns = np.flatnonzero(~binary)
        for batch in batches:
            everyone = np.arange(len(batch))
            rows, flat = flattened(batch.column("answers"))
            question = pc.fill_null(pc.index_in(flat.field("question"), value_set=texts), -1).to_numpy(zero_copy_only=False)
            asked = question >= 0
            yes = pc.fill_null(pc.equal(flat.field("answer"), "1"), False).to_numpy(zero_copy_only=False)
            marked, told = asked & binary[question] & yes, asked & ~binary[question]
            silent = np.ones((len(batch), len(columns)), dtype=bool)
            silent[rows[told], question[told]] = False
            silent_rows, silent_places = np.nonzero(silent[:, open_columns])
            parts = [(rows[marked], names.take(pa.array(question[marked]))),
                     (rows[told], pc.binary_join_element_wise(
                         names.take(pa.array(question[told])), flat.field("answer").filter(pa.array(told)), "_")),
                     (everyone, level("sex", batch.column("sex"))),
                     (everyone, level("initial_evidence", batch.column("initial_evidence")))]
            found = pa.chunked_array([values for _, values in parts], pa.string()).combine_chunks()
            defaults = pc.binary_join_element_wise(names.take(pa.array(open_columns)), UNANSWERED, "_")
            distinct = pc.unique(pa.chunked_array([found, defaults], pa.string()))
            distinct = distinct.take(pc.array_sort_indices(distinct))
            ranks = [pc.index_in(x, value_set=distinct).to_numpy(zero_copy_only=False) for x in (found, defaults)]
            owners = np.concatenate([*[r for r, _ in parts], silent_rows]).astype(np.int64)
            keys = np.sort(owners * len(distinct) + np.concatenate([ranks[0], ranks[1][silent_places]]))
            active = lists_of(keys // len(distinct), distinct.take(pa.array(keys % len(distinct))), len(batch))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], active], [*kept, "active"])

    schema = StructType([*profiles.select(*kept).schema, *StructType.fromDDL("active array<string>")])
    return profiles.mapInArrow(name, schema)


def spread_answers(patients: DataFrame, known: KnownAnswers, columns: list[tuple[str, str]]) -> DataFrame:
    """``patients`` with one column for each (question text, column name) in place of ``answered``; '0' if unanswered."""
    kept = [c for c in patients.columns if c != "answered"]
    places = {text: i for i, (text, _) in enumerate(columns)}
    column_of = np.array([places.get(q, len(columns)) for q, _ in known.answers], dtype=np.int64)
    texts = [a for _, a in known.answers] + [UNANSWERED]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = pa.array(texts, pa.string())
        for batch in batches:
            rows, flat = flattened(batch.column("answered"))
            numbers = flat.to_numpy(zero_copy_only=False)
            given = np.full((len(columns) + 1, len(batch)), len(texts) - 1)
            given[column_of[numbers], rows] = numbers
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *[answers.take(pa.array(column)) for column in given[:-1]]],
                [*kept, *[name for _, name in columns]])

    schema = patients.select(*kept).schema
    for _, name in columns:
        schema = schema.add(name, "string")
    return patients.mapInArrow(spread, schema)


def most_shared(cases: DataFrame, evidence_of: list[int], listed: np.ndarray, codes: list[str]) -> DataFrame:
    """``cases`` with the code that lists most of their evidences, in place of ``tokens``.

    ``evidence_of`` has the evidence of each token number, ``listed`` whether an
    evidence (row) is listed by a code (column). ``overlap`` counts each evidence
    once; the first code wins a tie, and a case without evidences has none.
    """
    kept = [c for c in cases.columns if c != "tokens"]
    evidence = np.array(evidence_of, dtype=np.int64)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, shared_by = pa.array(codes, pa.string()), listed.astype(np.float32)
        for batch in batches:
            rows, flat = flattened(batch.column("tokens"))
            loaded = flat.is_valid().to_numpy(zero_copy_only=False)
            told = np.zeros((len(batch), len(listed)), dtype=np.float32)
            told[rows[loaded], evidence[flat.drop_null().to_numpy(zero_copy_only=False)]] = 1.0
            shared = told @ shared_by
            best, silent = shared.argmax(axis=1), ~told.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], names.take(pa.array(best, mask=silent)),
                 pa.array(shared.max(axis=1).astype(np.int32))], [*kept, "predicted_code", "overlap"])

    return cases.mapInArrow(match, StructType([
        *cases.select(*kept).schema, *StructType.fromDDL("predicted_code string, overlap int")]))
