"""Words of a text and 64-bit hashes of words and word windows, computed with numpy inside a task.

A text is a byte string in UTF-8. Hashes are polynomials over the bytes (or over
the word hashes) modulo 2**64 with an odd base, read off one running sum and
then mixed, so that every window of a text costs the same whatever its width.
They depend on nothing but the bytes: equal on every executor and in every run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes of a word split at ASCII white space: everything but space, tab, line feeds and carriage return.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
#: Bytes of a word without ASCII punctuation: digits, lower-case letters and every byte of a non-ASCII character.
LETTER_OR_DIGIT = np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyz")) | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``length`` of each."""
    held = _powers.get(base)
    if held is None or len(held[0]) < length:
        size = max(1 << 16, 1 << int(length).bit_length())
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        held = _powers[base] = (tables[0], tables[1])
    return held


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASES[1]) -> np.ndarray:
    """One hash for the values from each start to the end beside it."""
    power, inverse = _power_tables(base, len(values) + 1)
    running = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=running[1:])
    return mix((running[ends] - running[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(text: bytes, word_bytes: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the text (A-Z lower-cased if asked), and where each word starts and ends."""
    data = np.frombuffer(text, dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    steps = np.diff(inside)
    return data, np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: bytes, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> np.ndarray:
    """One hash for each word of the text, in order."""
    data, starts, ends = word_spans(text, word_bytes, lower)
    return hash_ranges(data.astype(np.uint64) + np.uint64(1), starts, ends, _BASES[0])


def window_hashes(words: np.ndarray, width: int, second: bool = False) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; ``second`` gives an independent hash."""
    starts = np.arange(max(0, len(words) - width + 1))
    return hash_ranges(words, starts, starts + width, _BASES[second])


def text_bytes(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id and whole text of each document, the text as UTF-8 bytes; a null text is empty."""
    return docs.select(F.col(id_column), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
