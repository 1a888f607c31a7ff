"""Words and word shingles of whole Arrow batches, hashed with NumPy.

Distinct words of a batch are normalised and hashed once; everything per
occurrence is array arithmetic, so the cost per word stays in nanoseconds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
# Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_NOT_WORD = re.compile(r"[\W_]+")
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], dtype=np.uint64)


def slices(batch: pa.RecordBatch, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of at most ``rows`` rows, to bound working memory."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(document of each word, dictionary code of each word, the distinct words).

    A null text has no words.
    """
    lists = pc.utf8_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(texts)), lengths), codes, encoded.dictionary.to_pylist()


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text: (document, 48-bit hash, count), sorted.

    Words are compared in lower case without punctuation; characters of scripts that
    are written without spaces are words of their own.  A text of one to four
    words has one shingle, its whole word sequence; a text without words has none.
    """
    texts = texts.cast(pa.string())
    if pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    doc, codes, words = split_words(texts)
    plain = [_NOT_WORD.sub("", w.lower()) for w in words]
    keep = np.array([bool(w) for w in plain], dtype=bool)
    hashes = pd.util.hash_array(np.array(plain, dtype=object), categorize=False) if plain else np.empty(0, np.uint64)
    if len(codes):
        chosen = keep[codes]
        doc, word = doc[chosen], hashes[codes[chosen]]
    else:
        word = np.empty(0, np.uint64)
    count = np.bincount(doc, minlength=len(texts))
    padded = np.where(count > 0, np.maximum(count, SHINGLE), 0)
    shift = (np.cumsum(padded) - padded) - (np.cumsum(count) - count)
    flat = np.ones(int(padded.sum()), dtype=np.uint64)
    flat[np.arange(len(word)) + shift[doc]] = word
    owner = np.repeat(np.arange(len(texts)), padded)
    n = len(flat) - SHINGLE + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_MULTIPLIERS):
        total += mix(flat[i:i + n] * factor)
    inside = owner[:n] == owner[SHINGLE - 1:]
    low = np.uint64((1 << 48) - 1)
    keys, counts = np.unique((mix(total[inside]) & low) | (owner[:n][inside].astype(np.uint64) << np.uint64(48)),
                             return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & low, counts
