"""Language identification by cross-parsing entropy.

For each labelled language a suffix automaton is built over a sample of its
text.  A new text is parsed greedily into the longest phrases that occur in
that sample; text of the same language needs few long phrases, text of another
language many short ones.  Phrases run on across word ends, so they also tell
which words follow each other.  The texts of a batch are parsed side by side,
one letter of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.sources.tables import read_table

UNDETERMINED = "und"
STRETCH = 1024    # letters that are parsed in a row; a longer text is cut, which costs it a phrase at most for each cut
_DROPPED, _SPACE, _UNKNOWN = range(3)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for ch in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and ch not in moves[state]:
            moves[state][ch] = new
            state = link[state]
        if state >= 0:
            target = moves[state][ch]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(ch) == target:
                    moves[state][ch] = clone
                    state = link[state]
                link[target] = link[new] = clone
        last = new
    return moves


def running_letters(text: str) -> str:
    """A text's words in lower case, letters only; digits and marks say nothing about its language."""
    return " ".join("".join(c for c in text.lower() if c.isalpha() or c.isspace()).split())


class CrossParser:
    """Greedy longest-match parses of many texts by the suffix automata of several samples.

    The transitions of all automata lie in one open-addressing hash table, so that a
    step of every parse is a few NumPy operations.  State 0 has no transitions.
    Samples consist of letters and single spaces.
    """

    def __init__(self, samples: list[str]):
        signs = np.arange(0x110000, dtype=np.uint32).view("U1")
        self.codes = np.where(np.strings.isalpha(signs), _UNKNOWN, np.where(np.strings.isspace(signs), _SPACE, _DROPPED))
        known = sorted({ord(c) for sample in samples for c in sample if c.isalpha()})
        self.codes[known] = np.arange(len(known)) + _UNKNOWN + 1
        self.alphabet = len(known) + _UNKNOWN + 1
        self.first = np.zeros((len(samples), self.alphabet), dtype=np.int64)
        keys, targets, offset = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 1
        for first, sample in zip(self.first, samples):
            moves = suffix_automaton(sample)
            state = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            letter = self.codes[np.fromiter(map(ord, chain.from_iterable(moves)), np.int64, len(state))]
            target = np.fromiter(chain.from_iterable(m.values() for m in moves), np.int64, len(state)) + offset
            first[letter[state == 0]] = target[state == 0]
            keys.append((state + offset) * self.alphabet + letter)
            targets.append(target)
            offset += len(moves)
        self._store(np.concatenate(keys), np.concatenate(targets))

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _FACTOR) >> self.shift).view(np.int64)

    def _store(self, keys: np.ndarray, targets: np.ndarray) -> None:
        bits = (4 * len(keys) + 1).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.targets = np.full(1 << bits, -1), np.zeros(1 << bits, dtype=np.int32)
        place = self._place(keys)
        while len(keys):
            free = self.keys[place] < 0
            self.keys[place[free]] = keys[free]
            done = self.keys[place] == keys
            self.targets[place[done]] = targets[done]
            keys, targets, place = keys[~done], targets[~done], (place[~done] + 1) & self.last

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """The state that each (state, letter) key leads to, 0 where there is none."""
        place = self._place(keys)
        held = self.keys[place]
        other = np.flatnonzero((held != keys) & (held >= 0))
        while len(other):
            place[other] = (place[other] + 1) & self.last
            held[other] = self.keys[place[other]]
            other = other[(held[other] != keys[other]) & (held[other] >= 0)]
        return np.where(held == keys, self.targets[place], 0)

    def parse(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(whether each text has a letter, its number of phrases by each sample).

        A letter that a sample lacks is a phrase of its own.
        """
        padded = [f" {(text or '').lower()} " for text in texts]
        points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = self.codes[points]
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
        owner, letters = owner[letters != _DROPPED], letters[letters != _DROPPED]
        single = np.ones(len(letters), dtype=bool)    # of several spaces in a row the first one stays
        single[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (owner[1:] != owner[:-1])
        owner, letters = owner[single], letters[single]
        has_letter = np.bincount(owner[letters != _SPACE], minlength=len(texts)) > 0

        lengths = np.bincount(owner, minlength=len(texts))
        cuts = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(texts)), cuts)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * STRETCH
        size = np.minimum(lengths[text] - begin, STRETCH)
        order = np.argsort(-size, kind="stable")
        text, size, begin = text[order], size[order], (begin + (np.cumsum(lengths) - lengths)[text])[order]
        state = np.zeros((len(self.first), len(text)), dtype=np.int64)
        phrases = np.zeros(state.shape, dtype=np.int64)
        for step, active in enumerate(np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")):
            letter = letters[begin[:active] + step]
            following = self._follow((state[:, :active] * self.alphabet + letter).reshape(-1)).reshape(-1, active)
            ended = following == 0
            phrases[:, :active] += ended
            state[:, :active] = np.where(ended, self.first[:, letter], following)
        return has_letter, np.stack([np.bincount(text, row, len(texts)) for row in phrases], axis=1)


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     texts_per_language: int = 150, chars_per_language: int = 100_000) -> dict[str, str]:
    """A bounded sample of lower-cased text per language, chosen by a hash of the id.

    Rows without a language or text are left out.  Of each language at most
    ``texts_per_language`` texts are fetched, and no more once they have
    ``chars_per_language`` characters; of rows that repeat an id the lowest text counts.
    """
    order = Window.partitionBy("lang").orderBy("h", "id")
    ids = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
           .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("h"),
                   F.char_length(text_col).alias("size"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts_per_language)
           .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
           .where(F.coalesce("before", F.lit(0)) < chars_per_language).select("id").collect())
    rows = (labelled.where(F.col(id_col).isin([r.id for r in ids]) & F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                    F.substring(text_col, 1, chars_per_language).alias("text"))
            .groupBy("lang", "id").agg(F.min("text").alias("text")).collect()) if ids else []
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, str(r.id), r.text or "")):
        samples.setdefault(row.lang, []).append(running_letters(row.text or ""))
    joined = {lang: f" {' '.join(filter(None, texts))} "[:chars_per_language] for lang, texts in samples.items()}
    return {lang: text for lang, text in joined.items() if text.strip()}


def identify_language(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Predict the language of every text from the text alone.

    Returns (id, lang_pred, score): the language whose sample parses the text into
    the fewest phrases, each weighted by the bits that name a position in that
    sample, and its probability against the other languages.  Ties go to the
    alphabetically first language.  A text that is null or has no letter, and
    any text when there are no samples, gets ``und`` with score 0.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()
    languages = sorted(samples)
    shared = docs.sparkSession.sparkContext.broadcast({"texts": [samples[x] for x in languages]})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = shared.value    # lives as long as the worker process, so later tasks find the automata in it
        if "parser" not in built:
            built["parser"] = CrossParser(built["texts"])
        bits = np.log2([len(text) + 1 for text in built["texts"]])
        for whole in batches:
            for batch in slices(whole, 1024):
                names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
                if languages:
                    has_letter, phrases = built["parser"].parse(batch.column(1).to_pylist())
                    cost = phrases * bits
                    best = cost.argmin(axis=1)
                    share = 1 / np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -60)).sum(axis=1)
                    names = [languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)]
                    scores = np.where(has_letter, share, 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["id", "lang_pred", "score"])

    return chosen.mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the third that is kept out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(~held_out()))
    return identify_language(docs, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
