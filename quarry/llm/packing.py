"""Packing tokenized examples into training sequences by vector bin packing.

Every example has a vector of sizes: tokens, one segment, and tokens that bear
loss.  A sequence has a limit for each.  Sequences are filled one at a time: of
the waiting examples that fit, the one with the largest dot product between its
sizes and the room left goes in; when none fits, one is cut to fill the gap.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.sources.tables import read_table

END_ID = 1
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
# A word of western European letters and the marks after it: its parts are encoded apart, and lower-casing is safe.
_SIMPLE = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")
_CACHE_WORDS = 150_000


def byte_alphabet() -> dict[int, str]:
    """Printable character of every byte, as byte-level vocabularies write them.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from code point 256 on, in order.
    """
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in itself]
    return {b: chr(b) for b in itself} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts, for a lower-casing tokenizer whose tokens never span white space.

    Distinct words are encoded once and remembered; the ids of a text are the
    ids of its words in order, as little-endian 32-bit integers.  Common words are
    taken apart into letters and trailing marks, which have far fewer distinct
    values, and go straight to the merge step; all others take the whole way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge, self._alphabet = self._tokenizer.model.tokenize, byte_alphabet()
        self._known: dict[str, bytes] = {}
        self._letters: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def _whole(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        simple = _SIMPLE.fullmatch(word)
        if not simple:
            return self._whole(word)
        letters, marks = simple[1].lower(), simple[2]
        if letters not in self._letters:
            units = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self._alphabet)
            self._letters[letters] = b"".join(t.id.to_bytes(4, "little") for t in self._merge(units))
        if marks not in self._marks:
            self._marks[marks] = self._whole(marks)
        return self._letters[letters] + self._marks[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = []
        for store in (self._known, self._letters, self._marks):
            if len(store) > _CACHE_WORDS:
                store.clear()
        self._marks[""] = b""
        known = self._known
        for text in texts:
            words = (_SPACE.split(text) if _SEPARATORS.search(text) else text.split()) if text else []
            for word in set(words).difference(known):
                known[word] = self._word(word)
            found.append(b"".join(map(known.__getitem__, words)))
        return found


class Packer:
    """Examples that wait for a sequence, and the rule that fills sequences."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, min_piece: int):
        self.limits, self.min_piece = np.array([tokens, segments, loss_tokens], dtype=float), min_piece
        self.sizes = np.empty((0, 3))
        self.examples: list[list] = []  # [key, ids, next token, tokens without loss at the start]

    def add(self, examples: list[list]) -> None:
        self.examples += examples
        self.sizes = np.concatenate([self.sizes, np.array([self._size(e) for e in examples]).reshape(-1, 3)])

    @staticmethod
    def _size(e: list) -> tuple[int, int, int]:
        end = len(e[1]) // 4
        return end - e[2], 1, end - max(e[2], e[3])

    def waiting(self) -> int:
        return int(self.sizes[:, 0].sum())

    def fill(self, tokens: int) -> list[tuple]:
        """One sequence of at most ``tokens`` tokens: (key, start, ids, example's tokens, offset)."""
        room, pieces = np.minimum(self.limits, [tokens, np.inf, np.inf]), []
        while room.min() > 0 and self.examples:
            fits = (self.sizes <= room).all(axis=1)
            whole = bool(fits.any())
            at = int(np.where(fits, self.sizes / self.limits @ (room / self.limits), -1).argmax()) if whole \
                else int(self.sizes[:, 0].argmax())
            key, ids, start, quiet = self.examples[at]
            most = len(ids) // 4 - start
            length = most if whole else int(min(room[0], max(start, quiet) - start + room[2], most))
            if not whole and length < self.min_piece and pieces:
                break
            pieces.append((key, start, ids[4 * start:4 * (start + length)], len(ids) // 4, int(tokens - room[0])
                           if tokens <= self.limits[0] else int(self.limits[0] - room[0])))
            room -= [length, 1, max(0, start + length - max(start, quiet))]
            if length == most:
                self.examples[at] = self.examples[-1]
                self.sizes[at] = self.sizes[-1]
                self.examples.pop()
                self.sizes = self.sizes[:-1]
            else:
                self.examples[at][2] = start + length
                self.sizes[at] = self._size(self.examples[at])
        return pieces


def pack_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, max_tokens: int = 2048, max_segments: int = 256,
                   max_loss_tokens: int | None = None, end_id: int = END_ID, min_piece: int = 8,
                   waiting_sequences: int = 128) -> DataFrame:
    """Tokenize examples and pack them into sequences; one row per placed piece.

    An example is its optional prompt, which bears no loss, then its text, then
    ``end_id``.  Null texts count as empty, so their only token is ``end_id``.
    Each token lands in exactly one piece.  Returns (id, start, ids, doc_tokens,
    sequence_id, offset); ``ids`` holds little-endian 32-bit token ids.

    Every task packs its own input and keeps about ``waiting_sequences``
    sequences' worth of examples waiting, so no shuffle is needed and memory is
    bounded.  What is left at a task's end goes into sequences whose lengths are
    powers of two, which need no padding.  Sequence ids depend only on the
    partition and order of the input, so a repeated task gives the same result.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"),
                         (F.col(prompt_col) if prompt_col else F.lit(None)).cast("string").alias("prompt"))
    id_type = chosen.schema[0].dataType.simpleString()
    loss_limit = max_loss_tokens or max_tokens
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer_path), Packer(max_tokens, max_segments, loss_limit, min_piece)
        sequence = TaskContext.get().partitionId() << 33
        key_type = None

        def rows(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[tuple] = []
            while packer.waiting() > least:
                left = packer.waiting()
                pieces = packer.fill(max_tokens if left >= max_tokens else 1 << (left.bit_length() - 1))
                out += [(*p, sequence) for p in pieces]
                sequence += 1
            for at in range(0, len(out), 1024):
                keys, starts, ids, totals, offsets, sequences = zip(*out[at:at + 1024])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                    names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for whole in batches:
            key_type = whole.schema.field(0).type
            for batch in slices(whole, 512):
                prompts = encoder.encode(batch.column(2).to_pylist()) if prompt_col else [b""] * batch.num_rows
                texts = encoder.encode(batch.column(1).to_pylist())
                packer.add([[k, p + t + end, 0, len(p) // 4]
                            for k, p, t in zip(batch.column(0).to_pylist(), prompts, texts)])
                yield from rows(waiting_sequences * max_tokens)
        yield from rows(0)

    return chosen.mapInArrow(pack, f"`{id_col}` {id_type}, start bigint, ids binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents with their token ids, and the length and checksum of each piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(docs, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "ids")
