"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections one by one gives other tokens than encoding the document, so
the document is encoded once and each token's character span is joined with the
sections' spans.  A token that crosses a boundary belongs to the section that
holds its first character; a separator belongs to the section before it.  The
counts of a document's sections therefore add up to its token count.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.sources.tables import read_table

# How the vocabulary's text is split into pieces before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_starts(text: str, ids: np.ndarray, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character, and the end in characters, of every token of ``text``."""
    ends = np.cumsum(byte_lengths[ids])
    starts = ends - byte_lengths[ids]
    if text.isascii():
        return starts, ends
    lead = (np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80
    upto = np.concatenate([[0], np.cumsum(lead)])
    return upto[starts + 1] - 1, upto[ends]


def count_section_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                         separator: str = "\n") -> DataFrame:
    """Tokens of each section of every text, sections being split by ``separator``.

    Returns (id, section, start, n_chars, n_tokens, n_crossing): the section's
    number from 0, its first character and length without the separator, its
    tokens, and how many of them reach into a later section.  A null or empty text
    has one empty section.  ``ranks_path`` is a byte-pair vocabulary file.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        byte_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
        for whole in batches:
            for batch in slices(whole):
                rows, columns = [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    text = text or ""
                    lengths = np.array([len(part) for part in text.split(separator)], dtype=np.int64)
                    starts = np.cumsum(lengths + len(separator)) - lengths - len(separator)
                    ids = encoding.encode_to_numpy(text, disallowed_special=()) if text else np.empty(0, np.int64)
                    first, end = token_starts(text, ids, byte_lengths)
                    owner = np.searchsorted(starts, first, side="right") - 1
                    following = np.append(starts[1:], len(text) + 1)
                    rows.append(np.full(len(lengths), row))
                    columns.append(np.stack([np.arange(len(lengths)), starts, lengths,
                                             np.bincount(owner, minlength=len(lengths)),
                                             np.bincount(owner[end > following[owner]], minlength=len(lengths))]))
                if rows:
                    numbers = np.concatenate(columns, axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(x) for x in numbers)],
                        names=["id", "section", "start", "n_chars", "n_tokens", "n_crossing"])

    return chosen.mapInArrow(count, f"`{id_col}` {id_type}, section bigint, start bigint, n_chars bigint, "
                                    "n_tokens bigint, n_crossing bigint")


def document_section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read_table(spark, data_dir, "documents"), path)
