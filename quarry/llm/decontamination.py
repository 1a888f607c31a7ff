"""Finding benchmark items in training text, with a budget for edits.

If an item occurs with at most k edits, then at least one of any k + 1 pieces of
it occurs unchanged.  All pieces of all items are searched in one pass over each
text, and each hit is verified by the edit distance between the item and the text
around the hit, computed with Myers' bit-parallel method.  Short items must occur
as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.session import fresh_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

GRAM, GRAM_SLOTS = 8, 1 << 20


def normalise(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def best_distance(masks: dict[str, int], length: int, text: str) -> int:
    """Fewest edits between a pattern and any part of ``text``.

    ``masks`` has, for each character, a bit for every position where the pattern
    holds it.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, best = full, 0, length, length
    for ch in text:
        equal = masks.get(ch, 0)
        diagonal = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(across | plus))
        down = plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(diagonal | up))
        minus = up & diagonal
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of a text neither starts nor ends within a word."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def gram_slots(text: str) -> np.ndarray:
    """Hash slot of the eight characters from each position of a text on; a shorter text has one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    total = np.zeros(max(1, len(codes) - GRAM + 1), dtype=np.uint64)
    for i in range(min(GRAM, len(codes))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(total)] + np.uint64(1)
    return (total ^ (total >> np.uint64(32))) % np.uint64(GRAM_SLOTS)


def pieces(text: str, budget: int, weights: np.ndarray) -> list[tuple[str, int]]:
    """``budget`` + 1 pieces that cover a text, with their positions.

    Each has about the same share of the positions' ``weights``, and at least eight
    characters where the text is long enough.
    """
    parts = budget + 1
    least = min(GRAM, len(text) // parts)
    shares = np.cumsum(weights)
    cuts = [0]
    for i, cut in enumerate(np.searchsorted(shares, shares[-1] * np.arange(1, parts) / parts), 1):
        cuts.append(min(max(int(cut) + 1, cuts[-1] + least), len(text) - (parts - i) * least))
    cuts.append(len(text))
    return [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]


class ItemSearch:
    """Finds items in texts within their edit budgets; items under ``min_chars`` must be whole words.

    Many items may open with the same words, which then occur in many texts.  So the
    cuts between pieces follow how rare the characters are among all items: common
    wording shares a piece with rarer text.
    """

    def __init__(self, items: list[tuple], edit_rate: float, min_chars: int):
        import ahocorasick

        self.min_chars = min_chars
        self.items = [(key, text, int(len(text) * edit_rate)) for key, text in items]
        slots = [gram_slots(text) for _, text, _ in self.items]
        holders = np.zeros(GRAM_SLOTS, dtype=np.int64)
        for own in slots:
            holders[np.unique(own)] += 1
        places: dict[str, list[tuple[int, int]]] = {}
        self.masks: list[dict[str, int]] = []
        for number, (_, text, budget) in enumerate(self.items):
            rarity = 1 / holders[slots[number]] + 0.01
            for piece, at in pieces(text, budget, np.append(rarity, np.full(len(text) - len(rarity), rarity[-1]))):
                places.setdefault(piece, []).append((number, at))
            masks: dict[str, int] = {}
            for i, ch in enumerate(self._framed(text, text)):
                masks[ch] = masks.get(ch, 0) | 1 << i
            self.masks.append(masks)
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def _framed(self, item: str, text: str) -> str:
        """The text, between spaces for a short item, which must start and end with a word."""
        return f" {text} " if len(item) < self.min_chars else text

    def find(self, text: str) -> dict[int, int]:
        """Fewest edits of every item that occurs in ``text``, by the item's number."""
        found: dict[int, int] = {}
        tried: dict[int, int] = {}
        for end, (length, places) in self.automaton.iter(text) if self.items else ():
            for number, at in places:
                if found.get(number) == 0:
                    continue
                _, item, budget = self.items[number]
                start = end + 1 - length - at
                if start >= 0 and text.startswith(item, start) and (
                        len(item) >= self.min_chars or whole_words(text, start, start + len(item))):
                    found[number] = 0
                elif tried.get(number) != start and budget:
                    tried[number] = start  # further pieces at the same place add nothing
                    pattern, around = self._framed(item, item), self._framed(item, text)
                    near = around[max(0, start - budget):max(0, start + len(pattern) + budget)]
                    edits = best_distance(self.masks[number], len(pattern), near)
                    if edits <= budget and (pattern == item or edits == self._inner_distance(number, near)):
                        found[number] = min(edits, found.get(number, edits))
        return found

    def _inner_distance(self, number: int, near: str) -> int:
        """Fewest edits of a short item without the spaces around it; it is fewer where one of these was edited."""
        length = len(self.items[number][1])
        masks = {ch: mask >> 1 & (1 << length) - 1 for ch, mask in self.masks[number].items()}
        return best_distance(masks, length, near)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", edit_rate: float = 0.05,
                         min_chars: int = 40, block_chars: int = 4_000_000) -> DataFrame:
    """Documents that hold a benchmark item: one row (id, item, edits) per document and item.

    Texts are compared in lower case with single spaces.  An item may differ by
    ``edit_rate`` edits per character, so one under 20 characters must be unchanged.
    Items shorter than ``min_chars``, which ordinary text holds by chance within longer
    words, match only as whole words.
    Null and empty texts match nothing.  Equal rows of either table give equal rows here.

    Items reach the executors in blocks of about ``block_chars`` characters, each
    with its own pass over the documents.  A block's hits are stored and its items
    released before the next one is read, so memory is bounded for any benchmark.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .where(F.char_length("text") > 0))
    total = items.agg(F.sum(F.char_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()
    item_type = items.schema["item"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        texts = [(row.item, normalise(row.text)) for row in rows]
        shared = docs.sparkSession.sparkContext.broadcast([x for x in texts if x[1]])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = ItemSearch(shared.value, edit_rate, min_chars)
            for whole in batches:
                for batch in slices(whole):
                    hits = [(row, searcher.items[number][0], edits)
                            for row, text in enumerate(batch.column(1).to_pylist())
                            for number, edits in sorted(searcher.find(normalise(text)).items())]
                    if hits:
                        rows, keys, edits = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(rows)), pa.array(keys), pa.array(edits, pa.int64())],
                            names=["id", "item", "edits"])

        hits = chosen.mapInArrow(scan, f"`{id_col}` {id_type}, `{item_col}` {item_type}, edits bigint")
        stored = write_table(hits, fresh_dir(docs.sparkSession, "benchmark_hits"))
        shared.destroy()
        return stored

    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
