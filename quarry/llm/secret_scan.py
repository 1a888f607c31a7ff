r"""Finding credentials in text.

Three patterns find the usual forms: assignments such as ``password = ...``,
access key ids and long hexadecimal strings.  Secrets without such a form are
found by novelty: a candidate near a word such as "key" or "login" is compressed
with Zstandard together with the text around it, with a dictionary of common
identifiers preloaded.  Names and prose repeat what the compressor knows and add
few bytes; random strings add almost as many bytes as they have characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
STRETCH = 1024
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"""(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-](?:[A-Za-z0-9+/_=!#$^*~-]{6,}[A-Za-z0-9+/_=-])
    |(?<=")[^\s"]{8,}(?=")|(?<=')[^\s']{8,}(?=')""", re.VERBOSE)
QUOTED = re.compile(r"""(?<=")[^\s"]{8,}(?=")|(?<=')[^\s']{8,}(?=')""")
# The whole value of an assignment: up to the closing quote, or to a mark that ends values.
VALUE = re.compile(r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|credentials?)["']?\x20*[:=]\x20*
    (?:"(?P<double>[^\s"]+)"|'(?P<single>[^\s']+)'|(?P<bare>[^\s"'<>,;&(){}\[\]]*[A-Za-z0-9+/_=$-]))""",
                   re.IGNORECASE | re.ASCII | re.VERBOSE)
ADDRESS = re.compile(r"://|@[\w-]+\.\w")
SENSITIVE = re.compile(r"key|secret|token|passw|credential|auth|bearer|login|private|signature", re.IGNORECASE)

# Identifiers that are common in source code and configuration files.
IDENTIFIERS = """
access account address api application args array async await base64 boolean bucket buffer bytes cache callback
catch channel class client config connection const container content context cookie count create credentials
data database date debug default delete description digest document domain element email enabled encoding
endpoint environment error event exception export false file filter float format function handler hash header
host http https id image import index init input instance integer interface item json key label length level
library list local location login logger main manager map message method model module name namespace network
node null number object offset option output package page parameter parent password path payload port prefix
private process project property protected protocol provider public query queue random region register release
request resource response result return role root route schema secret server service session setting signature
size source start state static status storage string struct system table target template test thread timeout
timestamp token total true type update url user utf8 value variable vector version void window worker
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


def novelty_meter(level: int = 3) -> Callable[[str, str], float]:
    """A function of (context, candidate): compressed bytes that the candidate adds, per character."""
    import zstandard

    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=primed, write_content_size=False, write_checksum=False)

    def novelty(context: str, candidate: str) -> float:
        before = len(compressor.compress(context.encode()))
        return (len(compressor.compress((context + candidate).encode())) - before) / len(candidate)

    return novelty


def unlike_word(candidate: str) -> bool:
    """Whether a string could be random; names, words, dates and short numbers are not."""
    letters = [c for c in candidate if c.isalpha()]
    if any(c.isdigit() for c in candidate):
        return len(candidate) >= 16 or len(re.findall(r"[^\W\d_](?=\W?\d)|\d(?=\W?[^\W\d_])", candidate)) >= 2
    vowels = sum(c in "aeiouAEIOU" for c in letters) / max(1, len(letters))
    changes = sum(a.isupper() != b.isupper() for a, b in zip(letters, letters[1:])) / max(1, len(letters))
    return vowels < 0.35 and changes >= 0.35 or len(letters) >= 16 and vowels < 0.2


def find_spans(text: str, novelty: Callable[[str, str], float], context_chars: int, threshold: float) -> list[tuple]:
    """(kind, start, end) of every secret, by start and then by kind as listed in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    sensitive = [m.span() for m in SENSITIVE.finditer(text)]
    if not sensitive:
        return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]

    near: dict[int, set[tuple]] = defaultdict(set)    # spans by the stretches of text that they touch

    def place(span: tuple) -> None:
        for stretch in range(span[0] // STRETCH, span[2] // STRETCH + 1):
            near[stretch].add(span)

    def add(start: int, end: int, sure: bool = False) -> None:
        """Add the parts of a string that no span covers yet and that are new to the text before them."""
        parts, at = [], start
        touching = {x for stretch in range(start // STRETCH, end // STRETCH + 1) for x in near[stretch]}
        for s, _, e in sorted(x for x in touching if x[0] < end and start < x[2]):
            parts += [(at, s)] if at < s and text[s - 1] != "=" else []
            at = max(at, e)
        cut = at > start
        for a, b in parts + [(at, end)]:
            if any(c.isalnum() for c in text[a:b]) and (
                    sure and cut or b - a >= 6 and novelty(text[max(0, a - context_chars):a], text[a:b]) >= threshold):
                found.append((a, 3, b))
                place(found[-1])

    for span in found:
        place(span)
    for m in VALUE.finditer(text):
        add(*m.span(m.lastgroup), sure=True)
    searched, following = 0, CANDIDATE.search(text)
    for begin, finish in sensitive:
        at = max(searched, begin - context_chars)
        while following:
            if following.start() < at:
                following = CANDIDATE.search(text, at)
                continue
            start, end = following.span()
            if start > begin + context_chars:
                break
            searched = at = end
            quoted = QUOTED.match(text, start)
            if quoted and not ADDRESS.search(quoted[0]):
                searched = end = quoted.end()
            if (end <= begin or start >= finish) and unlike_word(text[start:end]) and not ADDRESS.search(text[start:end]):
                add(start, end)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context_chars: int = 120,
                 threshold: float = 0.7) -> DataFrame:
    """Secrets of every text: (id, secrets), an array of (kind, start, end) in characters, end exclusive.

    Every input row gives one row; a null or empty text has an empty array.
    ``threshold`` is the least novelty, in compressed bytes per character, of a
    candidate that no pattern matches; random base64 text measures about 0.75 to 1.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()
    out_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = novelty_meter()
        for whole in batches:
            for batch in slices(whole):
                spans = [[{"kind": k, "start": s, "end": e}
                          for k, s, e in find_spans(t or "", novelty, context_chars, threshold)]
                         for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, out_type)], names=["id", "secrets"])

    return chosen.mapInArrow(scan, f"`{id_col}` {id_type}, secrets {SPAN_TYPE}")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterned spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    patterned = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(spans_text(patterned), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"), count("novel").alias("n_novel"))


def redact(docs: DataFrame, mark: str = "[SECRET]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every secret in the texts by ``mark``; all other columns stay as they are.

    Overlapping spans are replaced once.  Null texts stay null.
    """
    position, text_type = docs.columns.index(text_col), docs.schema[text_col].dataType.simpleString()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def clean(text: str, novelty: Callable[[str, str], float]) -> str:
        parts, at = [], 0
        for _, start, end in find_spans(text, novelty, 120, 0.7):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = novelty_meter()
        for whole in batches:
            for batch in slices(whole):
                texts = [t and clean(t, novelty) for t in batch.column(position).to_pylist()]
                yield batch.set_column(position, text_col, pa.array(texts, batch.schema.field(position).type))

    assert text_type == "string", f"{text_col} must hold strings"
    return docs.mapInArrow(scan, fields)
