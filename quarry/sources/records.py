"""Typed records from delimited files, with malformed records set apart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import INTEGER_PATTERN, parse_integer
from quarry.session import fresh_dir
from quarry.sources.files import write_with_quarantine

_RECORD = "_record"
# A number as programs write it, with an optional exponent.
NUMBER_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def load_untyped(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files with a header line each, every field as text; quoted fields may span lines."""
    return (spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("lineSep", "\n").csv(path))


def inferred_types(untyped: DataFrame) -> dict[str, str]:
    """``bigint``, ``double`` or ``string`` for every column of a table of texts, from all its rows.

    A column is ``bigint`` if all values are 64-bit whole numbers, else ``double`` if
    all are numbers, an exponent allowed.  A value with a needless leading zero, such
    as 007, is a code, which makes the column ``string``.  Nulls and empty values
    don't count.
    """
    def kind(c: str) -> Column:
        text = F.nullif(F.col(f"`{c}`"), F.lit(""))
        whole = text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
        return F.when(text.rlike(r"^[-+]?0[0-9]"), 2).when(whole, 0).when(text.rlike(NUMBER_PATTERN), 1).when(text.isNotNull(), 2)

    worst = untyped.agg(*[F.max(kind(c)).alias(f"k{i}") for i, c in enumerate(untyped.columns)]).first()
    return {c: ("bigint", "double", "string")[k or 0] for c, k in zip(untyped.columns, worst)}


def load_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files with a header line each, typed by ``inferred_types``; empty fields are null."""
    untyped = load_untyped(spark, path, sep)
    if not untyped.columns:
        return untyped
    return untyped.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kind).alias(c)
                            for c, kind in inferred_types(untyped).items()])


def load_delimited(spark: SparkSession, path: str, columns: Mapping[str, str], header: bool, sep: str = ",",
                   required: Sequence[str] = (), target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load delimited files into a typed table; return (good, quarantined).

    ``columns`` names the fields in file order and types each as ``string`` or
    ``bigint``.  Quoted fields may hold separators, line breaks and doubled
    quotes.  Empty fields are null.  A record is quarantined, with its text in
    ``record``, when it has too few or too many fields, when a ``bigint`` field
    holds anything but a 64-bit whole number, or when a ``required`` field is
    null.  Because a record may span lines, a file is read by one task: deliver
    large exports as many files.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, _RECORD])
    raw = (spark.read.schema(schema).option("header", header).option("sep", sep).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("lineSep", "\n").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _RECORD).csv(path))
    text = {c: F.nullif(F.col(c), F.lit("")) for c in columns}
    typed = {c: parse_integer(F.trim(text[c]), "bigint") if kind == "bigint" else text[c]
             for c, kind in columns.items()}
    ok = F.col(_RECORD).isNull()
    for c, kind in columns.items():
        if kind == "bigint":
            ok = ok & (text[c].isNull() | typed[c].isNotNull())
        if c in required:
            ok = ok & typed[c].isNotNull()
    record = F.when(~ok, F.coalesce(F.col(_RECORD), F.to_json(F.struct(*columns))))
    parsed = raw.select(*[typed[c].alias(c) for c in columns], ok.alias("ok"), record.alias("record"))
    return write_with_quarantine(parsed, "ok", list(columns), target or fresh_dir(spark, "records"))
