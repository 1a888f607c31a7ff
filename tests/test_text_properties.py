"""Property tests: the splitting rules against plain-Python versions of them."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions import text

# Short strings over an alphabet rich in separators, case and punctuation.
TEXTS = st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\nAB.!?é_1")), max_size=12),
                 min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_dropping_trailing(value: str, pattern: str) -> list[str]:
    pieces = re.split(pattern, value)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _run(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", column.alias("out")).orderBy("i").collect()]


@SETTINGS
@given(values=TEXTS)
def test_comma_fields(spark, values):
    got = _run(spark, values, text.split_keep_inner("v", ","))
    assert got == [split_dropping_trailing(v, ",") for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \tA,")), max_size=12)),
                       min_size=1, max_size=40))
def test_space_words(spark, values):
    got = _run(spark, values, text.space_words("v"))
    assert got == [[] if v is None else split_dropping_trailing(v, " ") for v in values]


@SETTINGS
@given(values=TEXTS)
def test_lower_whitespace_tokens(spark, values):
    got = _run(spark, values, text.lower_whitespace_tokens("v"))
    assert got == [split_dropping_trailing(v.lower(), r"[ \t\n\x0b\f\r]") for v in values]


@SETTINGS
@given(values=TEXTS)
def test_lower_words_have_no_empty_word(spark, values):
    got = _run(spark, values, text.lower_words("v"))
    assert got == [[w for w in re.split(r"[ \t\n\x0b\f\r]+", v.lower()) if w] for v in values]


@SETTINGS
@given(values=TEXTS)
def test_sentence_tokens(spark, values):
    def reference(v: str) -> list[list[str]]:
        sentences = re.split(r"(?<=[.!?])\s", v)
        out = []
        for s in sentences:
            toks = re.findall(r"(?:[^\W]|_)+|[^\w\s]", s)
            if toks:
                out.append(toks)
        return out
    got = _run(spark, values, text.sentence_tokens("v"))
    assert got == [reference(v) for v in values]


def _is_word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def _is_space(ch: str) -> bool:
    return ch in "\t\n\x0b\x0c\r\x85" or unicodedata.category(ch).startswith("Z")


def annotate_reference(value: str) -> list[list[str]]:
    """Character-by-character sentence and token splitting."""
    sentences, current, i = [], [], 0
    while i <= len(value):
        if i == len(value) or (i > 0 and value[i - 1] in ".!?" and _is_space(value[i])):
            sentences.append("".join(current))
            current = []
            i += 1
            continue
        current.append(value[i])
        i += 1
    out = []
    for s in sentences:
        toks, j = [], 0
        while j < len(s):
            if _is_word(s[j]):
                k = j
                while k < len(s) and _is_word(s[k]):
                    k += 1
                toks.append(s[j:k])
                j = k
            elif _is_space(s[j]):
                j += 1
            else:
                toks.append(s[j])
                j += 1
        if toks:
            out.append(toks)
    return out


# Letters of several scripts, Arabic-Indic and ASCII digits, a combining accent,
# no-break and ideographic spaces, next-line, punctuation and sentence ends.
UNICODE_TEXTS = st.lists(st.text(alphabet=st.sampled_from(
    list("aZßЖ日ع٣7_ \t\n.!?,-'́ 　\u0085…")), max_size=16), min_size=1, max_size=40)


@SETTINGS
@given(values=UNICODE_TEXTS)
def test_sentence_tokens_match_unicode_reference(spark, values):
    got = _run(spark, values, text.sentence_tokens("v"))
    assert got == [annotate_reference(v) for v in values]


@SETTINGS
@given(values=st.lists(st.text(alphabet=st.sampled_from(list("0123-+. ex\n")), max_size=8), min_size=1, max_size=40))
def test_numeric_rules(spark, values):
    from quarry.functions import numeric
    got = _run(spark, values, numeric.numeric_or_zero("v"))
    pattern = re.compile(r"[-+]?[0-9]*\.?[0-9]+")
    assert got == [float(v) if pattern.fullmatch(v) else 0.0 for v in values]
