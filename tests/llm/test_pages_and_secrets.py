"""Page regions and secret patterns against plain versions.

All pages, credentials and tokens here are made up for the tests.
"""

import random
import re
import time

from quarry.llm import html_text, language, secret_scan


def test_best_region_is_the_best_of_all_regions():
    rng = random.Random(3)
    weights = {"word": 1.0, "linked": 0.25, "tag": -0.5, "div": -2.0}
    for _ in range(150):
        tokens = [(kind, "w " * rng.randint(0, 4) if kind in ("word", "linked") else " ", 0)
                  for kind in rng.choices(["word", "linked", "p", "div"], k=rng.randint(0, 25))]
        scores = [weights[k] * len(t.split()) if k in ("word", "linked") else weights.get(k, weights["tag"]) for k, t, _ in tokens]
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        start, end = html_text.best_region(tokens, weights)
        assert sum(scores[start:end]) == max(best, 0)


def test_the_region_names_the_article_and_takes_all_of_it():
    words = "The harbour was quiet and the boats lay still in the morning light. " * 3
    page = (f"<body><main><p>Short teaser.</p></main><article><a href='/x'>Linked headline</a><p>{words}</p>"
            "<ul><li><a href='/y'>Last link</a></ul></article><div>Outside</div></body>")
    assert html_text.main_text(page, html_text.DEFAULT_WEIGHTS) == f"Linked headline {words}Last link"


def test_unclosed_elements_take_linear_time():
    for tag in ("<svg>", "<select>", "<b ", "<p>x<textarea>", "<!--"):
        start = time.process_time()
        assert html_text.main_text("<article>some words here " + tag * 100_000, html_text.DEFAULT_WEIGHTS).startswith("some words here")
        assert time.process_time() - start < 10


def plain_spans(text):
    """The three patterned kinds, found without the operator's own patterns."""
    word = re.compile(r"password|passwd|secret|token|api_key|apikey", re.IGNORECASE | re.ASCII)
    found, at = [], 0
    while m := word.search(text, at):
        end, at = m.end(), m.start() + 1
        end += text[end:end + 1] in ("'", '"') and end < len(text)
        while text[end:end + 1] == " ":
            end += 1
        if text[end:end + 1] not in ("=", ":") or end >= len(text):
            continue
        end += 1
        while text[end:end + 1] == " ":
            end += 1
        end += text[end:end + 1] in ("'", '"') and end < len(text)
        value = re.match(r"[A-Za-z0-9+/_.=-]*", text[end:])[0]
        if value:
            at = end + len(value)
            found += [(m.start(), 0, at)] if len(value) >= 6 else []
    for kind, run, least in ((1, r"AKIA[A-Z0-9]+", 20), (2, r"[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(run, text) if len(m[0]) >= least]
    return [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_patterned_spans_equal_a_plain_search():
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "abc123", "x", "AKIA", "ABCDEFGH12345678",
             "0123456789ab", "deadbeef", ".", "é", "\n", "passwd"]
    novelty = secret_scan.novelty_meter()
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        spans = [s for s in secret_scan.find_spans(text, novelty, 120, 0.7) if s[0] != "novel"]
        assert spans == plain_spans(text), text


def test_long_texts_of_assignments_are_scanned_in_linear_time():
    rng = random.Random(5)
    text = " ".join(f'password = "{rng.getrandbits(60):x}Zq"' for _ in range(30_000))
    start = time.process_time()
    assert len(secret_scan.find_spans(text + " key" * 100_000, secret_scan.novelty_meter(), 120, 0.7)) >= 30_000
    assert time.process_time() - start < 20


def test_only_letters_count_for_the_language(spark):
    docs = spark.createDataFrame([(1, "½ ² ①"), (2, "the ½ word"), (3, "12 _ !")], "doc_id bigint, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, {"en": " the word "}).collect()}
    assert found == {1: "und", 2: "en", 3: "und"}
