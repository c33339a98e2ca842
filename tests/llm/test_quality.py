import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.llm import quality_classifier, quality_rules
from cartwheel.llm import text as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, seen, later = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            later += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), later, len(covered)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aé# \n\t\x1c", max_size=60)), min_size=1, max_size=5))
def test_counts_equal_those_by_hand(column):
    for block in T.blocks(pa.array(column, pa.string()), 100):
        found = quality_rules.block_counts(block)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        for place in range(len(block.bounds) - 1):
            assert tuple(int(found[name][place]) for name in names) == counted(column[block.first + place])


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 7))) for _ in range(words)) + "."


def test_rules_follow_the_group(documents):
    # The second language has far longer words, which is no fault there.
    long_words = [re.sub(r"(\w+) (\w+) (\w+)", r"\1\2\3", prose(100 + n, 120)) for n in range(30)]
    texts = [prose(n) for n in range(30)] + long_words + [prose(500).replace(" ", " ### "), long_words[0], None, "", prose(900) + "\n" + "x y " * 40]
    langs = ["en"] * 30 + ["de"] * 30 + ["en", "en", None, "en", "en"]
    rows = {row.doc_id: row for row in quality_rules.apply_rules(documents(texts, langs, [None] * len(texts))).collect()}
    assert len(rows) == len(texts)
    assert all(rows[n].kept for n in range(60))
    assert "symbols" in rows[60].broken
    assert rows[61].broken == ["word_length"]
    assert rows[62].base_failed and rows[63].base_failed and rows[64].base_failed
    assert not any(rows[n].kept for n in range(60, 65))


def test_rules_on_an_empty_table(documents):
    assert quality_rules.apply_rules(documents([])).count() == 0


def test_isotonic_fit_never_falls():
    random = np.random.default_rng(0)
    for size in [1, 2, 3, 5, 10, 30, 300] * 20:
        raw = random.normal(size=size)
        knots, values = quality_classifier.isotonic(raw, (raw + random.normal(size=size) > 0).astype(float))
        assert (np.diff(knots) > 0).all() and (np.diff(values) > 0).all() and 0 < values[0] and values[-1] < 1


def test_classifier_on_documents_it_has_not_seen(spark, documents):
    good = [prose(n, 20 + n % 60) for n in range(240)]
    bad = [prose(1000 + n, 20 + n % 60).replace(" ", " ## ") if n % 2 else "spam " * (20 + n % 50) for n in range(120)]
    texts = good + bad + [None, "", "x"]
    labels = spark.createDataFrame([(n, int(n < 240)) for n in range(360)] + [(361, None)], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality_classifier.score(documents(texts), labels, F.col("doc_id") % 4 != 0).collect()}
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores.values())
    held_out = range(0, 360, 4)
    assert np.mean([(scores[n] >= 0.7) == (n < 240) for n in held_out]) > 0.95
    kept = quality_classifier.keep_good(documents(texts), labels, 0.5)
    assert kept.columns == documents([]).columns
    kept = {row.doc_id for row in kept.where("doc_id < 360").collect()}
    assert len(kept & set(range(240))) > 230 and len(kept - set(range(240))) < 6


def test_classifier_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(abs(row.score - 0.5) < 0.01 for row in quality_classifier.score(documents(["a b", None]), none).collect())
    assert quality_classifier.score(documents([]), none).count() == 0
