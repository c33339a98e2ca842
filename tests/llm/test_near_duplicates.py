import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import near_duplicates

short = st.lists(st.integers(0, 4), max_size=12)


@settings(max_examples=300, deadline=None)
@given(short, short, st.integers(0, 24))
def test_edits_equal_those_of_the_full_table(a, b, most):
    common = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            common[i + 1, j + 1] = common[i, j] + 1 if x == y else max(common[i, j + 1], common[i + 1, j])
    edits = len(a) + len(b) - 2 * common[-1, -1]
    assert near_duplicates.edits_within(np.array(a, int), np.array(b, int), most) == (edits if edits <= most else None)


def test_components_are_found_over_long_chains(spark):
    chain = [(n, n + 1) for n in range(40)] + [(100, 90), (90, 100), (95, 90), (7, 7)]
    found = {row.doc_id: row["class"] for row in near_duplicates.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in range(41)}, 90: 90, 95: 90, 100: 90}


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_classes_equal_those_of_all_pairs(documents):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(40))
    texts = [None, None, "", "...", "One two.", "one TWO", "a b c d e f g h", "a b c d e f g h i"]
    for size in (9, 30, 33, 120, 400):
        for _ in range(6):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 2, size // 40, size // 12):
                copy = list(base)
                for _ in range(edits):
                    copy[pick.randrange(size)] = word()
                texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(word() for _ in range(60)) for _ in range(30)]
    parts = [shingles(text) for text in texts]
    parent = list(range(len(texts)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    holders = defaultdict(list)
    for n, part in enumerate(parts):
        for shingle in part:
            holders[shingle].append(n)
    for n, m in {(n, m) for some in holders.values() for n in some for m in some if n < m}:
        if len(parts[n] & parts[m]) >= 0.8 * len(parts[n] | parts[m]):
            low, high = sorted((root(n), root(m)))
            parent[high] = low
    rows = near_duplicates.near_duplicate_classes(documents(texts)).collect()
    assert {row.doc_id: row.class_id for row in rows} == {n: root(n) for n in range(len(texts))}


def test_copies_alike_only_to_their_original_are_one_class(documents):
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    original = [word() for _ in range(300)]
    texts = []
    for _ in range(1000):
        copy = list(original)
        for place in pick.sample(range(300), 6):
            copy[place] = word()
        texts.append(" ".join(copy))
    texts.insert(700, " ".join(original))
    parts = [shingles(text) for text in texts]
    alike = lambda n, m: len(parts[n] & parts[m]) >= 0.8 * len(parts[n] | parts[m])
    assert all(alike(700, n) for n in range(1001)) and sum(alike(0, n) for n in range(1, 1001)) < 100
    rows = near_duplicates.near_duplicate_classes(documents(texts)).collect()
    assert {row.class_id for row in rows} == {0} and len(rows) == 1001


def test_an_empty_table_has_no_classes(documents):
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0
