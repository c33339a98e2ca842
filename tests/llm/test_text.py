import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import text as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
texts = st.lists(st.one_of(st.none(), st.text("ab \n\té ", max_size=30)), max_size=8)


@settings(max_examples=150, deadline=None)
@given(texts, st.integers(1, 60))
def test_words_of_any_blocks(column, block_bytes):
    found = {}
    for block in T.blocks(pa.array(column, pa.string()), block_bytes):
        words = T.words(block)
        for text in range(len(block.bounds) - 1):
            own = slice(words.bounds[text], words.bounds[text + 1])
            spans = zip(words.starts[own], words.ends[own])
            found[block.first + text] = [block.data[a:b].tobytes().decode() for a, b in spans], words.hashes[own]
    assert {i: words for i, (words, _) in found.items()} == {i: WORD.findall(text or "") for i, text in enumerate(column)}
    spelled = {}
    for words, hashes in found.values():
        for word, value in zip(words, hashes):
            assert spelled.setdefault(word, value) == value
    assert len(set(spelled.values())) == len(spelled)


def test_windows_stay_inside_their_text():
    hashes, bounds = np.arange(7, dtype=np.uint64), np.array([0, 3, 3, 4, 7])
    keys, starts = T.windows(hashes, bounds, 2)
    assert starts.tolist() == [0, 1, 4, 5]
    assert len(set(keys.tolist())) == 4
    assert not len(T.windows(hashes, bounds, 4)[0])


def test_repeats_count_within_a_group():
    keys = np.array([1, 2, 1, 1, 2], np.uint64)
    marked, later = T.repeated(keys, np.array([0, 0, 0, 1, 0]))
    assert marked.tolist() == [True, True, True, False, True]
    assert later.sum() == 2
