import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm import packing


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_plans_hold_every_piece_once(lengths):
    histogram = {length: lengths.count(length) for length in set(lengths)}
    placed = defaultdict(int)
    for run in packing.plan_sequences(histogram, 20):
        assert sum(length * uses for length, uses in run.filling) <= 20
        for length, uses in run.filling:
            placed[length] += run.repeats * uses
    assert dict(placed) == histogram


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=8), st.integers(1, 30))
def test_a_filling_wastes_as_little_as_possible(lengths, room):
    sums = {0}
    for length in lengths:
        sums |= {length + total for total in sums if length + total <= room}
    kinds = sorted(set(lengths))
    chosen = packing.best_filling(kinds, [lengths.count(x) for x in kinds], room)
    assert sum(kinds[place] * uses for place, uses in chosen.items()) == max(sums)


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def put(rest, free):
        nonlocal best
        if len(free) >= best:
            return
        if not rest:
            best = len(free)
            return
        for place in {room: i for i, room in enumerate(free) if room >= rest[0]}.values():
            put(rest[1:], [room - rest[0] * (i == place) for i, room in enumerate(free)])
        put(rest[1:], [*free, capacity - rest[0]])

    put(sorted(lengths, reverse=True), [])
    return best


def planned(lengths, capacity):
    return sum(run.repeats for run in packing.plan_sequences(Counter(lengths), capacity))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, 20), min_size=1, max_size=9))
def test_plans_have_the_fewest_sequences(lengths):
    assert planned(lengths, 30) == fewest(lengths, 30)


def test_short_and_many_pieces():
    assert planned([15, 14, 12, 11, 11, 9, 8, 7], 30) == 3
    assert planned([3] * 5000, 4096) == 4  # 1,365 of them fill a sequence but for one token
    assert planned([4] * 3000 + [4000, 3000, 2500], 4096) == 6
    assert planned([1] * 1_000_000, 4096) == 245


def test_sequences_are_full_and_gapless(spark, documents, tokenizer_path):
    texts = [None, "", "a b c", "word " * 45, "word " * 45] + ["few words here"] * 30 + [f"{'x ' * (n % 17)}" for n in range(60)]
    pieces = packing.cut_documents(documents(texts), tokenizer_path, 20)
    rows = packing.pack(pieces, 20).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    parts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = memoryview(bytes(row.ids)).cast("I").tolist()
        assert len(ids) == row.length and row.start == 20 * row.piece
        parts[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        whole = [token for _, ids in sorted(parts[doc_id]) for token in ids]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 20
    assert len(sequences) == math.ceil(sum(row.length for row in rows) / 20)


def test_empty_and_impossible_pieces(spark):
    none = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack(none, 10).columns == ["doc_id", "length", "sequence_id", "offset"]
    assert packing.pack(none, 10).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 11)], "doc_id long, length long"), 10)
