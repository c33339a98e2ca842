import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import line_dedup
from cartwheel.llm.perfect_hash import PerfectHash

WHITE = " \t\n\v\f\r"


def plainly(rows, least_chars=40, least_documents=5):
    """The same result by plain Python, for (doc_id, text) rows."""
    capitals = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    key = lambda line: line.strip(WHITE).translate(capitals)
    order = lambda doc_id: -(1 << 63) if doc_id is None else doc_id
    holders = defaultdict(list)
    for doc_id, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            if len(line) >= least_chars:
                holders[line].append(order(doc_id))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < least_documents or max(holders[key(x)]) == order(doc_id)]
        most = max((len(held) for held in (holders[key(x)] for x in lines) if len(held) >= least_documents), default=0)
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept), most))
    return sorted(result, key=str)


def odd_rows():
    """Made-up texts with shared lines in many spellings, and odd rows."""
    pick = random.Random(3)
    shared = ["a line that is shared by many of the texts " + "x" * n for n in range(6)]
    shared += ["ÄÖÜ é " * 7, "y" * 39, "y" * 40, "好" * 40, "好" * 39]
    rows = [(None, None), (None, shared[0]), (1, ""), (2, "\n\n"), (3, "a\r\nb"), (4, "a\n" * 2000), (5, shared[0]), (5, shared[0])]
    for doc_id in range(10, 90):
        lines = []
        for _ in range(pick.randrange(12)):
            line = pick.choice(shared) if pick.random() < 0.4 else f"line {pick.random()} of one text alone, long enough to count"
            lines.append(pick.choice(["", " ", "\t\v"]) + pick.choice([line, line.upper() if line.isascii() else line]) + pick.choice(["", "\r", "  "]))
        rows.append((doc_id, "\n".join(lines)))
    return rows


def test_lines_equal_those_of_plain_python(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, shard string, place int")
    assert sorted(map(tuple, line_dedup.drop_shared_lines(docs.repartition(3)).collect()), key=str) == plainly(rows)


def test_small_shards_and_table_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_ROWS", 7)
    rows = odd_rows()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert sorted(map(tuple, line_dedup.drop_shared_lines(docs, 20, 3).collect()), key=str) == plainly(rows, 20, 3)


def test_empty_table(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=50, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 2**64 - 1)), max_size=300))
def test_perfect_hash_gives_each_key_a_place_of_its_own(keys):
    keys = np.array(sorted(keys), np.uint64).reshape(-1, 2)
    assert sorted(PerfectHash.build(keys).find(keys).tolist()) == list(range(len(keys)))
