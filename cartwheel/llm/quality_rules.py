"""Rule-based quality filtering whose thresholds follow each language and source.

Fixed cut-offs that suit English web pages reject half of a German law corpus.
Here every (language, source) group gets its own bounds, from quantile sketches
of its documents; a document goes when it lies far outside its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.files import store

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Groups with fewer documents use the bounds of their whole language.
MIN_GROUP = 200
#: How far beyond the middle half of its group a document may lie, in widths of that half.
FENCE = 4.0

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


class Measure(NamedTuple):
    """A ratio of two counts; ``least`` is the smallest distance from the middle half that can reject."""

    over: str
    under: str
    least: float
    two_sided: bool = False


MEASURES = {
    "word_length": Measure("word_chars", "n_words", 1.2, True),
    "symbols": Measure("n_symbols", "n_words", 0.15),
    "repeated_lines": Measure("n_dup_lines", "n_lines", 0.5),
    "repeated_words": Measure("n_repeat_words", "n_words", 0.25),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def block_counts(block: T.Block) -> dict[str, np.ndarray]:
    """The counts of every text of a block.

    Words are separated by spaces and the control characters from tab to
    carriage return; a line counts if it has a word.
    """
    found = T.words(block)
    n_words = np.diff(found.bounds)
    # Code points are the bytes that don't continue one.
    characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    lengths = characters[found.ends] - characters[found.starts]

    lines = T.words(block, T.LINE_BREAK)
    filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    line_owner = T.owners(lines.bounds)
    _, later = T.repeated(lines.hashes[filled], line_owner[filled])

    keys, starts = T.windows(found.hashes, found.bounds, WINDOW)
    twice, _ = T.repeated(keys, T.owners(found.bounds)[starts])
    edges = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(edges, starts[twice], 1)
    np.add.at(edges, starts[twice] + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0

    texts = len(block.bounds) - 1
    return {
        "n_words": n_words,
        "word_chars": T.counts(lengths, found.bounds),
        "n_symbols": T.counts(_SYMBOLS[block.data], block.bounds),
        "n_lines": np.bincount(line_owner[filled], minlength=texts),
        "n_dup_lines": np.bincount(line_owner[filled][later], minlength=texts),
        "n_repeat_words": T.counts(covered, found.bounds),
    }


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text (null: no words)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch["text"]):
                found = block_counts(block)
                keys = batch.slice(block.first, len(block.bounds) - 1).select(["doc_id", "lang", "source"])
                yield pa.RecordBatch.from_arrays([*keys.columns, *(pa.array(found[x], pa.int64()) for x in COUNTS)], [*keys.schema.names, *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, source string, " + ", ".join(f"{x} long" for x in COUNTS)
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(count, schema)


def base_failed() -> Column:
    """Too short, or mostly made of repeated passages, whatever the group."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _value(name: str) -> Column:
    return F.try_divide(F.col(MEASURES[name].over), F.col(MEASURES[name].under))


def group_bounds(counts: DataFrame) -> DataFrame:
    """Per (lang, source), the lowest and highest accepted value of each measure.

    Each group is summed up in one quantile sketch per measure. Sketches are
    built before the shuffle, so a group with most of the rows costs no more
    than another, and small groups take the merged sketches of their language.
    """
    sketches = [F.kll_sketch_agg_double(_value(name)).alias(name) for name in MEASURES]
    groups = store(counts.where(~base_failed()).groupBy("lang", "source").agg(F.count("*").alias("size"), *sketches), "quality_rules")
    languages = groups.groupBy(F.col("lang").alias("whole")).agg(*(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES))
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("whole")))
    bounds = []
    for name, measure in MEASURES.items():
        sketch = F.when(F.col("size") < MIN_GROUP, F.col(f"all_{name}")).otherwise(F.col(name))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(measure.least))
        if measure.two_sided:
            bounds.append((low - reach).alias(f"min_{name}"))
        bounds.append((high + reach).alias(f"max_{name}"))
    return both.select("lang", "source", *bounds)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed``, the names of the bounds it breaks and ``kept``.

    ``docs`` has doc_id, text, lang and source; null languages and sources are
    groups of their own. Texts are read once. A group without any document
    that passes the base rules has no bounds and needs none.
    """
    counts = store(count_words(docs), "quality_rules")
    bounds = store(group_bounds(counts), "quality_rules").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counts.join(bounds, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    checks = []
    for name, measure in MEASURES.items():
        outside = _value(name) > F.col(f"max_{name}")
        if measure.two_sided:
            outside = outside | (_value(name) < F.col(f"min_{name}"))
        checks.append(F.when(outside, F.lit(name)))
    return joined.select(
        "doc_id", "lang", "source", *COUNTS, base_failed().alias("base_failed"), F.array_compact(F.array(*checks)).alias("broken")
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
