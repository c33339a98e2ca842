"""Conversations as single training texts, formatted with Spark expressions.

A conversation becomes ``### role: text</turn>`` per turn, one line for each
change of role; turns of the same role that follow each other share a header.
Strings of the template that occur inside a text are escaped, so that the text
can be read back and no user can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, AFTER_ROLE, END_OF_TURN = "### ", ": ", "</turn>"
LEARNT_ROLE = "assistant"

#: What is escaped, and how. The backslash comes first; reading back goes the other way round.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (END_OF_TURN, "\\t"), (":", "\\c"))
#: In texts, a colon is no control string.
TEXT_ESCAPES = ESCAPES[:3]
#: Long lists are summed up and read in groups of so many, which keeps the work near the length of a conversation.
GROUP = 256


def _replace(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column, escapes=TEXT_ESCAPES) -> Column:
    return _replace(text, list(escapes))


def unescape(text: Column, escapes=TEXT_ESCAPES) -> Column:
    return _replace(text, [(new, old) for old, new in reversed(escapes)])


def groups_of(name: str) -> Column:
    """The array column ``name`` cut into short arrays."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(name), F.lit(1)), F.lit(GROUP))
    return F.transform(starts, lambda start: F.slice(name, start, F.lit(GROUP)))


def running_totals(numbers: Column) -> Column:
    """0 and the sums of the first one, two ... numbers. Each step copies the list so far, so lists must be short."""
    return F.aggregate(numbers, F.array(F.lit(0)).cast("array<int>"), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` and ``loss_spans`` of every conversation.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    empty. Turns are ordered by number, those with the same number (or none,
    which come first) by role and text; repeated rows are repeated turns.
    ``loss_spans`` lists start and length, in code points of ``formatted``, of
    the texts that a model learns to write: those of the assistant.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # A block holds the turns from one change of role to the next.
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.get("turns", i - 1)["role"]))
    changed = gathered.select("conv_id", "turns", changes.alias("changes"))

    def block(first: Column, place: Column) -> Column:
        after = F.coalesce(F.get("changes", place + 1), F.size("turns"))
        return F.struct(F.col("turns")[first]["role"].alias("role"), F.slice("turns", first + 1, after - first)["text"].alias("texts"))

    merged = changed.select("conv_id", F.transform("changes", block).alias("blocks"))

    def piece(text: Column, learnt: Column) -> Column:
        return F.struct(text.alias("text"), learnt.alias("learnt"))

    def pieces(block: Column) -> Column:
        header = piece(F.concat(F.lit(HEADER), escape(block["role"], ESCAPES), F.lit(AFTER_ROLE)), F.lit(False))
        learnt = block["role"] == LEARNT_ROLE
        texts = F.transform(block["texts"], lambda text: F.array(piece(escape(text), learnt), piece(F.lit(END_OF_TURN), F.lit(False))))
        return F.concat(F.array(header), F.flatten(texts), F.array(piece(F.lit("\n"), F.lit(False))))

    parts = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("parts"))

    sized = parts.select("conv_id", "parts", F.transform("parts.text", F.length).alias("sizes"))
    grouped = sized.select("conv_id", "parts", F.transform(groups_of("sizes"), running_totals).alias("within"))
    before = running_totals(F.transform("within", lambda totals: F.element_at(totals, -1)))
    placed = grouped.select("conv_id", "parts", F.arrays_zip("within", F.slice(before, F.lit(1), F.size("within")).alias("before")).alias("groups"))
    starts = F.transform("groups", lambda group: F.transform(F.slice(group["within"], F.lit(1), F.size(group["within"]) - 1), lambda x: x + group["before"]))
    zipped = placed.select("conv_id", "parts", F.arrays_zip("parts", F.flatten(starts).alias("start")).alias("zipped"))
    learnt = F.filter("zipped", lambda part: part["parts"]["learnt"])
    spans = F.transform(learnt, lambda part: F.struct(part["start"].alias("start"), F.length(part["parts"]["text"]).alias("length")))
    return zipped.select("conv_id", F.array_join("parts.text", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""

    def turns(block: Column) -> Column:
        role = F.substring_index(block, AFTER_ROLE, 1)
        body = F.substring(block, F.length(role) + len(AFTER_ROLE) + 1, F.length(block))
        texts = F.split(body, END_OF_TURN, -1)
        own = F.slice(texts, F.lit(1), F.size(texts) - 1)  # behind the last end of turn stands the line break
        return F.transform(own, lambda text: F.struct(unescape(role, ESCAPES).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, HEADER, -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), turns))


def learnt_text(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, unescaped, with nothing between; takes the names of both columns.

    Finding a place in a text means reading up to it, so the spans of a group are read from the section that holds them.
    """

    def read(spans: Column) -> Column:
        first, last = spans[0]["start"], F.element_at(spans, -1)
        section = F.substring(F.col(formatted), first + 1, last["start"] + last["length"] - first)
        texts = F.transform(F.array(section), lambda own: F.transform(spans, lambda x: unescape(F.substring(own, x["start"] - first + 1, x["length"]))))
        return F.array_join(F.flatten(texts), "")

    groups = F.filter(groups_of(loss_spans), lambda spans: F.size(spans) > 0)
    return F.array_join(F.transform(groups, read), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: number of turns and checksums of turns and learnt text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt_text("formatted", "loss_spans").alias("learnt")
    )
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
