"""How the tokens of two tokenizers correspond in the same texts.

A byte-level tokenizer (A) and a sentence-piece tokenizer (B) cut a text at
different bytes. Each token's start is looked up among the other side's tokens,
which gives the token that covers it; both directions together give all overlaps.
Where overlapping tokens also end together, a group of tokens ends that stand for the
same bytes in both vocabularies.

Tokens never reach beyond a run of white space and the word after it, so
each distinct run is encoded once and its ids are then copied into place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import text as T
from cartwheel.llm.files import store
from cartwheel.llm.tokenization import WordEncoder

#: Text that is aligned at once, unless a single text is longer.
PART_BYTES = 1 << 20
#: Ids a worker remembers before it starts again.
REMEMBERED_IDS = 1 << 20
#: White space beyond ASCII, which a tokenizer joins with plain spaces: such texts are encoded whole.
_OTHER_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode() * 3
_encoders: dict[tuple[str, str], tuple["RunEncoder", "RunEncoder"]] = {}


def byte_letters() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + place): byte for place, byte in enumerate(hidden)}


class RunEncoder(WordEncoder):
    """Ids of runs of text, each encoded once. ``spelling`` gives the bytes of every token."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelling: list[bytes]):
        self.encode_runs = encode
        self.spelling = spelling
        self.sizes = np.array([len(x) for x in spelling], np.int64)
        self.dtype = np.dtype(np.int32)
        self._forget()

    def _forget(self) -> None:
        super()._forget()
        self.exact = np.zeros(0, bool)

    def _spelled(self, runs: list[str], ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether the tokens of each run spell it. Mostly all do, which one comparison and the lengths show."""
        written = [run.encode() for run in runs]
        bounds = np.concatenate(([0], np.cumsum(self.sizes[ids])))[np.concatenate(([0], ends))]
        spelled = b"".join(map(self.spelling.__getitem__, ids.tolist()))
        if spelled == b"".join(written) and np.array_equal(np.diff(bounds), [len(x) for x in written]):
            return np.ones(len(runs), bool)
        return np.array([spelled[start:end] == x for start, end, x in zip(bounds.tolist(), bounds[1:].tolist(), written)], bool)

    def run_ids(self, runs: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, where each run's begin (and the last end), and whether its tokens spell each run."""
        if self.filled > REMEMBERED_IDS:
            self._forget()
        types = runs.dictionary.to_pylist()
        new = [run for run in types if run not in self.known]
        if new:
            found = self.encode_runs(new)
            ids, ends = np.array(list(chain.from_iterable(found)), self.dtype), np.cumsum([len(x) for x in found])
            self._remember(new, ids, ends)
            self.exact = np.concatenate((self.exact, self._spelled(new, ids, ends)))
        index = np.fromiter(map(self.known.__getitem__, types), np.int64, len(types))[np.asarray(runs.indices)]
        return *self._gather(index), self.exact[index]


def byte_level_encoder(path: str) -> RunEncoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    spelling = [b""] * tokenizer.get_vocab_size()
    for token, index in tokenizer.get_vocab().items():
        spelling[index] = bytes(letters[x] for x in token) if all(x in letters for x in token) else _UNKNOWN
    return RunEncoder(lambda runs: [x.ids for x in tokenizer.encode_batch_fast(runs, add_special_tokens=False)], spelling)


def sentence_piece_encoder(path: str) -> RunEncoder:
    """This tokenizer puts a space before every text itself, so one is taken off each run before."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    space = model.piece_to_id("▁")
    spelling = []
    for index in range(model.get_piece_size()):
        piece = model.id_to_piece(index)
        byte = _BYTE_PIECE.fullmatch(piece)
        special = model.is_control(index) or model.is_unknown(index)
        spelling.append(_UNKNOWN if special else bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(runs: list[str]) -> list[list[int]]:
        found = model.encode([run.removeprefix(" ") for run in runs], num_threads=1)
        return [ids if run[0] == " " else ids[1:] if ids[:1] == [space] else [] for run, ids in zip(runs, found)]

    return RunEncoder(encode, spelling)


def encoders(a_path: str, b_path: str) -> tuple[RunEncoder, RunEncoder]:
    """The worker's encoders, with the runs they already know."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if (a_path, b_path) not in _encoders:
        _encoders[a_path, b_path] = byte_level_encoder(a_path), sentence_piece_encoder(b_path)
    return _encoders[a_path, b_path]


def _runs(data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before each run of white space, but ``whole`` ones not at all; also where each text's runs begin."""
    blank = T.WHITE_SPACE[data]
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins &= ~np.repeat(whole, np.diff(bounds))
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return runs.dictionary_encode(), np.searchsorted(starts, bounds)


def _encode(texts: pa.Array, both: tuple[RunEncoder, RunEncoder]) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Ids of texts that aren't empty, by both tokenizers, and where each text's begin; first, which texts are spelled exactly."""
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    whole = np.asarray(pc.match_substring_regex(texts, _OTHER_SPACE))
    for last in (False, True):
        [block] = T.blocks(spaced, spaced.nbytes + 1)
        runs, bounds = _runs(block.data, block.bounds, whole)
        found = [encoder.run_ids(runs) for encoder in both]
        exact = np.logical_and.reduceat(found[0][2] & found[1][2], bounds[:-1])
        if last or (exact | whole).all():
            break
        whole = whole | ~exact
    return exact, [(ids, ends[bounds]) for ids, ends, _ in found]


def overlaps(a_starts: np.ndarray, b_starts: np.ndarray) -> pd.DataFrame:
    """All pairs of tokens (``a``, ``b``: their places) that share a byte, given where the tokens of each side start.

    Both sides cover the same bytes from the first start on.
    """
    a = pd.DataFrame({"byte": a_starts, "a": np.arange(len(a_starts))})
    b = pd.DataFrame({"byte": b_starts, "b": np.arange(len(b_starts))})
    under_a = pd.merge_asof(a, b, on="byte")
    under_b = pd.merge_asof(b, a, on="byte")
    apart = under_b[a_starts[under_b["a"].to_numpy()] != under_b["byte"].to_numpy()]
    return pd.concat([under_a[["a", "b"]], apart[["a", "b"]]], ignore_index=True)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into rows with a bounded amount of text."""
    for batch in batches:
        for block in T.blocks(batch["text"], PART_BYTES):
            yield batch.slice(block.first, len(block.bounds) - 1)


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokens of each text by two tokenizers, in the smallest groups that stand for the same bytes.

    ``a_path`` names a byte-level tokenizer's file, ``b_path`` a sentence-piece
    model that puts a space before each text; A gets the same space. Strings of
    special tokens are plain text. Returns doc_id, a_ids and b_ids, and for each
    group how many tokens of either side it has: a_sizes and b_sizes. A text
    that is null or empty, or that a tokenizer doesn't give back byte for byte,
    has empty lists. Each row is aligned by itself, whatever its id; memory
    follows the longest text.
    """

    def align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoders(a_path, b_path)
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"], *align_texts(part["text"], both)], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return docs.select("doc_id", "text").mapInArrow(align_rows, schema)


def align_texts(texts: pa.Array, both: tuple[RunEncoder, RunEncoder]) -> list[pa.Array]:
    """The ids of both sides and the group sizes of both sides, as one list for each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    filled = np.flatnonzero(pc.not_equal(texts, ""))
    counts = np.zeros((4, len(texts)), np.int64)
    values = [np.zeros(0, np.int32)] * 4
    if len(filled):
        exact, sides = _encode(texts.take(pa.array(filled)), both)
        sides = [(ids[np.repeat(exact, np.diff(bounds))], np.diff(bounds)[exact]) for ids, bounds in sides]
        filled = filled[exact]
    if len(filled):
        ends = [np.cumsum(encoder.sizes[ids]) for encoder, (ids, _) in zip(both, sides)]
        pairs = overlaps(*(np.concatenate(([0], x[:-1])) for x in ends))
        a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
        together = ends[0][a] == ends[1][b]
        values = [ids for ids, _ in sides]
        for side, last in enumerate((a[together], b[together])):
            last = np.sort(last) + 1
            text_ends = np.cumsum(sides[side][1])
            counts[side, filled] = sides[side][1]
            counts[2 + side, filled] = np.diff(np.searchsorted(last, text_ends, "right"), prepend=0)
            values.append(np.diff(last, prepend=0).astype(np.int32))
    offsets = np.concatenate((np.zeros((4, 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
    return [pa.ListArray.from_arrays(pa.array(x, pa.int32()), pa.array(y, pa.int32())) for x, y in zip(offsets, values)]


class Groups:
    """What ``align_texts`` returns, as flat arrays."""

    def __init__(self, columns: list[pa.Array]):
        self.a_ids, self.b_ids, self.a_sizes, self.b_sizes = (np.asarray(x.flatten()).astype(np.int64) for x in columns)
        self.a_bounds, self.b_bounds, self.bounds, _ = (np.asarray(x.offsets).astype(np.int64) for x in columns)

    def links(self) -> np.ndarray:
        """The ids of the last token of A and of B in each group, which end together."""
        return np.column_stack((self.a_ids[np.cumsum(self.a_sizes) - 1], self.b_ids[np.cumsum(self.b_sizes) - 1]))


class GroupTexts:
    """Groups written as ``a1,a2|b1;a3|b2,b3``, from ready strings for each id and the sign behind it."""

    def __init__(self) -> None:
        self.strings = {sign: np.zeros(0, object) for sign in ",|;"}

    def _of(self, ids: np.ndarray, sign: str) -> np.ndarray:
        known = self.strings[sign]
        if len(ids) and ids.max() >= len(known):
            known = self.strings[sign] = np.array([f"{x}{sign}" for x in range(int(ids.max()) + 1)], object)
        return known[ids]

    def digests(self, groups: Groups) -> list[str]:
        """Of each row, the SHA-256 of its groups; an empty string where there are none."""
        a_last, b_last = np.cumsum(groups.a_sizes), np.cumsum(groups.b_sizes)
        a_places = np.arange(len(groups.a_ids)) + np.repeat(b_last - groups.b_sizes, groups.a_sizes)
        b_places = np.arange(len(groups.b_ids)) + np.repeat(a_last, groups.b_sizes)
        parts = np.zeros(len(a_places) + len(b_places), object)
        parts[a_places], parts[b_places] = self._of(groups.a_ids, ","), self._of(groups.b_ids, ",")
        parts[a_places[a_last - 1]] = self._of(groups.a_ids[a_last - 1], "|")
        parts[b_places[b_last - 1]] = self._of(groups.b_ids[b_last - 1], ";")
        bounds = (groups.a_bounds + groups.b_bounds).tolist()
        joined = ("".join(parts[start:end].tolist()) for start, end in zip(bounds, bounds[1:]))
        return [sha256(x[:-1].encode()).hexdigest() if x else "" for x in joined]


def _stored_links(batch: pa.RecordBatch, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    """Links as one number each, A's id in the upper 32 bits, and where each row's begin."""
    _, offsets, data = batch["links"].buffers()
    size = 2 * np.dtype(id_type).itemsize
    bounds = np.frombuffer(offsets, np.int32)[batch["links"].offset :][: len(batch) + 1]
    ids = np.frombuffer(data, id_type, (bounds[-1] - bounds[0]) // size * 2, bounds[0]) if data else np.zeros(0, id_type)
    return ids[::2].astype(np.int64) << 32 | ids[1::2], (bounds - bounds[0]) // size


def count_links(linked: DataFrame, id_type: str) -> DataFrame:
    """How often the corpus links two ids: ``link`` and ``times``.

    The shorter of two tokens that end together ends the longer one, so there
    are fewer such pairs than the tokens of both vocabularies have bytes,
    however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = np.unique(_stored_links(batch, id_type)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(times)], ["link", "times"])

    return linked.select("links").mapInArrow(count, "link long, times long").groupBy("link").agg(F.sum("times").alias("times"))


def summarize(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align all texts as ``align`` does; per document, how well its links agree with those of the corpus.

    A link is a pair of tokens that end together, and its count is how often
    the corpus links the two ids. Returns doc_id, n_a, n_b, n_groups, n_links,
    n_best (links whose count no other link of the same B id exceeds),
    count_sum (over links) and groups_sha256. Counts, links and digests are
    written to the shared folder once.
    """
    vocabulary = max(Tokenizer.from_file(a_path).get_vocab_size(), sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size())
    id_type = "<u2" if vocabulary <= 1 << 16 else "<u4"
    counts = ["n_a", "n_b", "n_groups"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, texts = encoders(a_path, b_path), GroupTexts()
        for part in parts(batches):
            groups = Groups(align_texts(part["text"], both))
            links = groups.links().astype(id_type)
            edges = pa.py_buffer((groups.bounds * 2 * links.itemsize).astype(np.int32))
            columns = [pa.array(np.diff(x)) for x in (groups.a_bounds, groups.b_bounds, groups.bounds)]
            columns += [pa.Array.from_buffers(pa.binary(), len(part), [None, edges, pa.py_buffer(links.tobytes())]), pa.array(texts.digests(groups), pa.string())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *counts, "links", "groups_sha256"])

    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long"
    linked = store(docs.select("doc_id", "text").mapInArrow(link, f"{key}, links binary, groups_sha256 string"), "alignment")
    counted = count_links(linked, id_type).toPandas().sort_values("link")
    best = counted["times"] == counted.groupby(counted["link"] & 0xFFFFFFFF)["times"].transform("max")
    known = docs.sparkSession.sparkContext.broadcast((counted["link"].to_numpy(np.int64), counted["times"].to_numpy(np.int64), best.to_numpy(bool)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_links, times, best = known.value
        for batch in batches:
            links, bounds = _stored_links(batch, id_type)
            places = np.searchsorted(all_links, links)
            sums = [pa.array(T.counts(values[places], bounds)) for values in (best, times)]
            columns = [batch["doc_id"], *(batch[name] for name in counts), batch["n_groups"], *sums, batch["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counts, "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(compare, f"{key}, n_links long, n_best long, count_sum long, groups_sha256 string")
