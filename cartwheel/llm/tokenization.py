"""Encoding Arrow text columns with a word-level tokenizer, one word type at a time.

A tokenizer that cuts texts at white space gives a word the same ids wherever
it stands. Natural text repeats its words, so each distinct word is encoded
once and its ids are then copied into place for the whole column.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartwheel.llm import text as T

#: Distinct words a worker remembers before it starts again from the current column's words.
REMEMBERED = 400_000
#: Text that is encoded at once, at most, unless a single text is longer.
PART_BYTES = 4 << 20
_JOINED = 50
_LETTERS_THEN_SIGNS = re.compile(r"([^\W\d_]+)((?!<\|)[!-/:-@\[-`{-~]+)")
_encoders: dict[str, "WordEncoder"] = {}


def _fewer_types(texts: pa.Array) -> pa.Array:
    """Spell more words alike where the ids stay the same.

    Letter case is dropped by the tokenizer anyway, and it cuts words between a
    letter and a comma or full stop. Texts that may hold the string of a
    special token, which has a fixed spelling, stay as they are.
    """
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
    special = pc.match_substring(texts, "<|")
    return pc.if_else(special, texts, plain) if pc.any(special).as_py() else plain


class WordEncoder:
    """``tokenizers`` ids of whole texts, equal to ``encode(text, add_special_tokens=False)``.

    For tokenizers that lower-case, drop white space and mark word ends, such
    as the one whose file ``path`` names.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.word_end = np.zeros(size, bool)
        for token, index in self.tokenizer.get_vocab().items():
            self.word_end[index] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, self.dtype)
        self.starts = np.zeros(1 << 18, np.int64)
        self.filled = 0

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Store new words whose ids follow each other in ``ids``, each up to its end."""
        first, last, filled = len(self.known), len(self.known) + len(words), self.filled + len(ids)
        while last >= len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
        while filled > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.filled : filled] = ids
        self.starts[first + 1 : last + 1] = self.filled + ends
        self.filled = filled
        self.known.update(zip(words, range(first, last)))

    def _encode_each(self, words: list[str]) -> None:
        if words:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            self._remember(words, np.array(list(chain.from_iterable(found)), self.dtype), np.cumsum([len(x) for x in found]))

    def _encode_joined(self, words: list[str]) -> None:
        """Words of letters alone are encoded many at a time; word-end tokens tell them apart."""
        for first in range(0, len(words), _JOINED):
            some = words[first : first + _JOINED]
            [found] = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, self.dtype)
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                self._remember(some, ids, ends)
            else:
                self._encode_each(some)

    def _learn(self, words: list[str]) -> None:
        """Encode the distinct ``words`` that are not known yet; signs behind letters are encoded apart."""
        known, letters, apart, rest = self.known, {}, {}, []
        for word in words:
            if word.isalpha():
                letters[word] = None
            elif match := _LETTERS_THEN_SIGNS.fullmatch(word):
                apart[word] = match.groups()
            else:
                rest.append(word)
        stems, signs = zip(*apart.values()) if apart else ((), ())
        letters.update(dict.fromkeys(x for x in stems if x not in known))
        self._encode_joined(list(letters))
        self._encode_each(rest)
        self._encode_each([x for x in dict.fromkeys(signs) if x not in known])
        if apart:
            both = np.array([[known[x] for x in stems], [known[x] for x in signs]]).T.ravel()
            ids, ends = self._gather(both)
            self._remember(list(apart), ids, ends[2::2])

    def _gather(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and where each word begins (and the last ends)."""
        sizes = self.starts[index + 1] - self.starts[index]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(self.starts[index] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds

    def encode_batches(self, batches: Iterator[pa.RecordBatch], end_id: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the column ``text`` in parts of bounded size: the rows, their ids and where each row's ids begin."""
        for batch in batches:
            for block in T.blocks(batch["text"], PART_BYTES):
                part = batch.slice(block.first, len(block.bounds) - 1)
                yield part, *self.encode(part["text"], end_id)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column (null: empty) and where each text's ids begin; ``end_id`` closes each text."""
        split = pc.ascii_split_whitespace(_fewer_types(texts.fill_null("")))
        bounds = np.asarray(split.offsets).astype(np.int64)
        bounds = bounds - bounds[0]
        coded = split.flatten().dictionary_encode()
        types = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn([x for x in types if x not in self.known])
        index = np.fromiter(map(self.known.__getitem__, types), np.int64, len(types))
        ids, ends = self._gather(index[np.asarray(coded.indices)])
        starts = ends[bounds]
        if end_id is not None:
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
        return ids, starts


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, with the words it already knows."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
