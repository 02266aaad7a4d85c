"""Encode many texts with a tokenizer file, each distinct word of a worker only once.

This is for BPE with word ends: the tokenizer lower-cases, cuts texts at white space and
between letters and other characters, and encodes every piece by itself. The ids of a text are
therefore those of its pieces in a row. Words repeat, so their ids are looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes encoded at a time.
SLICE_BYTES = 4 << 20
#: Words kept for later texts and tasks of a worker process; beyond that, the store starts anew.
MOST_WORDS = 300_000
#: New words encoded as one text.
TOGETHER = 1000
#: A letter and the punctuation after it, which is a piece of its own.
BEFORE_PUNCTUATION = r"([A-Za-z])([!-;=-@\[-`{}~])"


class WordEncoder:
    """Ids of texts. ``starts`` and ``ids`` hold the ids of word number i at starts[i]:starts[i + 1]."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.fresh: list[tuple[np.ndarray, np.ndarray]] = []
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def learn(self, words: list[str]) -> np.ndarray:
        """Numbers of the words; new ones are encoded first."""
        if len(self.numbers) > MOST_WORDS:
            self.forget()
        new = [w for w in words if w not in self.numbers]
        letters, others = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        for at in range(0, len(letters), TOGETHER):
            self.learn_together(letters[at:at + TOGETHER])
        self.learn_each(others)
        self.settle()
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def learn_together(self, words: list[str]) -> None:
        """Encode words of letters as one text: each gives one piece, whose last token is a word end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(words) and ends[-1] == len(ids):
            self.add(words, np.diff(ends, prepend=0), ids)
        else:  # some letter became more than a letter when it was normalised
            self.learn_each(words)

    def learn_each(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.add(words, np.fromiter(map(len, found), np.int64, len(found)),
                 np.fromiter((i for ids in found for i in ids), np.uint32))

    def add(self, words: list[str], lengths: np.ndarray, ids: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.fresh.append((lengths, ids))

    def settle(self) -> None:
        """Append what was learnt since the last call to the store."""
        self.ids = np.concatenate([self.ids, *[ids for _, ids in self.fresh]])
        lengths = np.concatenate([np.diff(self.starts), *[n for n, _ in self.fresh]])
        self.starts, self.fresh = np.r_[0, np.cumsum(lengths)], []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one more at the end)."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if not pc.any(pc.match_substring(spaced, "<|")).as_py():  # else a control token might be cut or made
            spaced = pc.ascii_lower(pc.replace_substring_regex(spaced, BEFORE_PUNCTUATION, r"\1 \2"))
        words = pc.split_pattern(spaced, " ")
        offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        numbers = self.learn(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        found = pa.ListArray.from_arrays(pa.array(self.starts, pa.int32()), pa.array(self.ids)).take(pa.array(numbers))
        return np.asarray(found.flatten()), np.asarray(found.offsets)[offsets].astype(np.int64)


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """One encoder per worker process, which later tasks use again."""
    return WordEncoder(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the ids of their last column, ``text``."""
    encoder = encoder_of(path)
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64))
        at = 0
        while at < len(batch):
            base = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, "right")))
            part = batch.slice(at, to - at)
            yield part, *encoder.encode(part.column("text"))
            at = to
