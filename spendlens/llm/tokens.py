"""Byte-level BPE encoding of whole texts, with each distinct word encoded once per worker process and stage.

A byte-level BPE tokenizer first cuts a text into words, and no token crosses a
cut. So a text's ids are its words' ids joined, and a word seen before needs
only a dictionary lookup. The cuts made here are a subset of the tokenizer's
own (after a run of letters and digits, and after a run of symbols), which
keeps the ids equal to those of the whole text.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

#: Unicode's White_Space characters, which is what the tokenizer's own pattern splits on.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^\\W_]+|[{SPACE}]*'?[^\\W_]+|[{SPACE}]*(?:[^\\w{SPACE}]|_)+|[{SPACE}]+")
#: Words that the tokenizer's own pattern leaves whole, so that its model can take them without a further look for cuts.
WHOLE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Distinct words kept by a worker process; later ones are encoded again when they return.
MAX_CACHED = 750_000
#: Characters of text handled at a time, which bounds a task's memory.
SLICE_CHARS = 2_000_000


class WordEncoder:
    """Encodes texts with a tokenizer file; `ids(texts)` gives each text's ids as little-endian uint32 bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; idle helper threads cost CPU time
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the model spells a space and each letter of WHOLE that takes more than one byte.
        self.spelling = {ord(x): as_bytes.pre_tokenize_str(x)[0][0] for x in (" ", *map(chr, range(0xC0, 0x100)))}
        self.cache: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each of the distinct `words`."""
        whole, space = list(filter(WHOLE.fullmatch, words)), self.spelling[32]
        spelt = (x.replace(" ", space) if x.isascii() else x.translate(self.spelling) for x in whole)
        found = {word: _packed([x.id for x in tokens]) for word, tokens in zip(whole, map(self.model.tokenize, spelt), strict=True)}
        others = [x for x in words if x not in found]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update(zip(others, (_packed(x.ids) for x in encoded), strict=True))
        return found

    def ids(self, texts: list[str]) -> list[bytes]:
        parts = [WORD.findall(text) for text in texts]
        known = self.cache
        new = list(set().union(*parts).difference(known))
        fresh = self.encode_words(new)
        if len(known) + len(fresh) <= MAX_CACHED:
            known.update(fresh)
        else:
            known = _Both(known, fresh)
        return [b"".join(map(known.__getitem__, words)) for words in parts]


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


#: The encoder that this worker process has, by the stage it was made for.
_encoders: dict[int, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, made once in a worker process for each stage, so that its tasks share the words seen."""
    stage = TaskContext.get().stageId()
    if stage not in _encoders:
        _encoders[stage] = WordEncoder(path)
    return _encoders[stage]


def _forget_earlier_stages() -> None:
    """Give back the memory of encoders that no task will ask for again; worker processes outlive their stages."""
    task = TaskContext.get()
    for stage in [x for x in _encoders if not task or x != task.stageId()]:
        del _encoders[stage]


class _Both(dict):
    """Words of this slice, and behind them the cached ones."""

    def __init__(self, cached: dict[str, bytes], fresh: dict[str, bytes]):
        super().__init__(fresh)
        self.cached = cached

    def __missing__(self, word: str) -> bytes:
        return self.cached[word]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `size` bytes of text, one row at least."""
    import pyarrow.compute as pc

    _forget_earlier_stages()
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the worker process lives on
