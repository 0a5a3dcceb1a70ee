"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protocol buffer. From it the same tokenizer is rebuilt:
normaliser, marker for spaces, scores or merges, and bytes for what the
vocabulary lacks. Every distinct word is also encoded with the SentencePiece
library the first time a task meets it, to verify the ids; only where the two
differ that library's ids replace them, and the difference is counted.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import in_small_batches
from spendlens.llm.tokens import MAX_CACHED, text_slices

MARK = "▁"  # stands for a space
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Distinct words encoded together.
WORDS = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file holds, as far as encoding needs it."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.remove_extra_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
                model.escape_spaces = bool(rules.get(5, 1))
        return model

    @property
    def words_apart(self) -> bool:
        """Whether no piece continues over a space, so that words can be encoded one by one."""
        plain = not self.charsmap and not self.remove_extra_spaces and self.escape_spaces and self.dummy_prefix
        return plain and not any(MARK in text.lstrip(MARK) for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED))


def _merges(ids: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that make up a piece, the best piece first."""
    pairs = []
    for text in sorted(scores, key=lambda x: (-scores[x], ids[x])):
        splits = [(text[:i], text[i:]) for i in range(1, len(text))]
        pairs += sorted((x for x in splits if x[0] in scores and x[1] in scores), key=lambda x: (ids[x[0]], ids[x[1]]))
    return pairs


def build_tokenizer(model: PieceModel):
    """The model as a `tokenizers.Tokenizer`."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    unknown = next((i for i, x in enumerate(model.pieces) if x[2] == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        core = models.Unigram([x[:2] for x in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.kind == BPE:
        ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        scores = {text: score for text, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        core = models.BPE(ids, _merges(ids, scores), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    made = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] if model.dummy_prefix else []
    steps += [normalizers.Replace(" ", MARK)] if model.escape_spaces else []
    made.normalizer = normalizers.Sequence(steps)
    made.add_tokens([AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == USER_DEFINED])
    strip = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    made.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return made


class PieceEncoder:
    """Ids of texts as little-endian uint32 bytes; `differing` has the words that the two libraries encode differently."""

    def __init__(self, data: bytes, threads: int = 1):
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        from sentencepiece import SentencePieceProcessor

        self.model, self.threads = PieceModel.parse(data), threads
        self.tokenizer, self.reference = build_tokenizer(self.model), SentencePieceProcessor(model_proto=data)
        self.cache: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of words, each given without the space that the normaliser puts first."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        corrected = self.corrections(words, found)
        self.differing.update(words[i] for i in corrected)
        return [np.array(corrected.get(i, ids), "<u4").tobytes() for i, ids in enumerate(found)]

    def corrections(self, words: list[str], found: list[list[int]]) -> dict[int, list[int]]:
        """By position, the SentencePiece library's ids of the words for which they are not those `found`."""
        expected = self.reference.encode(words, num_threads=self.threads)
        return {i: b for i, (a, b) in enumerate(zip(found, expected, strict=True)) if a != b}

    def ids(self, texts: list[str]) -> list[bytes]:
        if not self.model.words_apart:
            return self._encode(texts)
        parts = [WORDS.findall(f" {text}") if text else [] for text in texts]
        new = list(set().union(*parts).difference(self.cache))
        fresh = dict(zip(new, self._encode([x[1:] for x in new]), strict=True))
        marker = np.array([self.reference.piece_to_id(MARK)], "<u4").tobytes()
        fresh |= {word: marker for word in (" ", MARK) if word in fresh}  # nothing is left of these for the normaliser
        known = {**self.cache, **fresh} if len(self.cache) + len(fresh) > MAX_CACHED else self.cache
        known.update(fresh)
        return [b"".join(map(known.__getitem__, words)) for words in parts]

    def differences(self, text: str) -> int:
        """How many distinct words of an encoded text the two libraries encode differently."""
        if not self.differing:
            return 0
        return len(self.differing.intersection(x[1:] for x in WORDS.findall(f" {text}")) if self.model.words_apart else self.differing & {text})

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids], skip_special_tokens=False)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Every text encoded and decoded again, a row for each row of `docs`.

    Columns: doc_id, n_pieces, ids_crc32 (of the ids as little-endian uint32),
    restored (whether decoding gives the text back; a marker character in the
    text comes back as a space) and n_differing, the distinct words of the text on
    which the two libraries differ. A null text counts as empty and has no pieces.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            encoder = PieceEncoder(file.read(), threads=TaskContext.get().cpus())
        for batch in text_slices(batches):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            ids = encoder.ids(texts)
            restored = [a == b.replace(MARK, " ") for a, b in zip(encoder.decode(ids), texts, strict=True)]
            columns = {
                "doc_id": batch.column(0),
                "n_pieces": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                "restored": pa.array(restored, pa.bool_()),
                "n_differing": pa.array(map(encoder.differences, texts), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = "doc_id long, n_pieces long, ids_crc32 long, restored boolean, n_differing long"
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
