"""Word-piece ids of whole texts, and the texts that ids spell.

A tokenizer with word ends never merges across white space, so a text's ids are
its words' ids in order. Each task keeps a table of the distinct words it has
met: a word is encoded once, and the ids are joined back to every position at
which the word stands. Decoding joins each id to its piece.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import string
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct words that a worker keeps with their ids (about 250 bytes each). Frequent
# words are met early and stay; once the table is full, others are encoded anew.
TABLE_WORDS = 150_000
# Text that is encoded and handed back to Spark at a time.
PORTION_BYTES = 4 << 20


# ASCII digits and punctuation, and the units into which the tokenizer cuts Latin
# text that has no apostrophe.
MARKS = dict.fromkeys(map(ord, string.digits + string.punctuation))
UNITS = re.compile(r"[^\W\d_]+|[0-9]|[!-/:-@\[-`{-~]+")
# The commonest words: Latin letters whose lower case is one letter, then marks.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> str:
    """The letter for each byte: byte-level vocabularies write printable bytes as
    themselves and number the others from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


class Kept(dict):
    """Results of ``find`` by key. The first ``most`` are kept, others found anew."""

    def __init__(self, find: Callable[[bytes], bytes], most: int):
        self.find, self.most = find, most

    def __missing__(self, key: bytes) -> bytes:
        value = self.find(key)
        if len(self) < self.most:
            self[key] = value
        return value


class WordTable:
    """The ids of words as little-endian 32-bit integers, encoded at first sight."""

    def __init__(self, path: str, most: int = TABLE_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = _byte_letters()
        self.words = Kept(self._word, most)
        self.unit = Kept(self._unit, most).__getitem__

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``; the same as encoding it in one piece."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.encode().split())), "<u4")

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters alone are one unit
            return self.unit(word.lower())
        text = word.decode()
        plain = PLAIN.fullmatch(text)
        if plain:
            letters, marks = plain.groups()
            return self.unit(letters.lower().encode()) + self.unit(marks.encode())
        letters = text.translate(MARKS)
        if "'" in text or "<|" in text or max(text) >= "ɐ" or letters and not (
                letters.isalpha() and letters.lower().isalpha()):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        # Latin text: runs of letters, single digits and runs of marks.
        return b"".join([self.unit(u.encode()) for u in UNITS.findall(text.lower())])

    def _unit(self, unit: bytes) -> bytes:
        text = codecs.charmap_decode(unit, "strict", self.letters)[0]
        ids = [t.id for t in self.tokenizer.model.tokenize(text)]
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def word_table(path: str) -> WordTable:
    """One table for all tasks of a Python worker."""
    return WordTable(path)


@functools.lru_cache(maxsize=1)
def _pieces(path: str) -> np.ndarray:
    tokenizer = word_table(path).tokenizer
    size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
    return np.array([tokenizer.id_to_token(i) for i in range(size)], dtype=object)


def _portions(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``PORTION_BYTES`` of text, a row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PORTION_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids``, the word pieces of each whole text, and ``decoded``,
    the text that those ids spell: their pieces joined by spaces, as the vocabulary has
    no decoder of its own. Columns of these names are replaced. Every row stays, also
    repeated ones; a null or empty text has no ids and spells an empty text.
    """
    rows = docs.drop("ids", "decoded")
    text = rows.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = word_table(tokenizer), _pieces(tokenizer)
        for batch in batches:
            for part in _portions(batch, text):
                ids = [table.encode(t.as_py() or "") for t in part.column(text)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                spelled = pa.array([" ".join(pieces[i]) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, spelled], names=[*part.schema.names, "ids", "decoded"])

    return rows.mapInArrow(encode, T.StructType([
        *rows.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType())]))


def run_encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the number of word pieces, and digests of the ids and of the
    decoded text, with which two encodings can be compared without moving them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    out = encode_documents(docs, default_tokenizer())
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
