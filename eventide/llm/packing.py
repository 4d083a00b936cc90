"""Fixed-length training sequences by concatenate and cut.

All documents form one long run of token ids, cut every ``length`` ids. The
first pass writes the ids of each partition with running counts; the sums of
the partitions before it turn these into positions in the whole run. The
second pass cuts each document at the multiples of ``length`` it crosses.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.staging import written
from eventide.session import table_path

SEQUENCE_TOKENS = 1024
END_ID = 0


# Words that a Python worker remembers, and the longest one it does: some 200 MB.
KNOWN_WORDS = 1 << 20
KNOWN_LETTERS = 40
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    For byte-level BPE tokenizers that split text as GPT-2 does: a space belongs to what
    follows it, so a text can be cut before every space that has no white space behind it.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # In a byte-level vocabulary, each character of a token stands for one byte.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), "i8")
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.sizes[number] = len(token)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        # The batch call is faster, as it does not keep where in the text each token is.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def text_ids(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers; the string of a special token gives that token."""
        if any(token in text for token in self.special):
            return self.encode(text).tobytes()
        words = cut_words(text)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        if new:
            # One call encodes all new words; the bytes that tokens stand for tell where each word ends.
            ids = self.encode("".join(new))
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word.encode()) for word in new])) + 1
            ids = ids.tobytes()
            self.known.update(zip(new, [ids[4 * a:4 * b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))
        found = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > KNOWN_LETTERS:
                del self.known[word]
        return found


def cut_words(text: str) -> list[str]:
    """The text cut before each space that has something other than white space behind it."""
    if "\0" not in text and not SPACE_BEFORE_SPACE.search(text):
        words = text.replace(" ", "\0 ").split("\0")
    else:
        words = re.split(r"(?= \S)", text)
    return words if words[0] else words[1:]


@cache
def tokenizer_of(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(tokenizer_file)


def token_runs(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
               end_id: int = END_ID) -> DataFrame:
    """``doc_id``, its token ids with ``end_id`` behind them, and where they start in their partition's run."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = tokenizer_of(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokenizer.text_ids(t.as_py() or "") + end for t in batch.column(1)]
            sizes = np.array([len(x) // 4 for x in ids], "i8")
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(sizes),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "before", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        encode, f"doc_id {kind}, part int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut the run of all documents into sequences of ``length`` ids; one row for each piece of a document.

    ``start`` counts the document's ids before the piece, ``length`` those in it,
    ``ids`` holds them as little-endian 32-bit numbers, and ``offset`` is their
    place in sequence ``sequence_id``. Every sequence but the last is full. A null or
    empty text is a document of one ``end_id``. Rows that share an id are separate
    documents, and an empty table gives no pieces.
    """
    runs = written(token_runs(docs, tokenizer_file, id_col, text_col, end_id), "token-runs")
    # One row for each partition of the first pass.
    totals = runs.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = runs.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))

    def piece(sequence):
        low = F.greatest(sequence * length, F.col("first"))
        high = F.least((sequence + 1) * length, F.col("first") + F.col("doc_tokens"))
        start = low - F.col("first")
        return F.struct(
            start.alias("start"), (high - low).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((high - low) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (low - sequence * length).alias("offset"))

    crossed = F.sequence(F.floor(F.col("first") / length),
                         F.floor((F.col("first") + F.col("doc_tokens") - 1) / length))
    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(crossed, piece)))


def sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad: int = END_ID) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``n_tokens``, the ``doc_ids`` of their pieces in order, and ``ids``.

    ``ids`` is padded to ``length`` unless the size is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"), F.sum("length").alias("n_tokens"))
    filled = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    missing = F.when(F.expr("bit_count(n_tokens)") == 1, 0).otherwise(F.lit(length) - F.col("n_tokens"))
    padding = F.unhex(F.repeat(F.lit(pad.to_bytes(4, "little").hex()), missing.cast("int")))
    return joined.select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
                         F.concat(filled, padding).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 ids, with a CRC-32 of each piece's ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
