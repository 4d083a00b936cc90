"""SentencePiece encoding and decoding in numpy, for BPE models.

Words of equal length advance together, one character at a time. For every end
position, hashes of the substrings before it are looked up among the sorted
hashes of all pieces, and the longest piece that may follow what comes before
is stored as the way back. A piece may follow another if BPE, given both joined,
ends with just these two; exactly one way through a word passes this test.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import table_path

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 24
TEXTS_AT_ONCE = 1000
# The first bits of all keys, which rule out most substrings before the search.
FILTER_SHIFT = 42
# Characters of words whose ids a worker remembers before it starts afresh.
REMEMBERED_CHARS = 2_000_000


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


class PieceModel:
    """The pieces of a SentencePiece BPE model and how they merge."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(self.size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        usable = [i for i in range(self.size) if not special[i] and not model.is_byte(i)]
        # BPE merges the pair with the best score first.
        self.rank = {names[i]: k for k, i in enumerate(sorted(usable, key=lambda i: (-model.get_score(i), i)))}
        self.number = {names[i]: i for i in usable}
        self.texts = [b"" if special[i] else bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
                      else names[i].replace(SPACE, " ").encode() for i in range(self.size)]
        self.learn_merges([p for p in self.number if len(p) == 1 or p.strip(SPACE)])
        self.longest_space = max(len(p) for p in self.number if not p.strip(SPACE))
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that BPE joins last to make ``piece``; None if it ends with other pieces."""
        parts, last = list(piece), None
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, self.size), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.size:
                return None
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(last)]
        return last

    def learn_merges(self, pieces: list[str]) -> None:
        merges = {p: self.last_merge(p) for p in pieces if len(p) > 1}
        pieces = [p for p in pieces if len(p) == 1 or merges[p]]
        # By id, with one more entry for characters that are no piece: when it is made, and its outer parts.
        self.made, self.left, self.right = np.full(self.size + 1, -1), np.arange(self.size + 1), np.arange(self.size + 1)
        for piece in (p for p in pieces if len(p) > 1):
            i = self.number[piece]
            self.made[i] = self.rank[piece]
            self.left[i], self.right[i] = (self.number[part] for part in merges[piece])
        joins = {self.number[p[:k]] * (self.size + 1) + self.number[p[k:]]: self.rank[p]
                 for p in self.rank for k in range(1, len(p)) if p[:k] in self.number and p[k:] in self.number}
        self.join_keys = np.array(sorted(joins), "i8")
        self.join_ranks = np.array([joins[k] for k in self.join_keys.tolist()], "i8")
        lengths = np.array([len(p) for p in pieces])
        self.longest = int(lengths.max())
        keys = np.array([self.prefix_hashes(code_points(p)[None, :])[0, -1] for p in pieces], "u8") ^ lengths.astype("u8")
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([self.number[p] for p in pieces])[order]
        self.key_starts = np.zeros(1 << 64 - FILTER_SHIFT, bool)
        self.key_starts[self.keys >> FILTER_SHIFT] = True
        self.pairs = np.full(1 << 20, -1)
        self.length = np.ones(self.size + 1, "i8")
        self.length[self.ids] = lengths[order]
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for p in pieces for a, b in zip(p, p[1:])])

    @staticmethod
    def prefix_hashes(chars: np.ndarray) -> np.ndarray:
        """Hash of each row's first 0, 1, ... characters."""
        hashes = np.zeros((len(chars), chars.shape[1] + 1), "u8")
        for k in range(chars.shape[1]):
            hashes[:, k + 1] = hashes[:, k] * BASE + chars[:, k] + np.uint64(1)
        return hashes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key among the sorted piece keys, -1 where it has none."""
        likely = np.flatnonzero(self.key_starts[keys >> FILTER_SHIFT])
        place = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        found = np.full(len(keys), -1)
        found[likely] = np.where(self.keys[place] == keys[likely], place, -1)
        return found

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """``pair_is_kept`` with the latest answers remembered, one for each slot of a fixed table."""
        pair = before * (self.size + 1) + after
        slot = (pair * 0x9E3779B1 >> 12) % len(self.pairs)
        new = np.flatnonzero(self.pairs[slot] >> 1 != pair)
        good = (self.pairs[slot] & 1).astype(bool)
        if len(new):
            distinct, back = np.unique(pair[new], return_inverse=True)
            answer = self.pair_is_kept(*np.divmod(distinct, self.size + 1))[back]
            good[new] = answer
            self.pairs[slot[new]] = pair[new] << 1 | answer
        return good

    def pair_is_kept(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of pieces as it is.

        Goes back through the merges that made the pair, latest first, and looks for a
        better merge across the boundary. Of equal merges the left one comes first.
        """
        good, at = np.ones(len(before), bool), np.arange(len(before))
        limit = np.full(len(before), 2 * self.size + 2)
        while len(at):
            pair = before * (self.size + 1) + after
            place = np.minimum(np.searchsorted(self.join_keys, pair), len(self.join_keys) - 1)
            better = (self.join_keys[place] == pair) & (2 * self.join_ranks[place] < limit)
            good[at[better]] = False
            made_before, made_after = self.made[before], self.made[after]
            go_on = ~better & (np.maximum(made_before, made_after) >= 0)
            at, before, after, made_before, made_after = (x[go_on] for x in (at, before, after, made_before, made_after))
            undo_left = made_before > made_after
            limit = np.where(undo_left, 2 * made_before, 2 * made_after + 1)
            before, after = np.where(undo_left, self.right[before], before), np.where(undo_left, after, self.left[after])
        return good

    def best_ways(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length, as little-endian 32-bit numbers."""
        size = len(words[0])
        chars = code_points("".join(words)).reshape(-1, size)
        hashes = self.prefix_hashes(chars)
        powers = BASE ** np.arange(self.longest + 1, dtype="u8")
        last = np.full((len(words), size + 1), self.size)
        for end in range(1, size + 1):
            open_rows = np.arange(len(words))
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                keys = (hashes[open_rows, end] - hashes[open_rows, start] * powers[length]) ^ np.uint64(length)
                place = self.find(keys)
                hit = np.flatnonzero(place >= 0)
                if not len(hit):
                    continue
                rows, piece = open_rows[hit], self.ids[place[hit]]
                fits = self.may_follow(last[rows, start], piece) if start else np.ones(len(rows), bool)
                last[rows[fits], end] = piece[fits]
                open_rows = np.delete(open_rows, hit[fits])
        return self.way_back(words, last)

    def way_back(self, words: list[str], last: np.ndarray) -> list[bytes]:
        """Follow the last piece before each end position back to the start of every word."""
        rows, end, steps = np.arange(len(words)), np.full(len(words), last.shape[1] - 1), []
        while end.any():
            steps.append(np.where(end > 0, last[rows, end], -1))
            end = np.where(end > 0, end - self.length[steps[-1]], 0)
        ids = np.stack(steps[::-1], axis=1)
        flat, ends = ids[ids >= 0].astype("<i4").tobytes(), (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
        found = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for row in np.flatnonzero((ids == self.size).any(axis=1)).tolist():
            # Characters that are no piece stand as their UTF-8 bytes.
            at, parts = 0, []
            for piece in ids[row][ids[row] >= 0].tolist():
                parts += [piece] if piece < self.size else [self.byte_ids[b] for b in words[row][at].encode()]
                at += self.length[piece]
            found[row] = np.array(parts, "<i4").tobytes()
        return found

    def long_ways(self, words: list[str]) -> list[bytes]:
        """``best_ways`` for long words, which are cut where no piece spans the cut."""
        found = []
        for word in words:
            chars = code_points(word).astype("i8")
            cuts = np.flatnonzero(~np.isin(chars[:-1] << 32 | chars[1:], self.neighbours)) + 1
            parts = [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)])]
            by_length: dict[int, list[str]] = {}
            for part in dict.fromkeys(parts):
                by_length.setdefault(len(part), []).append(part)
            ids = {p: i for same in by_length.values() for p, i in zip(same, self.best_ways(same))}
            found.append(b"".join(map(ids.__getitem__, parts)))
        return found

    def spaces(self, count: int) -> bytes:
        """Ids of a run of spaces, which BPE merges from the left after everything else."""
        ids = []
        while count:
            size = next(n for n in range(min(count, self.longest_space), 0, -1) if SPACE * n in self.number)
            ids.append(self.number[SPACE * size])
            count -= size
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        by_length: dict[int, list[str]] = {}
        for word in {w for words in split for w in words}.difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            ways = self.long_ways if length > LONG_WORD else self.best_ways
            self.known.update(zip(words, ways([SPACE + w for w in words])))
            self.known_chars += length * len(words)
        return [self.joined(words) if "" in words else b"".join(map(self.known.__getitem__, words)) for words in split]

    def joined(self, words: list[str]) -> bytes:
        """Ids of a text with runs of spaces; an empty word stands for one more space."""
        ids, waiting, alone = [], 0, np.array([self.number[SPACE]], "<i4").tobytes()
        for word in words:
            waiting += 1
            if word:
                own = self.known[word]
                # The last space belongs to the run unless a piece of the word takes it.
                free = own.startswith(alone)
                ids += [self.spaces(waiting if free else waiting - 1), own[4:] if free else own]
                waiting = 0
        return b"".join([*ids, self.spaces(waiting)])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@cache
def piece_model(model_file: str) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the text's ``piece_ids``, and ``round_trip``: whether decoding them gives the text back.

    A null text has null ids and an empty text none; both count as given back. Texts with
    the character that stands for a space, U+2581, come back with spaces. Rows that share
    an id are encoded one by one, and an empty table gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                texts = some.column(1).to_pylist()
                ids = model.encode([t or "" for t in texts])
                flat = np.frombuffer(b"".join(ids), "<i4")
                ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=some.column(1).is_null())
                back = [not t or model.decode(np.frombuffer(i, "<i4")) == t for t, i in zip(texts, ids)]
                yield pa.RecordBatch.from_arrays([some.column(0), lists, pa.array(back)],
                                                 ["doc_id", "piece_ids", "round_trip"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        encode, f"doc_id {kind}, piece_ids array<int>, round_trip boolean")


def decoded(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; null stays null."""
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda i: None if i is None else piece_model(model_file).decode(np.asarray(i)))

    return F.pandas_udf(decode, T.StringType())(ids)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "round_trip")
