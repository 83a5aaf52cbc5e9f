"""SentencePiece encoding and decoding by vectorised merge rounds.

Pieces never reach from one word into the next, so a text is cut into words (each with the spaces
before it) and every distinct word is encoded once. All new words of a batch are merged
together in flat numpy arrays: each round looks up every neighbouring pair, takes the best rank per word,
merges its occurrences from left to right, and closes the gaps; a word leaves when no pair is left.

Merging all occurrences at once equals merging them one by one unless the new piece can take part in a
pair that ranks at least as high. Such pieces are known from the vocabulary, and only their
leftmost occurrence is merged in a round. Very long words, where that would take many rounds,
go through a priority queue with the same order.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.sources.tables import read_table

SPACE = "▁"
LONG_WORD = 200
CACHED_WORDS = 400_000
NONE = np.iinfo(np.int64).max

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Byte-pair pieces of a SentencePiece model with identity normalisation, byte fallback and a dummy prefix."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], special: set[int], begin: int, end: int):
        self.begin, self.end, size = begin, end, len(pieces)
        byte_set = set(byte_ids)
        normal = {p: i for i, p in enumerate(pieces) if i not in special and i not in byte_set}
        order = {s: r for r, s in enumerate(sorted({scores[i] for i in normal.values()}, reverse=True))}
        self.size, self.byte_ids = size, byte_ids
        self.symbols = np.arange(0x110000, dtype=np.int64) + size  # characters without a piece come after all pieces
        for p, i in normal.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        symbol = lambda p: int(self.symbols[ord(p)]) if len(p) == 1 else normal.get(p)
        pairs, easily_rejoined = {}, set()
        for p, i in normal.items():
            for cut in range(1, len(p)):
                left, right = symbol(p[:cut]), symbol(p[cut:])
                if left is None or right is None:
                    continue
                rank = order[scores[i]]
                pairs[left << 32 | right] = (rank, i)
                easily_rejoined |= {x for x in (left, right) if x < size and len(pieces[x]) > 1 and order[scores[x]] >= rank}
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        self.alone = np.zeros(size, bool)
        self.alone[list(easily_rejoined)] = True
        self.texts = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(byte_ids):
            self.texts[i] = bytes([value])
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Reads the vocabulary of a .model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte fallback")
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        pieces = [model.id_to_piece(i) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path} has pieces that reach over a word's start")
        return cls(pieces, [model.get_score(i) for i in ids], byte_ids, special, model.bos_id(), model.eos_id())

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE if they don't join) and position in the pair table of each pair of symbols."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), at

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of all words until no pair is left; returns the final symbols and their words."""
        done = []
        rank, at = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)  # of each symbol with its right neighbour
        stale = np.arange(len(symbols))
        while len(symbols):
            rank[stale] = NONE
            pair = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            pair = pair[word[pair] == word[pair + 1]]
            rank[pair], at[pair] = self._look_up(symbols[pair], symbols[pair + 1])
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            over = best == NONE
            done.append((symbols[over], word[over]))
            hit = (rank == best) & ~over
            # of hits side by side, every second one overlaps its left neighbour
            index = np.arange(len(hit))
            run = index - np.maximum.accumulate(np.where(hit, -1, index))
            hit &= run % 2 == 1
            spots = np.flatnonzero(hit)
            result = self.merged[at[spots]]
            leftmost = np.ones(len(spots), bool)
            leftmost[1:] = word[spots[1:]] != word[spots[:-1]]
            use = leftmost | ~self.alone[result]
            spots, result = spots[use], result[use]
            symbols[spots] = result
            keep = ~over
            keep[spots + 1] = False
            joined = np.zeros(len(symbols), bool)
            joined[spots] = True
            symbols, word, rank, at = symbols[keep], word[keep], rank[keep], at[keep]
            joined = np.flatnonzero(joined[keep])
            stale = np.concatenate([joined, joined[joined > 0] - 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_queue(self, symbols: np.ndarray) -> np.ndarray:
        """Merges one long word pair by pair: best rank first, then leftmost."""
        values, n = symbols.tolist(), len(symbols)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        ranks, at = self._look_up(symbols[:-1], symbols[1:])
        heap = [(r, i, values[i], values[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), self.merged[at].tolist())) if r != NONE]
        heapq.heapify(heap)
        table = self._pair_table()
        while heap:
            _, i, left, right, joined = heapq.heappop(heap)
            j = after[i]
            if values[i] != left or j < 0 or values[j] != right:
                continue
            values[i], values[j], after[i] = joined, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := table.get(values[a] << 32 | values[b])):
                    heapq.heappush(heap, (pair[0], a, values[a], values[b], pair[1]))
        return np.array([v for v in values if v >= 0], np.int64)

    def _pair_table(self) -> dict[int, tuple[int, int]]:
        if not hasattr(self, "_table"):
            self._table = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        return self._table

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces each character without a piece by the ids of its UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, word
        raw = [chr(s - self.size).encode("utf-8", "replace") for s in symbols[odd].tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[odd] = [len(x) for x in raw]
        filled = np.repeat(symbols, counts)
        filled[filled >= self.size] = np.array(self.byte_ids)[np.frombuffer(b"".join(raw), np.uint8)]
        return filled, np.repeat(word, counts)

    def _learn(self, words: list[str]) -> None:
        """Encodes words not met before, and keeps their ids as little-endian 32-bit numbers."""
        points = lambda x: self.symbols[np.frombuffer(x.encode("utf-32-le", "surrogatepass"), "<u4")]
        for long in (w for w in words if len(w) > LONG_WORD):
            merged = self._merge_queue(points(long))
            self.known[long] = self._with_bytes(merged, merged)[0].astype("<u4").tobytes()
        words = [w for w in words if len(w) <= LONG_WORD]
        if words:
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            symbols, word = self._with_bytes(*self._merge_rounds(points("".join(words)), np.repeat(np.arange(len(words)), sizes)))
            ends = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
            data = symbols.astype("<u4").tobytes()
            self.known.update(zip(words, map(data.__getitem__, map(slice, ends[:-1], ends[1:]))))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian 32-bit numbers; null reads as empty."""
        cut = [_words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = set().union(*cut).difference(self.known)
        self._learn(list(new))
        first, last = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        known = self.known
        return [b"".join([first, *map(known.__getitem__, words), last]) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; special ids have none, and each byte that is not UTF-8 gives one U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.texts.__getitem__, numbers))
        first = next((i for i in numbers if self.texts[i]), None)
        if first is not None and first not in self.byte_ids:
            text = text.removeprefix(b" ")  # the dummy prefix
        return text.decode("utf-8", "one_mark_per_byte")


def _words(text: str | None) -> list[str]:
    """Cuts a text before every space that follows another character; spaces are written as SPACE."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    words, gap = [], SPACE
    for part in parts:
        if part:
            words.append(gap + part)
            gap = SPACE
        else:
            gap += SPACE
    if len(gap) > 1:
        words.append(gap[1:])
    return words


def encode_texts(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id_col, ids (little-endian 32-bit numbers, begin and end included), decoded (their text).

    Null reads as empty; an empty text has only the begin and end ids. An empty table gives an empty result. `model` is
    the path of a .model file that the application's driver can read; executors get its vocabulary from there.
    """
    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(PieceCodec.load(model))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = codec.encode(part.column(1).to_pylist())
                texts = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), texts], names=[id_col, "ids", "decoded"])

    fields = [rows.schema[0], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return rows.mapInArrow(convert, T.StructType(fields))


def documents_token_ids(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Every document's number of token ids, their digest, and the digest of the text they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, base, "documents"), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
