"""Token counts by finite-state transducers compiled from a tokenizer file.

Two deterministic transducers do what the tokenizer does, without building tokens:

* the word transducer reads character classes and marks where words start;
* the piece transducer reads a word's bytes. Each transition carries the number of tokens that become certain with it.

In byte-pair encoding a row of tokens is right exactly if each neighbouring pair is, so every prefix of a word has one last
token. The piece transducer's state holds, for each place where a later token may still start, the token before it and the
tokens so far; states and transitions are worked out when a text first needs them and then kept in a table.

Texts of a batch are laid end to end and cut into chunks. The word transducer turns each chunk into a map from the state
before it to the state after it, all chunks side by side; a parallel prefix scan composes the maps and so gives every chunk
its true first state. Pieces start afresh with each word, so chunks that begin with a word need no such map.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.sources.tables import read_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"  # the word pattern that the word transducer is built for
CHUNK = 256
BATCH_CHARS = 1 << 20
MOST_CELLS = 30_000_000  # 120 MB of transitions; beyond it the table starts afresh
NEVER = 1 << 40  # later than every merge
LAST = 256  # added to a word's last byte

SPACE, OTHER, LETTER, DIGIT, MARK, ENDS, R, V, L, E = range(10)  # classes; MARK is the apostrophe, ENDS the letters s, t, m, d
FRESH, WORD, SIGNS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(7)  # states; FRESH is also the state at the start and after spaces
HERE, BEFORE = 1, 2  # outputs: a word (or space) starts here, a word started one character before


def _word_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and output of the word transducer."""
    closing = {QUOTE_R: E, QUOTE_V: E, QUOTE_L: L}
    if state in closing:
        if kind == closing[state]:
            return FRESH, 0
        after, out = _word_step(WORD, kind)  # no contraction after all: the letter began a word
        return after, out | BEFORE
    if state == QUOTE and kind == ENDS:
        return FRESH, 0
    if state == QUOTE and kind in (R, V, L):
        return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
    if kind == SPACE or kind == DIGIT:
        return FRESH, HERE
    if kind in (OTHER, MARK):
        if state in (SIGNS, QUOTE):
            return SIGNS, 0
        return (QUOTE if kind == MARK else SIGNS), HERE
    return WORD, 0 if state == WORD else HERE


def character_classes() -> np.ndarray:
    """The class of every code point, by the same Unicode tables as the tokenizer library."""
    from tokenizers import Regex, pre_tokenizers

    points = np.array([p for p in range(0x110000) if not 0xD800 <= p < 0xE000])
    text = "".join(map(chr, points.tolist()))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\s+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", DIGIT)):
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            kinds[points[start:end]] = kind
    for letters, kind in (("'", MARK), ("stmd", ENDS), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def other_capitals() -> dict[str, str]:
    """Capitals that the tokenizer library lower-cases otherwise than Python: letters newer than Python's tables, and the
    sigma, which Python writes in another way at a word's end."""
    from tokenizers import normalizers

    every = [chr(p) for p in range(0x110000) if not 0xD800 <= p < 0xE000 and p != 10]
    small = normalizers.Lowercase().normalize_str("\n".join(every)).split("\n")
    return {a: b for a, b in zip(every, small) if a.lower() != b} | {"Σ": "σ"}


def _byte_characters() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands: printable ones for themselves, the others from 256 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts the tokens of a lower-casing, byte-level BPE tokenizer with an end-of-word suffix."""

    def __init__(self, pairs: list[tuple[str, str]], specials: list[str], kinds: np.ndarray, capitals: dict[str, str]):
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.pieces = {chr(b) for b in range(2 * LAST)} | {a + b for a, b in pairs}
        self.halves = {a + b: (a, b) for a, b in pairs}
        self.prefixes = {p[:n] for p in self.pieces for n in range(1, len(p))}
        self.specials = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self.kinds, self.small = kinds, capitals
        self.capitals = re.compile("[" + "".join(capitals) + "]")
        steps = [[_word_step(s, k) for k in range(10)] for s in range(7)]
        self.word_next, self.word_out = np.array(steps, np.uint8).reshape(70, 2).T.copy()
        self._start_afresh()

    @classmethod
    def load(cls, path: str) -> TokenCounter:
        """Reads a tokenizer's .json file and refuses one that works in another way."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] or split[0]["pattern"] != {"Regex": SPLIT}:
            raise ValueError(f"{path} is not a lower-casing word tokenizer of the known form")
        byte, suffix = _byte_characters(), model["end_of_word_suffix"]

        def symbols(piece: str) -> str:
            whole = [byte[c] for c in piece.removesuffix(suffix)]
            if piece.endswith(suffix):
                whole[-1] += LAST
            return "".join(map(chr, whole))

        pairs = [tuple(map(symbols, m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        return cls(pairs, [t["content"] for t in spec["added_tokens"]], character_classes(), other_capitals())

    def _start_afresh(self) -> None:
        first = (("", "", 0),)
        self.states, self.numbers = [first], {first: 0}
        self.pairs, self.growth = {}, ({}, {})
        self.column, self.columns = np.full(2 * LAST, -1), 0  # of each symbol that has been met, in the table
        self.table = np.full((4096, 64), -1, np.int32)  # next state << 8 | tokens; -1 where not worked out yet

    def _edge(self, piece: str, side: int) -> list[tuple[str, int]]:
        """How a token's outer part grows while it is merged: each part and when it is merged on. Side 0 is the left, 1 the right."""
        known = self.growth[side].get(piece)
        if known is None:
            known = [(piece, NEVER)]
            if piece in self.halves:
                halves = self.halves[piece]
                inner = self._edge(halves[side], side)
                known = [*inner[:-1], (halves[side], self.ranks[halves]), *known]
            self.growth[side][piece] = known
        return known

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two tokens side by side are what their joined bytes are encoded to.

        Merges happen in the order of their ranks, so this follows the two parts that touch, until one merge would join them.
        """
        if not left:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            ours, theirs = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            known = True
            while known:
                (a, a_grows), (b, b_grows) = ours[i], theirs[j]
                joins = self.ranks.get((a, b), NEVER)
                known = joins >= a_grows or joins > b_grows
                if a_grows == b_grows == NEVER:
                    known = joins == NEVER
                    break
                if a_grows <= b_grows:
                    i += 1
                else:
                    j += 1
            self.pairs[left, right] = known
        return known

    def _work_out(self, state: int, symbol: int) -> int:
        """The transition of a state for a symbol, as it is written into the table."""
        open_, last = [], None
        for part, before, tokens in self.states[state]:
            piece = part + chr(symbol)
            if last is None and piece in self.pieces and self._fits(before, piece):
                last = (piece, tokens + 1)
            if piece in self.prefixes:
                open_.append((piece, before, tokens))
        if symbol >= LAST:
            return last[1]
        open_.append(("", *last))
        certain = min(tokens for *_, tokens in open_)
        after = tuple((part, before, tokens - certain) for part, before, tokens in open_)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if number == len(self.table):
                self.table = np.pad(self.table, ((0, number // 2), (0, 0)), constant_values=-1)
        return number << 8 | certain

    def _word_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Whether a word or a space starts at each character. The last character must be a space."""
        chunks = np.zeros((-(-len(kinds) // CHUNK), CHUNK), np.uint8)  # filled up with spaces
        chunks.reshape(-1)[: len(kinds)] = kinds
        columns = np.ascontiguousarray(chunks.T)
        maps = np.tile(np.arange(7, dtype=np.uint8), (len(chunks), 1))
        for column in columns:
            maps = self.word_next[maps * 10 + column[:, None]]
        reach = 1
        while reach < len(maps):  # each map takes in the maps of twice as many chunks before it
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
            reach *= 2
        state = np.concatenate([[np.uint8(FRESH)], maps[:-1, FRESH]])
        out = np.empty_like(columns)
        for row, column in zip(out, columns):
            place = state * 10 + column
            row[:], state = self.word_out[place], self.word_next[place]
        out = out.T.reshape(-1)[: len(kinds)]
        starts = out & HERE > 0
        starts[:-1] |= out[1:] & BEFORE > 0
        return starts

    def _emitted(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens that become certain with each symbol; all chunks of whole words go through the transducer side by side."""
        for symbol in np.flatnonzero((np.bincount(symbols, minlength=2 * LAST) > 0) & (self.column < 0)).tolist():
            self.column[symbol] = self.columns
            self.columns += 1
        if self.columns > self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, self.columns + 16 - self.table.shape[1])), constant_values=-1)
        columns, emitted = self.column[symbols], np.zeros(len(symbols), np.uint8)
        word_starts = np.flatnonzero(np.concatenate([[True], symbols[:-1] >= LAST]))
        first = np.unique(word_starts[np.minimum(np.searchsorted(word_starts, np.arange(0, len(symbols), CHUNK)), len(word_starts) - 1)])
        size = np.diff(np.append(first, len(symbols)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        state, going = np.zeros(len(first), np.int64), len(first)
        for step in range(size[0]):
            while size[going - 1] <= step:
                going -= 1
            place, now = first[:going] + step, state[:going]
            column = columns[place]
            found = self.table[now, column]
            new = np.flatnonzero(found < 0)
            if len(new):
                for s, c, symbol in {*zip(now[new].tolist(), column[new].tolist(), symbols[place[new]].tolist())}:
                    value = self._work_out(s, symbol)
                    self.table[s, c] = value
                found[new] = self.table[now[new], column[new]]
            emitted[place], state[:going] = found & 255, found >> 8
        return emitted

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; null reads as empty. A special string inside a text is one token."""
        if self.table.size > MOST_CELLS:
            self._start_afresh()
        parts, special = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            text, special[i] = self.specials.subn(" ", text or "")
            if not text.isascii():
                text = self.capitals.sub(lambda m: self.small[m[0]], unicodedata.normalize("NFC", text))
            parts.append(text.lower() + " ")
        text = "".join(parts)
        kinds = self.kinds[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        data = np.frombuffer(text.encode(), np.uint8)
        head = np.flatnonzero(data & 0xC0 != 0x80)  # each character's first byte
        starts = np.zeros(len(data) + 1, bool)
        starts[head] = self._word_starts(kinds)
        spaces = np.repeat(kinds == SPACE, np.diff(np.append(head, len(data))))
        symbols = (data + LAST * starts[1:].astype(np.int64))[~spaces]
        if not len(symbols):
            return special
        sums = np.concatenate([[0], np.cumsum(self._emitted(symbols), dtype=np.int64)])
        ends = head[np.cumsum([len(p) for p in parts]) - 1]  # the space after each text
        return special + np.diff(sums[np.cumsum(~spaces)[ends]], prepend=0)


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows with at most about BATCH_CHARS bytes of text."""
    import pyarrow.compute as pc

    size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(size // BATCH_CHARS, prepend=0)).tolist()
    edges = sorted({0, *cuts, len(size)})
    yield from ((a, b - a) for a, b in zip(edges, edges[1:]))


def count_tokens(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id_col, n_bytes (UTF-8) and n_tokens of the whole text, without begin and end tokens.

    Null reads as empty, and an empty text has no tokens. Repeated rows are counted each, an empty table gives an empty result,
    and other columns play no part. `tokenizer` is the path of a .json file that the application's driver can read.
    """
    rows = df.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(TokenCounter.load(tokenizer))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            for start, length in _slices(batch.column(2)):
                part = batch.slice(start, length)
                counts = counter.count(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    return rows.mapInArrow(convert, T.StructType([*rows.schema.fields[:2], T.StructField("n_tokens", T.LongType())]))


def documents_token_counts(spark: SparkSession, base: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more than `limit` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, base, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
