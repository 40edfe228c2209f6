"""Count byte-level BPE tokens with a compiled finite-state transducer.

BPE output can be read off from left to right: every prefix of a word has one last
token, and two tokens may stand next to each other exactly if the pair encodes to
itself. So a deterministic transducer counts tokens. Its state keeps, for each place
where a longer token may still begin, the token that ends there and the count up to
there; each transition carries the change in the count. The split into words is part
of the same transducer: a state also says which kind of run is open and what of it
still depends on the next character (a last space, an apostrophe).

Transitions are compiled when a text first needs them, and kept in a hash table of fixed
size. The texts of an Arrow batch are one stream of characters, cut into chunks that all
advance together. A chunk's state map becomes constant at its first text boundary, or where
a run of letters, numbers, signs or white space ends. The map of a chunk without such a
place is worked out for the states that it can be entered with. A parallel prefix scan
composes the maps, which gives each chunk its entry state, with which its head is counted.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import byte_alphabet, read_table, python_ready

CHUNK_CHARS = 256
BLOCK_CHUNKS = 2048  # chunks that advance together
MAX_STATES = 200_000  # the compiled part is dropped and built anew beyond it
MAX_BYTE_STEPS = 200_000  # the same for the steps inside words
_SLOT_BITS = 22  # of the table of transitions; at most half of it is filled
_RESET, _SPECIAL = 0x110000, 0x110001  # symbols for a text boundary and for a special token
_PUT = 128  # count changes are stored with this offset

_LETTER, _NUMBER, _OTHER, _SPACE = "L", "N", "O", "W"
_START = ("S", None, "")
_CONTRACTED = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


class PairRanks:
    """The vocabulary as bytes, and BPE encoding of short byte strings by pair rank."""

    def __init__(self, spec: dict):
        plain = {c: bytes([b]) for b, c in byte_alphabet().items()}
        raw = lambda token: b"".join(plain[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.vocab = {raw(t) for t in spec["model"]["vocab"] if t not in self.special}
        self.rank: dict[bytes, dict[bytes, int]] = {}
        for i, pair in enumerate(spec["model"]["merges"]):
            a, b = map(raw, pair if isinstance(pair, list) else pair.split(" "))
            self.rank.setdefault(a, {})[b] = i
        self.prefixes = {t[:i] for t in self.vocab for i in range(1, len(t))}

    def encode(self, word: bytes) -> list[bytes]:
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self.rank.get(a, {}).get(b, 1 << 30) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 30:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


class ByteTransducer:
    """Deterministic transducer over the bytes of one word.

    A state is a tuple of (text since a place, token that ends at the place, count up
    to the place less the count so far), for each place where a token may begin.
    """

    ROOT = ((b"", None, 0),)

    def __init__(self, ranks: PairRanks):
        self.ranks = ranks
        self.next: dict[tuple, tuple] = {}
        self.may_follow: dict[tuple, bool] = {}

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        key = (before, token)
        if key not in self.may_follow:
            pair = [token] if before is None else [before, token]
            self.may_follow[key] = self.ranks.encode(b"".join(pair)) == pair
        return self.may_follow[key]

    def step(self, state: tuple, byte: bytes) -> tuple[tuple, int]:
        """The next state and the change in the number of tokens."""
        if (state, byte) not in self.next:
            open_places, last, change = [], None, None
            for text, before, count in state:
                text += byte
                if change is None and text in self.ranks.vocab and self._follows(before, text):
                    last, change = text, count + 1
                if text in self.ranks.prefixes:
                    open_places.append((text, before, count))
            assert change is not None, "the vocabulary lacks a byte"
            places = (*((t, b, c - change) for t, b, c in open_places), (b"", last, 0))
            self.next[state, byte] = places, change
        return self.next[state, byte]

    def feed(self, state: tuple, text: str) -> tuple[tuple, int]:
        total = 0
        for b in text.encode("utf-8", "replace"):
            state, change = self.step(state, bytes([b]))
            total += change
        return state, total


@lru_cache(maxsize=65_536)
def _kind(char: str) -> str:
    if regex.match(r"\p{White_Space}", char):
        return _SPACE
    return _LETTER if regex.match(r"\p{L}", char) else (
        _NUMBER if regex.match(r"\p{N}", char) else _OTHER)


class TokenCounter:
    """Counts the tokens of texts with the character-level transducer.

    A state is (kind of the open run, byte state, pending text). The count always
    includes what is pending as if the text ended there.
    """

    def __init__(self, ranks: PairRanks):
        self.ranks = ranks
        self.special = regex.compile("|".join(map(regex.escape, ranks.special)) or r"(?!)")
        self.kinds = np.zeros(_SPECIAL + 1, np.uint8)  # by symbol, 0 until it is needed
        self.kinds[_RESET:] = ord("S")
        self._clear()

    def _clear(self) -> None:
        self.bytes = ByteTransducer(self.ranks)
        self.states, self.ids = [_START], {_START: 0}
        self.filled = 0
        self.keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self.values = np.zeros(1 << _SLOT_BITS, np.int32)

    def _make_room(self, state: int) -> int:
        """Drop what is compiled if it has grown too large; return the number that
        ``state`` has afterwards."""
        if len(self.bytes.next) > MAX_BYTE_STEPS:
            self.bytes = ByteTransducer(self.ranks)
        if len(self.states) <= MAX_STATES and self.filled <= 1 << _SLOT_BITS - 2:
            return state
        kept = self.states[state]
        self._clear()
        return self._number(kept)

    def _number(self, state: tuple) -> int:
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
        return self.ids[state]

    def _begin(self, char: str, lead: str = "") -> tuple[tuple, int]:
        """Open a run with ``char``, after ``lead``: a space that belongs to it."""
        kind = _kind(char)
        if kind == _SPACE:
            return (_SPACE, ByteTransducer.ROOT, char), self._count(char)
        inner, count = self.bytes.feed(ByteTransducer.ROOT, lead + char)
        return (("'", inner, "'") if char == "'" and not lead else (kind, inner, "")), count

    def _count(self, word: str) -> int:
        return self.bytes.feed(ByteTransducer.ROOT, word)[1]

    def _step(self, state: tuple, char: str) -> tuple[tuple, int]:
        mode, inner, pending = state
        kind = _kind(char)
        if mode == "S":
            return self._begin(char)
        if mode == _SPACE:
            longer, last = self.bytes.feed(inner, pending)
            if kind == _SPACE:
                return (_SPACE, longer, char), self.bytes.feed(longer, char)[1]
            if pending == " ":
                after, count = self._begin(char, " ")
                return after, count - last
            after, count = self._begin(char)
            return after, count + self._count(pending) - last
        if mode == "'":
            if len(pending) == 2 and char == _CONTRACTED[pending[1]]:
                return _START, self._count(pending + char) - self._count("'") - self._count(pending[1])
            if pending == "'" and char in _CONTRACTED:
                if not _CONTRACTED[char]:
                    return _START, self._count(pending + char) - self._count("'")
                after, count = self._begin(char)
                return ("'", after[1], pending + char), count
            mode = _OTHER if pending == "'" else _LETTER
        if kind == mode:
            inner, count = self.bytes.feed(inner, char)
            return (kind, inner, ""), count
        return self._begin(char)

    def _compile(self, state: int, symbol: int) -> int:
        if symbol >= _RESET:
            after, change = _START, int(symbol == _SPECIAL)
        else:
            after, change = self._step(self.states[state], chr(symbol))
        return self._number(after) << 8 | change + _PUT

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in the table, or the free place where it belongs."""
        slots = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        held = self.keys[slots]
        taken = np.flatnonzero((held != keys) & (held >= 0))
        while taken.size:
            slots[taken] = slots[taken] + 1 & (1 << _SLOT_BITS) - 1
            held = self.keys[slots[taken]]
            taken = taken[(held != keys[taken]) & (held >= 0)]
        return slots

    def _transitions(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states << 21 | symbols
        slots = self._slots(keys)
        missing = np.unique(keys[self.keys[slots] != keys])
        if missing.size:
            values = np.array([self._compile(int(key) >> 21, int(key) & (1 << 21) - 1)
                               for key in missing], np.int32)
            self.filled += len(missing)
            while missing.size:  # keys that want the same place get it one after another
                free, first = np.unique(self._slots(missing), return_index=True)
                self.keys[free], self.values[free] = missing[first], values[first]
                missing, values = np.delete(missing, first), np.delete(values, first)
            slots = self._slots(keys)
        return self.values[slots]

    def _run(self, state: np.ndarray, symbols: np.ndarray, first: np.ndarray,
             end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance each chunk (a row of ``symbols``) from its ``first`` column to its
        ``end``, all together; return the exit states and the changes in the count."""
        state, changes = state.astype(np.int64), np.zeros(symbols.shape, np.int16)
        for j in range(int(first.min(initial=CHUNK_CHARS)), int(end.max(initial=0))):
            on = np.flatnonzero((first <= j) & (j < end))
            packed = self._transitions(state[on], symbols[on, j])
            state[on] = packed >> 8
            changes[on, j] = (packed & 255) - _PUT
        return state, changes

    def _constant(self, stream: np.ndarray) -> np.ndarray:
        """Whether the state after each symbol is the same from any state before it."""
        for code in np.unique(stream[self.kinds[stream] == 0]):
            self.kinds[code] = ord(_kind(chr(code)))
        kinds, space = self.kinds[stream], ord(_SPACE)
        # An apostrophe may belong to the letters after it, a space to any character.
        ends = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != space) & (
            (stream[:-1] != ord("'")) | (kinds[1:] == space))
        return (stream >= _RESET) | np.concatenate([[False], ends])

    def _entry_states(self, entry: int, symbols: np.ndarray, known: np.ndarray,
                      leave: np.ndarray) -> np.ndarray:
        """The state in which each chunk is entered, the first one in ``entry``.

        ``leave`` has the exit states of chunks with a constant map (``known``). The
        others are run from a guess, then from the states in which the chunks before them
        were left, until no new ones turn up. Then each map is complete: it leads from
        positions among a chunk's entry states to positions among the next one's.
        """
        chunks = np.arange(len(symbols))
        entries = np.concatenate([[entry], np.where(known, leave, 0)[:-1]])[:, None]
        maps = np.zeros((len(symbols), 1), np.int64)
        rows = chunks[~known]
        column = np.zeros(len(rows), np.int64)
        while len(rows):
            full = np.full(len(rows), CHUNK_CHARS)
            left, _ = self._run(entries[rows, column], symbols[rows], 0 * full, full)
            inner = rows + 1 < len(symbols)
            rows, column, left = rows[inner], column[inner], left[inner]
            same = entries[rows + 1] == left[:, None]
            new = ~same.any(axis=1)
            count = (entries[rows + 1] >= 0).sum(axis=1)
            if new.any() and count[new].max() == entries.shape[1]:
                entries = np.pad(entries, ((0, 0), (0, 1)), constant_values=-1)
                maps = np.pad(maps, ((0, 0), (0, 1)))
            maps[rows, column] = np.where(new, count, same.argmax(axis=1))
            entries[rows[new] + 1, count[new]] = left[new]
            # A chunk with a constant map needs no run from its new entry state.
            go = new & ~known[np.minimum(rows + 1, len(symbols) - 1)]
            rows, column = rows[go] + 1, count[go]
        distance = 1
        while distance < len(symbols) and maps.any():
            maps[distance:] = np.take_along_axis(maps[distance:], maps[:-distance], axis=1)
            distance *= 2
        return entries[chunks, np.concatenate([[0], maps[:-1, 0]])]

    def _count_block(self, entry: int, symbols: np.ndarray,
                     constant: np.ndarray) -> tuple[int, np.ndarray]:
        """The exit state of a block of chunks, and the change in the count at each symbol."""
        known = constant.any(axis=1)
        head = np.where(known, constant.argmax(axis=1), CHUNK_CHARS)
        end = np.full(len(symbols), CHUNK_CHARS)
        # After white space, a constant place would differ; any other state will do.
        leave, changes = self._run(0 * end, symbols, head, end)
        entries = self._entry_states(entry, symbols, known, leave)
        inside, heads = self._run(entries, symbols, 0 * end, head)
        return int(leave[-1] if known[-1] else inside[-1]), changes + heads

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if not texts:
            return np.zeros(0, np.int64)
        parts, starts, at = [], [], 0
        for text in texts:
            starts.append(at)
            for i, piece in enumerate(self.special.split(text)):
                part = np.empty(len(piece) + 1, np.int32)
                part[0] = _SPECIAL if i else _RESET
                part[1:] = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
                parts.append(part)
                at += len(part)
        stream = np.full(-(-at // CHUNK_CHARS) * CHUNK_CHARS, _RESET, np.int32)
        np.concatenate(parts, out=stream[:at])
        constant = self._constant(stream).reshape(-1, CHUNK_CHARS)
        symbols, changes, state = stream.reshape(-1, CHUNK_CHARS), [], 0
        for block in range(0, len(symbols), BLOCK_CHUNKS):
            rows = slice(block, block + BLOCK_CHUNKS)
            state, change = self._count_block(self._make_room(state), symbols[rows], constant[rows])
            changes.append(change)
        return np.add.reduceat(np.concatenate(changes).reshape(-1)[:at], starts, dtype=np.int64)


_COUNTERS: dict[str, TokenCounter] = {}  # of this Python worker, by the file's digest


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of column ``text`` as long column ``into``.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library,
    read on the driver. Special tokens written out in a text count as one token each;
    none are added. A null or empty text has 0 tokens. An existing column ``into`` is
    replaced; repeated rows are counted each.
    """
    spark = python_ready(df.sparkSession)
    source = Path(vocabulary).read_text(encoding="utf-8")
    digest = hashlib.sha256(source.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(source)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if digest not in _COUNTERS:
            _COUNTERS[digest] = TokenCounter(PairRanks(json.loads(shared.value)))
        for texts in batches:
            yield pd.Series(_COUNTERS[digest].count(texts.fillna("").tolist()))

    return df.withColumn(into, counted(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024,
                          vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, vocabulary).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
