"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

A model file is compiled into three sets of arcs. The normaliser's read a stretch of text and write
its normal form. The pieces' read normal text, character by character from state to state, and write a
token id at a price. The byte fallback's read any character and write the ids of its bytes. Composed with
an input, they form a lattice over its characters, and the encoding is the cheapest path in the tropical
semiring (add along a path, take the least over paths), found in one pass over the characters.

In a unigram model the price of a piece is its negative score. A byte-pair model prefers merges by rank,
which no fixed price per piece can express. Its prices sit on pairs of neighbouring arcs: zero if merging
the two pieces' characters by rank gives just these two pieces, infinite otherwise. Exactly one path to
each place then has a finite price, and it is the one that merging the text up to there would give.

No piece reads on past a word's end into the next space, so a text splits into words with their leading
spaces, and the path of a word found before is taken from memory. Many new words are read side by side,
one character of each at a time, with numpy. Long words and a few new ones are read one after the other.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.words import slices

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Where a word can be cut in two if no piece reads across.
EDGES = re.compile(f"(?<=[^\\w{SPACE}])(?=.)|(?<=.)(?=[^\\w{SPACE}])", re.S)
# Bounds of a worker's memory: how many words it remembers in each of two generations, how long they may be,
# and how many pairs of pieces.
REMEMBERED_WORDS = 100_000
REMEMBERED_LENGTH = 64
REMEMBERED_PAIRS = 400_000
# How many new words are read side by side, at least and at most.
TOGETHER = 100, 5_000

# Kinds of pieces and models in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BYTE_PAIR = 1, 2
# An unknown character of a unigram model costs this much more than the dearest piece.
UNKNOWN_PENALTY = 10.0


# A state maps each character it reads to the next state, the piece read by then (None: only a part of one)
# and its price. Pieces are read from their last character to their first.
State = dict[str, tuple[dict, str | None, float]]


@dataclass(frozen=True)
class PieceModel:
    """What a model file holds."""

    scores: dict[str, tuple[float, int]]  # piece -> (score, id)
    byte_ids: tuple[int, ...]  # ids of the 256 byte pieces
    size: int
    byte_pair: bool  # else unigram
    rules: dict[str, str]  # what the normaliser replaces, longest match first
    leading_space: bool  # put before every text
    single_spaces: bool  # drop spaces around a text and repeated ones inside
    digest: str  # of the file


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer; fixed-size values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


def read_rules(charsmap: bytes) -> dict[str, str]:
    """Replacements of a normaliser, stored as a double-array trie of UTF-8 bytes and the texts it points to.

    A unit of the trie holds its byte, the distance to its children and whether a value follows.
    """
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    texts = charsmap[4 + size :]
    labels = units & 0x800000FF
    children = (units >> 10) << ((units & 512) >> 6)
    every_byte = np.arange(1, 256)
    rules = {}
    level = [(b"", int(children[0]))]
    while level:
        units_below = np.array([node for _, node in level])[:, None] ^ every_byte
        found = labels[np.minimum(units_below, len(units) - 1)] == every_byte
        below = []
        for row, column in np.argwhere(found & (units_below < len(units))).tolist():
            unit = int(units_below[row, column])
            source, node = level[row][0] + bytes([column + 1]), unit ^ int(children[unit])
            if units[unit] >> 8 & 1:
                start = int(units[node]) & 0x7FFFFFFF
                rules[source.decode()] = texts[start : texts.index(0, start)].decode()
            below.append((source, node))
        level = below
    return rules


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback, byte-pair or unigram, with or without a normaliser."""
    with open(path, "rb") as file:
        data = file.read()
    pieces, trainer, normaliser = [], {}, {}
    for field, value in _fields(data):
        if field == 1:
            pieces.append(dict(_fields(value)))
        elif field == 2:
            trainer = dict(_fields(value))
        elif field == 3:
            normaliser |= dict(_fields(value))
    kinds = [piece.get(3, NORMAL) for piece in pieces]
    byte_ids = tuple(i for i, kind in enumerate(kinds) if kind == BYTE)
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    kind = trainer.get(3, UNIGRAM)
    if kind not in (UNIGRAM, BYTE_PAIR) or trainer.get(24) or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(f"{path}: only byte-pair and unigram models without user-defined pieces are supported")
    scores = {
        piece[1].decode(): (struct.unpack("<f", piece.get(2, bytes(4)))[0], i)
        for i, piece in enumerate(pieces)
        if kinds[i] == NORMAL
    }
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError(f"{path} has pieces that cross words")
    return PieceModel(
        scores,
        byte_ids,
        len(pieces),
        kind == BYTE_PAIR,
        read_rules(normaliser.get(2, b"")),
        bool(normaliser.get(3, 1)),
        bool(normaliser.get(4, 1)),
        hashlib.sha256(data).hexdigest(),
    )


class Normaliser:
    """Replaces the longest stretch that a rule reads, from left to right; other characters stay."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.longest = max(map(len, rules), default=0)
        # Only these stretches can hold a match; the rest of a text is copied without a look at it.
        first = {source[0] for source in rules if len(source) > 1}
        later = {character for source in rules for character in source[1:]}
        alone = {source for source in rules if len(source) == 1}
        stretches = [f"[{self._set(first)}][{self._set(later)}]+"] if first else []
        stretches += [f"[{self._set(alone)}]"] if alone else []
        self.stretch = re.compile("|".join(stretches)) if stretches else None

    @staticmethod
    def _set(characters: set[str]) -> str:
        return "".join(map(re.escape, sorted(characters)))

    def _rewrite(self, match: re.Match) -> str:
        text, at, written = match[0], 0, []
        while at < len(text):
            for end in range(min(len(text), at + self.longest), at, -1):
                if text[at:end] in self.rules:
                    written.append(self.rules[text[at:end]])
                    break
            else:
                end = at + 1
                written.append(text[at])
            at = end
        return "".join(written)

    def __call__(self, text: str) -> str:
        return self.stretch.sub(self._rewrite, text) if self.stretch else text


class Numbers:
    """Whole numbers by whole number, looked up many at a time; a hash table with room for ``2**bits`` keys."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.zeros(1 << bits, np.int32)
        self.size = 0

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add different keys that are not in the table, none below zero."""
        self.size += len(keys)
        places = self._places(keys)
        while len(keys):
            free = self.keys[places] < 0
            self.keys[places[free]] = keys[free]
            mine = self.keys[places] == keys
            self.values[places[mine]] = values[mine]
            keys, values, places = keys[~mine], values[~mine], (places[~mine] + 1) % len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        places = self._places(keys)
        there = self.keys[places]
        found = np.where(there == keys, self.values[places], -1)
        taken = np.flatnonzero((there != keys) & (there >= 0))
        while len(taken):
            places[taken] = (places[taken] + 1) % len(self.keys)
            there = self.keys[places[taken]]
            mine = there == keys[taken]
            found[taken[mine]] = self.values[places[taken[mine]]]
            taken = taken[~mine & (there >= 0)]
        return found


class Arcs:
    """The arcs of pieces and single characters as arrays, to read many words side by side.

    Each piece has a number. So has each character that no piece holds alone, one number standing for all
    characters that are in no piece, and the last number for the start of a word.
    """

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        ranks, byte_pair = encoder.ranks, encoder.model.byte_pair
        characters = sorted(set().union(*ranks))
        other = next(c for c in map(chr, range(len(characters) + 1)) if c not in characters)
        self.names = [*ranks, *(c for c in characters if c not in ranks), other, ""]
        number = {name: i for i, name in enumerate(self.names)}
        self.length = np.array([len(name) for name in self.names])
        self.price = np.full(len(self.names), encoder.unknown)
        self.price[: len(ranks)] = 0.0 if byte_pair else [-score for score in ranks.values()]
        self.ids = np.full(len(self.names), -1, np.int32)
        self.ids[: len(ranks)] = [i for _, i in encoder.model.scores.values()]
        self.byte_ids = np.array(encoder.model.byte_ids, np.int32)
        # The next shorter one that ends alike, or -1.
        self.shorter = np.array(
            [next((number[name[at:]] for at in range(1, len(name)) if name[at:] in number), -1) for name in self.names]
        )
        # Characters by code point: 0 if in no piece, else counted from 1; and the number of each.
        self.kinds = np.zeros(ord(max(characters, default="\0")) + 2, np.int64)
        self.kinds[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.alone = np.array([number[other], *(number[c] for c in characters)])
        # Pieces are read from their last character to their first; a state is what has been read.
        states = {"": 0}
        for piece in ranks:
            for at in range(len(piece) - 1, -1, -1):
                states.setdefault(piece[at:], len(states))
        self.whole = np.array([number.get(read, -1) for read in states])
        self.next = Numbers(len(states).bit_length() + 1)
        read = list(states)[1:]
        before = np.array([states[r[1:]] for r in read], np.int64)
        self.next.add(before * len(self.alone) + self.kinds[[ord(r[0]) for r in read]], np.arange(1, len(states)))
        self.fits = Numbers(REMEMBERED_PAIRS.bit_length() + 1)

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs have a finite price."""
        pairs = left.astype(np.int64) * len(self.names) + right
        fit = self.fits.find(pairs)
        unseen = np.flatnonzero(fit < 0)
        if len(unseen):
            new, places = np.unique(pairs[unseen], return_inverse=True)
            sides = zip((new // len(self.names)).tolist(), (new % len(self.names)).tolist())
            names = [(self.names[a], self.names[b]) for a, b in sides]
            fits = np.array([not a or self.encoder.merge_apart(a, b) for a, b in names], np.int32)
            if self.fits.size + len(new) > REMEMBERED_PAIRS:
                self.fits = Numbers(REMEMBERED_PAIRS.bit_length() + 1)
            self.fits.add(new, fits)
            fit[unseen] = fits[places]
        return fit > 0

    def longest(self, kinds: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
        """Number of the longest piece that ends at each of ``ends``; the character before stands ``n`` places before."""
        longest = self.alone[kinds[ends]]
        reading, state, at = np.arange(len(ends)), np.zeros(len(ends), np.int64), ends
        while len(at):
            state = self.next.find(state * len(self.alone) + kinds[at])
            more = state >= 0
            reading, state, at = reading[more], state[more].astype(np.int64), at[more] - n
            whole = self.whole[state]
            longest[reading[whole >= 0]] = whole[whole >= 0]
        return longest

    def pack(self, words: list[str]) -> dict[str, bytes]:
        """Packed token ids of each word; words that begin alike should be neighbours.

        All tables have a row for each place in a word, the first one for its start, and a column for each word.
        """
        byte_pair, n, start = self.encoder.model.byte_pair, len(words), len(self.names) - 1
        sizes = np.array([len(word) for word in words])
        inside = np.arange(sizes.max() + 1)[:, None] <= sizes
        characters = np.zeros(inside.shape, np.uint32)
        characters[1:] = np.array(words).view(np.uint32).reshape(n, -1).T
        kinds = self.kinds[np.minimum(characters, len(self.kinds) - 1)]
        # Up to where a word begins like the one before, it shares that one's path.
        own = inside.copy()
        own[:, 1:] &= np.logical_or.accumulate((kinds[:, 1:] != kinds[:, :-1]) | ~inside[:, :-1])
        owner = np.maximum.accumulate(np.where(own, np.arange(n), 0), axis=1)
        kinds[0] = 0
        all_ends = np.flatnonzero(own[1:]) + n
        longest = self.longest(kinds.ravel(), all_ends, n)
        rows = np.searchsorted(all_ends, np.arange(1, len(inside) + 1) * n)
        best, last = np.full(inside.shape, inf), np.full(inside.shape, start)
        best[0] = 0.0
        costs, pieces = best.ravel(), last.ravel()
        for row in range(1, len(inside)):
            among = slice(rows[row - 1], rows[row])
            ends, piece = all_ends[among], longest[among]
            while len(ends):
                begins = ends - self.length[piece] * n
                cost = costs[begins] + self.price[piece]
                if byte_pair:
                    cost[~self.fit(pieces[begins], piece)] = inf
                better = cost < costs[ends]
                costs[ends[better]], pieces[ends[better]] = cost[better], piece[better]
                piece = self.shorter[piece]
                more = piece >= 0
                if byte_pair:  # no other path here has a finite price
                    more &= ~better
                ends, piece = ends[more], piece[more]
            best[row], last[row] = best[row, owner[row]], last[row, owner[row]]
        if best[inside].max() == inf:
            raise ValueError("no path reads a word: the model ranks a merge before those that make its parts")
        on_path = np.zeros(inside.shape, bool)
        ends = sizes * n + np.arange(n)
        while len(ends):
            on_path.ravel()[ends] = True
            ends = ends - self.length[pieces[ends]] * n
            ends = ends[ends >= n]
        on_path = on_path.T
        ids = self.ids[last.T[on_path]]
        # Characters without an id of their own are written as bytes.
        unknown = ids < 0
        rest = characters.T[on_path][unknown]
        n_ids = np.ones(len(ids), np.int64)
        n_ids[unknown] += (rest > 0x7F).astype(np.int64) + (rest > 0x7FF) + (rest > 0xFFFF)
        written = np.repeat(ids, n_ids)
        written[written < 0] = self.byte_ids[np.frombuffer(rest.tobytes().decode("utf-32-le").encode(), np.uint8)]
        bounds = (4 * np.append(0, np.cumsum(n_ids))[np.append(0, np.cumsum(on_path.sum(axis=1)))]).tolist()
        packed = written.astype("<i4").tobytes()
        return dict(zip(words, map(packed.__getitem__, map(slice, bounds, bounds[1:]))))


class Encoder(dict):
    """Packed 32-bit token ids of a word with its leading spaces, computed on first use."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.normalise = Normaliser(model.rules)
        self.ranks = {piece: score for piece, (score, _) in model.scores.items()}
        self.unknown = 0.0 if model.byte_pair else UNKNOWN_PENALTY - min(self.ranks.values(), default=0.0)
        self.packed = {piece: struct.pack("<i", i) for piece, (_, i) in model.scores.items()}
        self.older: dict[str, bytes] = {}  # words of the generation before
        # The latest word, with the price and the last piece of the cheapest path to each place in it.
        self.begun: dict[str, tuple[list[float], list[str]]] = {"": ([0.0], [""])}
        self.fits: dict[str, dict[str, bool]] = {}  # by left piece, then by right piece
        self.n_fits = 0
        self.edges: dict[str, tuple[list, list] | None] = {}
        # Characters that some piece holds side by side; elsewhere every path has a boundary.
        self.joined = {piece[at : at + 2] for piece in model.scores for at in range(len(piece) - 1)}
        written = [b""] * model.size
        for piece, (_, i) in model.scores.items():
            written[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(model.byte_ids):
            written[i] = bytes([value])
        self.written = written
        self.arcs: Arcs | None = None  # made when there are many new words

    @cached_property
    def between(self) -> State:
        """The state between two pieces, from which all others are reached."""
        between: State = {}
        for piece in sorted(self.ranks, key=len):
            state = between
            for start in range(len(piece) - 1, 0, -1):
                if piece[start] not in state:
                    alone = start == len(piece) - 1  # a character that no piece holds alone falls back to bytes
                    state[piece[start]] = ({}, piece[start] if alone else None, self.unknown)
                state = state[piece[start]][0]
            state[piece[0]] = ({}, piece, 0.0 if self.model.byte_pair else -self.ranks[piece])
        return between

    def edges_of(self, piece: str) -> tuple[list, list] | None:
        """Parts at the left and at the right edge of ``piece`` while its characters are merged by rank.

        Each part comes with the rank of the merge that takes it up, the first character first. None if
        merging does not give the piece. The leftmost of equal merges goes first.
        """
        if piece not in self.edges:
            parts = list(piece)
            left, right = [], []
            while len(parts) > 1:
                rank, at = min(
                    (-self.ranks.get(a + b, -inf), at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                )
                if rank == inf:
                    break
                if at == 0:
                    left.append((parts[0], -rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], -rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            done = (piece, -inf)
            self.edges[piece] = ([*left, done], [*right, done]) if len(parts) == 1 else None
        return self.edges[piece]

    def fit(self, left: str, right: str) -> bool:
        """Whether the pair has a finite price: no merge across its boundary comes before those inside.

        This holds for trained models, where a merge ranks behind those that made its parts.
        """
        if self.n_fits >= REMEMBERED_PAIRS:
            self.fits.clear()
            self.n_fits = 0
        self.n_fits += 1
        fit = self.merge_apart(left, right)
        self.fits.setdefault(left, {})[right] = fit
        return fit

    def merge_apart(self, left: str, right: str) -> bool:
        before, behind = self.edges_of(left), self.edges_of(right)
        if before is None or behind is None:
            return False
        ends, starts = iter(before[1]), iter(behind[0])
        (end, end_rank), (start, start_rank) = next(ends), next(starts)
        while True:
            across = self.ranks.get(end + start, -inf)
            if across > end_rank and across >= start_rank and across > -inf:
                return False
            if end_rank == start_rank == -inf:
                return True
            if end_rank >= start_rank:
                end, end_rank = next(ends)
            else:
                start, start_rank = next(starts)

    def path(self, word: str) -> list[str]:
        """Pieces and unknown characters on the cheapest path; of equal ones, that with the longer last piece."""
        byte_pair, fits, between, size = self.model.byte_pair, self.fits, self.between, len(word)
        [(before, (best, last))] = self.begun.items()
        shared = 0  # words that begin alike share the path up to there
        for character, other in zip(word, before):
            if character != other:
                break
            shared += 1
        best, last = best[: shared + 1], last[: shared + 1]
        for end in range(shared + 1, size + 1):
            cost, chosen, state = inf, "", between
            if word[end - 1] not in between:
                state = {word[end - 1]: ({}, word[end - 1], self.unknown)}
            for start in range(end - 1, -1, -1):
                character = word[start]
                if character not in state:
                    break
                state, piece, price = state[character]
                if piece is None or best[start] + price > cost:
                    continue
                if byte_pair and start:
                    left = last[start]
                    fit = fits[left].get(piece) if left in fits else None
                    if not (self.fit(left, piece) if fit is None else fit):
                        continue
                cost, chosen = best[start] + price, piece
                if byte_pair:  # no other path here has a finite price
                    break
            if not chosen:
                raise ValueError(f"no path reads {word[:end]!r}: the model ranks a merge before those that make its parts")
            best.append(cost)
            last.append(chosen)
        if size <= REMEMBERED_LENGTH:
            self.begun = {word: (best, last)}
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(path[-1])
        return path[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or self.pack(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = packed
        return packed

    def pack(self, word: str) -> bytes:
        """Packed token ids of a word that is not remembered."""
        cuts = [at for at in map(re.Match.start, EDGES.finditer(word)) if word[at - 1 : at + 1] not in self.joined]
        if cuts:
            return b"".join(self[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)]))
        return b"".join(
            self.packed.get(piece) or np.array([self.model.byte_ids[b] for b in piece.encode()], "<i4").tobytes()
            for piece in self.path(word)
        )

    def words(self, text: str) -> list[str]:
        """Words of the normal form of a text."""
        text = self.normalise(text)
        if self.model.single_spaces:
            text = re.sub("  +", " ", text).strip(" ")
        if not text:
            return []
        return WORDS.findall((SPACE if self.model.leading_space else "") + text.replace(" ", SPACE))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit token ids of each text; an empty text has none."""
        words = [self.words(text) for text in texts]
        new = set().union(*words).difference(self)
        self.update({word: self.older[word] for word in new if word in self.older})
        new = sorted(new.difference(self.older))
        short = [word for word in new if len(word) <= REMEMBERED_LENGTH]
        least, most = TOGETHER
        if len(short) >= least:
            self.arcs = self.arcs or Arcs(self)
            for at in range(0, len(short), most):
                self.update(self.arcs.pack(short[at : at + most]))
        else:
            for word in short:
                self[word]
        packed = [b"".join(map(self.__getitem__, each)) for each in words]
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self) if len(self) < 2 * REMEMBERED_WORDS else {}
            self.clear()
        return packed

    def encode(self, text: str) -> bytes:
        """Packed 32-bit token ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        """The text behind token ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.written.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.model.leading_space else text


_encoders: dict[str, Encoder] = {}


def _encoder(model: PieceModel) -> Encoder:
    """One encoder a worker process, so that tasks share remembered words."""
    if model.digest not in _encoders:
        _encoders[model.digest] = Encoder(model)
    return _encoders[model.digest]


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, n_tokens, ids, exact`` of every row; ``exact``: decoding the ids gives back the text.

    A null text counts as empty and has no tokens. Without a normaliser, the only character that does
    not come back is U+2581, which models use for spaces. Repeated rows stay repeated; other columns are
    ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for first, last in slices(batch["text"]):
                part = batch.slice(first, last - first)
                texts = [text or "" for text in part["text"].to_pylist()]
                packed = encoder.encode_all(texts)
                sizes = np.array([len(p) // 4 for p in packed], np.int64)
                ids = np.frombuffer(b"".join(packed), np.int32)
                ends = np.append(0, np.cumsum(sizes))
                exact = [
                    encoder.decode(ids[a:b].tolist()) == text for text, a, b in zip(texts, ends[:-1], ends[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        pa.array(exact, pa.bool_()),
                    ],
                    ["doc_id", "n_tokens", "ids", "exact"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids array<int>, exact boolean"
    )


def default_model() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document under ``root``."""
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), load_model(default_model()))
