"""Encoding texts into SentencePiece BPE pieces, and back, by suffix-array matching.

The different words of a batch are joined into one text and indexed by a
suffix array.  A binary search finds every vocabulary piece's occurrences;
each is an edge from where it starts to where it ends.  Relaxing the edges in
order of position leaves, at every position, the last piece of the encoding
up to there: of the pieces ending at a position exactly one can follow the
encoding before it, because pieces stand side by side in a BPE encoding
exactly if the merges that build them never join across the border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters of texts split into words at once, and those of new words indexed at once; both bound memory.
SPLIT_AT_ONCE = 1_000_000
INDEXED_AT_ONCE = 250_000
#: Words one worker remembers between batches.
REMEMBERED = 300_000
#: Encoded rows handed back at once.
ROWS_AT_ONCE = 1000
#: Places for remembered pairs of neighbouring pieces.
BORDERS = (1 << 20) - 3


class Pieces:
    """A BPE vocabulary with byte fallback: its pieces and how each is built."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.strings = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [0] * 256
        self.plain = [b""] * len(self.strings)  # what each piece decodes to
        self.ids = {}
        for i, piece in enumerate(self.strings):
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.plain[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.ids[piece] = i
                self.plain[i] = piece.replace(SPACE, " ").encode()
        order = sorted(self.ids.values(), key=lambda i: -model.get_score(i))
        self.rank = [-1] * len(self.strings)  # merges of a lower rank come first
        for rank, i in enumerate(order):
            if len(self.strings[i]) > 1:
                self.rank[i] = rank
        self.halves = {i: self._last_merge(i) for i in order}

    def merge(self, symbols: list[str]) -> list[str]:
        """BPE by definition: join the best neighbours, the leftmost first, while any join."""
        symbols = list(symbols)
        while True:
            joins = [(self.rank[i], at) for at in range(len(symbols) - 1)
                     if (i := self.ids.get(symbols[at] + symbols[at + 1])) is not None]
            if not joins:
                return symbols
            at = min(joins)[1]
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def _last_merge(self, piece: int) -> tuple[int, int] | None:
        """The two pieces last joined into ``piece``; None for a single character.

        (-1, -1) if merges don't build it in order of rank; such pieces' borders
        are settled by merging.
        """
        symbols = list(self.strings[piece])
        last = None
        highest = -1
        while len(symbols) > 1:
            joins = [(self.rank[i], at) for at in range(len(symbols) - 1)
                     if (i := self.ids.get(symbols[at] + symbols[at + 1])) is not None]
            if not joins or min(joins)[0] < highest:
                return -1, -1
            highest, at = min(joins)
            last = self.ids[symbols[at]], self.ids[symbols[at + 1]]
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return last

    def follows(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Undoes their merges from the last one back.  Between two merges, the
        symbols at the border would have joined if their own merge came first.
        """
        strings, rank, halves = self.strings, self.rank, self.halves
        if halves[left] == (-1, -1) or halves[right] == (-1, -1):
            return self.merge(strings[left] + strings[right]) == [strings[left], strings[right]]
        until = len(rank)
        while True:
            joined = self.ids.get(strings[left] + strings[right])
            if joined is not None and rank[joined] < until:
                return False
            if halves[left] is None and halves[right] is None:
                return True
            if rank[left] > rank[right]:
                until, left = rank[left], halves[left][1]
            else:  # of equal merges the left one comes first, so the border's may equal this one
                until, right = rank[right] + 1, halves[right][0]


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Positions sorted by the ``length`` (a power of two) characters from there on."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 1) + following
        order = np.argsort(key)
        step *= 2
        if step >= length:
            return order
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        rank = new


class Encoder:
    """Encodes texts in batches; remembers words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        built = [i for i in pieces.ids.values()
                 if pieces.halves[i] != (-1, -1) or len(pieces.merge(pieces.strings[i])) == 1]
        self.numbers = np.array(built, np.int32)
        self.lengths = np.array([len(pieces.strings[i]) for i in built], np.int32)
        self.length_of = np.ones(len(pieces.strings), np.int64)
        self.length_of[self.numbers] = self.lengths
        self.reach = 1 << int(self.lengths.max() - 1).bit_length()
        self.letters = np.zeros((len(built), self.reach), np.uint32)
        for row, i in enumerate(built):
            self.letters[row, :self.lengths[row]] = [ord(c) for c in pieces.strings[i]]
        self.borders = np.full(BORDERS, -1, np.int64)  # pairs of pieces judged before, by place
        self.border_fits = np.zeros(BORDERS, bool)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # each word's place in the next two
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a piece stands: its start, and the piece's row in ``numbers``."""
        order = suffix_order(codes, self.reach).astype(np.int32)
        padded = np.append(codes, np.zeros(self.reach, codes.dtype))
        row = np.arange(len(self.numbers), dtype=np.int32)
        low, high = np.zeros(len(row), np.int32), np.full(len(row), len(order), np.int32)
        found = []
        for depth in range(self.reach):  # narrow each piece's range by one more character
            at = padded[order + depth]
            letter = self.letters[row, depth]
            low, high = _bound(at, low, high, letter, False), _bound(at, low, high, letter, True)
            there = low < high
            row, low, high = row[there], low[there], high[there]
            whole = self.lengths[row] == depth + 1
            found.append((row[whole], low[whole], high[whole]))
            row, low, high = row[~whole], low[~whole], high[~whole]
        row, low, high = map(np.concatenate, zip(*found))
        count = high - low
        ends = np.cumsum(count, dtype=np.int32)
        place = np.arange(count.sum(), dtype=np.int32) + np.repeat(low - ends + count, count)
        return order[place], np.repeat(row, count)

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``Pieces.follows`` for many pairs, each judged once while remembered."""
        border = left.astype(np.int64) * len(self.pieces.strings) + right
        place = border % BORDERS
        new = np.unique(border[self.borders[place] != border])
        judged = np.array([self.pieces.follows(*divmod(b, len(self.pieces.strings))) for b in new.tolist()], bool)
        fits = self.border_fits[place]
        if len(new):
            at = np.minimum(np.searchsorted(new, border), len(new) - 1)
            fits = np.where(new[at] == border, judged[at], fits)
            self.borders[new % BORDERS], self.border_fits[new % BORDERS] = new, judged
        return fits

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them; a bounded part of them is indexed at a time."""
        ends = np.cumsum([len(w) for w in words])
        parts = np.searchsorted(ends, np.arange(INDEXED_AT_ONCE, ends[-1], INDEXED_AT_ONCE)) + 1
        for start, stop in zip([0, *parts.tolist()], [*parts.tolist(), len(words)]):
            if start < stop:
                self._learn_part(words[start:stop])

    def _learn_part(self, words: list[str]) -> None:
        text = "\0".join(words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        size = np.array([len(w) for w in words], np.int32)
        first = np.cumsum(size + 1, dtype=np.int32) - size - 1
        start, row = self.occurrences(codes)
        end, piece = start + self.lengths[row], self.numbers[row]
        inside = end - np.repeat(first, size + 1)[start]  # of all words, relax the first position, then the next
        order = np.argsort(inside)
        start, end, piece = start[order], end[order], piece[order]
        steps = np.flatnonzero(np.diff(inside[order], prepend=0, append=0))
        last = np.full(len(codes) + 1, -1, np.int32)  # the piece that ends here; -1: none, or a character of no piece
        for a, b in zip(steps, steps[1:]):
            before = last[start[a:b]]
            fits = before < 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self.fits(before[inner], piece[a:b][inner])
            last[end[a:b][fits]] = piece[a:b][fits]

        # Back from each word's end, a piece at a time; characters of no piece as -1 - code.
        word, at, taken = np.arange(len(words)), first + size, []
        while len(word):
            found = last[at]
            taken.append((word, np.where(found < 0, -1 - codes[at - 1].astype(np.int64), found)))
            at = at - np.where(found < 0, 1, self.length_of[found])
            more = at > first[word]
            word, at = word[more], at[more]
        word, ids = (np.concatenate(x[::-1]) for x in zip(*taken))
        by_word = np.argsort(word, kind="stable")
        word, ids = word[by_word], ids[by_word]
        unknown = np.flatnonzero(ids < 0)
        spelt = [[self.pieces.bytes[b] for b in chr(-1 - c).encode()] for c in ids[unknown].tolist()]
        width = np.ones(len(ids), np.int64)
        width[unknown] = [len(x) for x in spelt]
        stretched = np.repeat(ids < 0, width)
        word, ids = np.repeat(word, width), np.repeat(ids, width)
        ids[stretched] = list(chain.from_iterable(spelt))
        count = np.bincount(word, minlength=len(words))
        self.words.update(zip(words, range(len(self.count), len(self.count) + len(words))))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The piece numbers of each text."""
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size < SPLIT_AT_ONCE):
                size += len(texts[stop] or "")
                stop += 1
            split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[start:stop]]
            if len(self.words) > REMEMBERED:
                self.forget()
            new = set(chain.from_iterable(split)).difference(self.words)
            if new:
                self.learn(list(new))
            word = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
            count = self.count[word]
            ends = np.cumsum(count)
            ids = self.ids[np.arange(count.sum()) + np.repeat(self.begin[word] - ends + count, count)]
            text_ends = np.append(0, ends)[np.cumsum([len(words) for words in split])]
            yield from np.split(ids, text_ends[:-1])
            start = stop


def _bound(at: np.ndarray, low: np.ndarray, high: np.ndarray, letter: np.ndarray, after: bool) -> np.ndarray:
    """Where, in the sorted stretch low .. high of ``at``, ``letter`` begins (or has ended)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        seen = at[np.minimum(middle, len(at) - 1)]
        right = open_ & ((seen <= letter) if after else (seen < letter))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that piece numbers stand for, without the space put before every text."""
    text = b"".join(map(pieces.plain.__getitem__, ids)).decode("utf-8", "replace")
    return text.removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Every text as piece numbers: doc_id, ids, n_tokens, round_trip.

    ``model_file`` is a SentencePiece BPE model with byte fallback and no
    normalisation of texts; it is read here and sent to the tasks.  ids are
    those of the sentencepiece library; round_trip tells whether they decode
    to the very text (not so if it holds U+2581, which decodes to a space).

    A null or empty text has no pieces; repeated rows are encoded alike;
    further columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sent.value
        encoder = Encoder(pieces)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                ids = list(encoder.encode(rows["text"].tolist()))
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(), "ids": ids, "n_tokens": [len(i) for i in ids],
                    "round_trip": [decode(i, pieces) == (t or "") for i, t in zip(ids, rows["text"])]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        encoded, f"doc_id {kind}, ids array<int>, n_tokens long, round_trip boolean")
