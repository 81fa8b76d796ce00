"""Byte-level BPE over Arrow batches, as a compiled finite-state transducer.

The pattern that splits a text before merging looks at character classes and
a character or two ahead. It compiles to a deterministic transducer: a state
and a symbol (class and what follows) give the next state and whether a
pre-token begins. A text is cut into chunks that all run in step, from every
state at once; the chunks' state maps compose in a parallel prefix scan, which
gives each chunk the state that it really starts in.

A second table takes whole pre-tokens as symbols and is annotated with the
tokens each one emits. It is compiled as pre-tokens turn up and has a fixed
number of places.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from starmart.llm.arrays import RunHashes, byte_codes, text_slices

# Symbols: letter, number, other, an apostrophe that a contraction of one or two letters may follow,
# then space and other white space, each before a visible character and before white space or the end.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_SPACE, WHITE, LAST_WHITE = range(9)
# States: nothing open; a run of letters, numbers, others; a space that belongs to what follows; white space;
# one and two letters of a contraction to come.
FRESH, LETTERS, NUMBERS, OTHERS, PREFIX, WHITES, ONE_MORE, TWO_MORE = range(8)
_UNKNOWN = 255
_CHUNK = 64


@cache
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a pre-token begins here", by state and symbol; symbols from 9 on are the same at a text's start."""
    fresh = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE, SPACE: PREFIX, LAST_SPACE: WHITES, WHITE: FRESH, LAST_WHITE: WHITES}
    state, begins = np.zeros((8, 18), np.uint8), np.ones((8, 18), bool)
    for symbol, after in fresh.items():
        state[:, [symbol, symbol + 9]] = after
    goes_on = {
        LETTERS: {LETTER: LETTERS},
        NUMBERS: {NUMBER: NUMBERS},
        OTHERS: {OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS},
        PREFIX: {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS},
        WHITES: {LAST_SPACE: WHITES, LAST_WHITE: WHITES},
        ONE_MORE: {LETTER: FRESH},
        TWO_MORE: {LETTER: ONE_MORE},
    }
    for before, symbols in goes_on.items():
        for symbol, after in symbols.items():
            state[before, symbol], begins[before, symbol] = after, False
    return state, begins


@cache
def _two_steps() -> np.ndarray:
    """The state after two symbols, by state and both symbols; states count in steps of the table's rows."""
    state = transitions()[0].astype(np.intp)
    return (state[state[:, :, None], np.arange(18)] * 324).ravel()


def run_transducer(symbols: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in a sequence of symbols."""
    state, begins = transitions()
    n = len(symbols)
    chunks = -(-n // _CHUNK)
    padded = np.full(chunks * _CHUNK, LETTER, np.uint8)
    padded[:n] = symbols
    steps = np.ascontiguousarray(padded.reshape(chunks, _CHUNK).T)
    flat, two = state.ravel(), _two_steps()
    maps = np.repeat(np.arange(8)[:, None] * 324, chunks, axis=1)
    for pair in steps[::2].astype(np.intp) * 18 + steps[1::2]:
        maps = two[maps + pair]
    maps = (maps // 324).astype(np.uint8)
    reach = 1
    while reach < chunks:  # after each round a map spans twice as many chunks
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), 0)
        reach *= 2
    now = np.r_[np.uint8(FRESH), maps[FRESH, :-1]].astype(np.intp)
    out = np.empty((_CHUNK, chunks), bool)
    for i, row in enumerate(steps):
        at = now * 18 + row
        out[i] = begins.ravel()[at]
        now = flat[at].astype(np.intp)
    return out.T.ravel()[:n]


def _unicode_bytes() -> dict[str, int]:
    """The printable characters that stand for bytes in such a vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """A tokenizer file of the ``tokenizers`` library, compiled; gives the ids that the library gives."""

    def __init__(self, definition: str, places: int = 1 << 20):
        self.library = tokenizers.Tokenizer.from_str(definition)
        model = json.loads(definition)
        split = model.get("pre_tokenizer") or {}
        if model["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or model.get("normalizer"):
            raise ValueError("only byte-level BPE without a normalizer can be compiled")
        self.special = [x["content"].encode() for x in model["added_tokens"]]
        as_byte = _unicode_bytes()
        ranks = {bytes(as_byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token.encode() not in self.special}
        self.merge = tiktoken.Encoding("compiled", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self.places = np.uint64(places - 1)
        self.hashes = np.zeros(places, np.uint64)
        self.begin = np.zeros(places, np.int64)
        self.count = np.zeros(places, np.int32)
        self.ids = np.zeros(places * 4, np.uint32)
        self.used = 0

    def _class_of(self, code: int) -> int:
        """Asks the library, since releases of Unicode differ in what is a letter."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        for symbol, before in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(split(before + chr(code))) == 1:
                return symbol
        return WHITE

    def _symbols(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and first byte of each character."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[at].astype(np.int32)
        code = lead.copy()
        for least, mask, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
            wide = np.flatnonzero((lead >= least) & (lead < (0xE0, 0xF0, 0x100)[more - 1]))
            value = lead[wide] & mask
            for i in range(1, more + 1):
                value = value << 6 | data[at[wide] + i] & 0x3F
            code[wide] = value
        kind = self.classes[code]
        if (kind == _UNKNOWN).any():
            for c in np.unique(code[kind == _UNKNOWN]).tolist():
                self.classes[c] = self._class_of(c)
            kind = self.classes[code]
        first = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
        white = kind == WHITE
        ends = np.zeros(len(at) + 1, bool)
        ends[first] = ends[-1] = True
        next_white = np.r_[white[1:], True] | ends[1:]
        symbol = kind.copy()
        symbol[white & next_white] = LAST_WHITE
        space = code == 0x20
        symbol[space] = np.where(next_white[space], LAST_SPACE, SPACE)
        for i in np.flatnonzero(code == 0x27).tolist():
            follow = bytes(data[at[i] + 1 : at[i] + 3])
            room = 2 if i + 2 < len(at) and not ends[i + 1] and not ends[i + 2] else 1 if i + 1 < len(at) and not ends[i + 1] else 0
            if room and follow[:1] in (b"s", b"t", b"m", b"d"):
                symbol[i] = SHORT
            elif room == 2 and follow in (b"re", b"ve", b"ll"):
                symbol[i] = LONG
        symbol[first] += 9
        return symbol, at

    def _look_up(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pre-token's ids begin in ``ids`` and how many there are."""
        place = (hashes & self.places).astype(np.int64)
        missing = np.flatnonzero((self.hashes[place] != hashes) | (self.count[place] == 0))
        if self.used + len(data) > len(self.ids):
            room = max(len(self.ids), len(data) + 1)
            self.ids, self.used = np.zeros(room, np.uint32), 0
            self.count[:] = 0
            missing = np.arange(len(hashes))
        begin, count = self.begin[place], self.count[place].astype(np.int64)
        if len(missing):
            new, one, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            raw = data.tobytes()
            found = [self.merge(raw[a:b]) for a, b in zip(starts[missing[one]].tolist(), ends[missing[one]].tolist(), strict=True)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            first = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used : self.used + sizes.sum()] = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
            self.used += int(sizes.sum())
            begin[missing], count[missing] = first[back], sizes[back]
            at = (new & self.places).astype(np.int64)
            self.hashes[at], self.begin[at], self.count[at] = new, first, sizes
        return begin, count

    def encode(self, texts: pa.Array, with_ids: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """First row, tokens of each row and, if wanted, all ids of each run of rows."""
        for first, offsets, data in text_slices(texts):
            if any(x in data.tobytes() for x in self.special):
                for i, text in enumerate(texts.slice(first, len(offsets) - 1).to_pylist()):
                    ids = self.library.encode(text, add_special_tokens=False).ids
                    yield first + i, np.array([len(ids)]), np.array(ids, np.uint32)
                continue
            if not len(data):
                yield first, np.zeros(len(offsets) - 1, np.int64), np.zeros(0, np.uint32)
                continue
            symbols, at = self._symbols(offsets, data)
            starts = at[run_transducer(symbols)]
            ends = np.r_[starts[1:], len(data)]
            begin, count = self._look_up(RunHashes(byte_codes()[data]).of(starts, ends), starts, ends, data)
            until = np.cumsum(count)
            per_row = np.diff(np.r_[0, until][np.searchsorted(starts, offsets)])
            ids = self.ids[np.repeat(begin - until + count, count) + np.arange(until[-1])] if with_ids else None
            yield first, per_row, ids


@cache
def compiled(definition: str) -> ByteBpe:
    """One compiled tokenizer in each Python worker."""
    return ByteBpe(definition)
