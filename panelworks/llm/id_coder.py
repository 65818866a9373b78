"""Lossless coding of token ids: adaptive predictions drive an arithmetic coder.

Ids are cut into blocks of equal length. Every block starts from the same empty model,
so each can be decoded alone, and carries a checksum of its ids. For each next id

* order 2 predicts the id that last followed the two ids before it,
* order 1 predicts the id that last followed the one before it,
* order 0 gives every id a share, by how often ids of its range came up in the block.

The three are mixed by weights that the block learns for each pair of confidences, and
the id's part of the mixed line from 0 to ``LINE`` narrows the range of the coder. numpy
takes one step in all blocks at once. Everything is whole numbers, so any machine decodes
what another has encoded.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: Ids in a block; fewer ids in all make shorter blocks, so that several are coded at once.
BLOCK, SHORTEST, TOGETHER = 8192, 1024, 256
LINE_BITS = 28
LINE = 1 << LINE_BITS
#: Shares of the line that the weights of a right and of a wrong prediction move to; what they leave has a place for every id.
RIGHT, WRONG = LINE - (LINE >> 4), LINE >> 10
SLOTS = 1 << 11
#: Steps after which the shares of order 0 are counted anew.
RECOUNT = 256
RATE = 4
_WORD = np.uint64(32)
_FULL = np.uint64(1 << 32)
_LINE_BITS = np.uint64(LINE_BITS)


def id_ranges(vocabulary: int) -> np.ndarray:
    """First id of each range: single ids at first, where frequent tokens are, then wider ones."""
    starts, at = [], 0
    while at < vocabulary:
        starts.append(at)
        at += min(max(at // 100, 1), 256)
    return np.array(starts, dtype=np.int64)


class _Model:
    """Predictions of all blocks for their next id, learnt from the ids before it."""

    def __init__(self, blocks: int, vocabulary: int) -> None:
        self.starts = id_ranges(vocabulary)
        self.widths = np.diff(np.append(self.starts, vocabulary))
        self.range_of = np.repeat(np.arange(len(self.starts)), self.widths)
        self.ranges, self.blocks = len(self.starts), blocks
        self.row, self.cell = (np.arange(blocks, dtype=np.int32) * n for n in (SLOTS, 32))
        # A slot holds the id that came last, times 4, plus how often in a row it was right (up to 3).
        self.slots = [np.zeros(blocks * SLOTS, dtype=np.int32) for _ in range(2)]
        self.weights = [np.full(blocks * 32, LINE >> 3, dtype=np.int32) for _ in range(2)]
        self.counts = np.ones(blocks * self.ranges, dtype=np.int32)
        self.last = self.before = np.zeros(blocks, dtype=np.int32)
        self.seen: list[np.ndarray] = []
        self.steps = 0
        self._recount()

    def _recount(self) -> None:
        if self.seen:
            at = self.range_of[np.stack(self.seen)] + np.arange(self.blocks) * self.ranges
            self.counts += np.bincount(at.ravel(), minlength=len(self.counts)).astype(np.int32)
            self.seen = []
        self.total = self.ranges + self.steps
        # Running counts of all blocks in one rising row, with each block's total between two blocks.
        self.edges = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.int32)

    def predict(self) -> None:
        """Set both predictions and where the line's parts of order 1 and order 0 begin."""
        one = self.last * np.int32(40503)
        self.at = [self.row + (k & (SLOTS - 1)) for k in (one >> 4, (one + self.before * np.int32(30011)) >> 3)]
        held = [slots[at] for slots, at in zip(self.slots, self.at, strict=True)]
        self.one, self.two = held[0] >> 2, held[1] >> 2
        self.sure = [h & 3 for h in held]
        self.state = self.cell + self.sure[0] + 4 * self.sure[1] + 16 * (self.one == self.two)
        self.first = self.weights[1][self.state]
        self.second = self.first + self.weights[0][self.state]

    def _part(self, low: np.ndarray, high: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ranges of ids, given by running counts, begin on the line, and their length."""
        rest = LINE - self.second[lanes].astype(np.int64)
        start = rest * low // self.total
        return self.second[lanes] + start, rest * high // self.total - start

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the line's part for the next ``ids``."""
        two, one = ids == self.two, ids == self.one
        start = np.where(two, 0, self.first)
        length = np.where(two, self.first, self.second - self.first)
        lanes = np.flatnonzero(~(two | one))
        k = self.range_of[ids[lanes]]
        at = lanes * self.ranges + k
        begin, width = self._part(self.edges[at] - lanes * self.total, self.edges[at + 1] - lanes * self.total, lanes)
        each = width // self.widths[k]
        start[lanes], length[lanes] = begin + (ids[lanes] - self.starts[k]) * each, each
        return start, length

    def find(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids whose parts of the line hold ``value``, with start and length of the parts."""
        two = value < self.first
        ids = np.where(two, self.two, self.one)
        start = np.where(two, 0, self.first)
        length = np.where(two, self.first, self.second - self.first)
        lanes = np.flatnonzero(value >= self.second)
        rest = LINE - self.second[lanes]
        count = ((value[lanes] - self.second[lanes] + 1) * self.total - 1) // rest
        at = np.searchsorted(self.edges, (count + lanes * self.total).astype(np.int32), side="right") - 1
        begin, width = self._part(self.edges[at] - lanes * self.total, self.edges[at + 1] - lanes * self.total, lanes)
        k = at - lanes * self.ranges
        each = width // self.widths[k]
        nth = np.minimum((value[lanes] - begin) // each, self.widths[k] - 1)
        ids[lanes], start[lanes], length[lanes] = self.starts[k] + nth, begin + nth * each, each
        return ids, start, length

    def learn(self, ids: np.ndarray) -> None:
        right = [ids == self.one, ids == self.two]
        for weights, hit in zip(self.weights, (right[0] & ~right[1], right[1]), strict=True):
            now = weights[self.state]
            weights[self.state] = now + ((np.where(hit, np.int32(RIGHT), np.int32(WRONG)) - now) >> RATE)
        for slots, at, hit, sure in zip(self.slots, self.at, right, self.sure, strict=True):
            slots[at] = (ids << 2) + hit * np.minimum(sure + 1, 3)
        self.before, self.last = self.last, ids
        self.seen.append(ids)
        self.steps += 1
        if len(self.seen) == RECOUNT:
            self._recount()


def encode(ids: np.ndarray, vocabulary: int) -> tuple[int, list[bytes]]:
    """Length of a block and the coded blocks of ``ids``, whole numbers from 0 to below ``vocabulary``.

    The last block is filled up with zeros; no ids make no block.
    """
    length = min(BLOCK, max(SHORTEST, len(ids) // TOGETHER))
    blocks = -(-len(ids) // length)
    filled = np.zeros(blocks * length, dtype=np.int32)
    filled[:len(ids)] = ids
    columns = np.ascontiguousarray(filled.reshape(blocks, length).T)
    model = _Model(blocks, vocabulary)
    low, span = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 2**64 - 1, dtype=np.uint64)
    words, written = np.zeros((blocks, length + 3), dtype=np.uint32), np.zeros(blocks, dtype=np.int64)
    for column in columns if blocks else ():
        model.predict()
        start, part = model.place(column)
        span >>= _LINE_BITS
        added = span * start.astype(np.uint64)
        low += added
        over, at = np.flatnonzero(low < added), written - 1
        while len(over):  # the sum ran over: one more in the word before, which may run over in turn
            words[over, at[over]] += np.uint32(1)
            over = over[words[over, at[over]] == 0]
            at = at - 1
        span *= part.astype(np.uint64)
        short = np.flatnonzero(span < _FULL)
        words[short, written[short]] = low[short] >> _WORD
        written[short] += 1
        low[short] <<= _WORD
        span[short] <<= _WORD
        model.learn(column)
    rows = np.arange(blocks)
    words[rows, written], words[rows, written + 1] = low >> _WORD, low & (_FULL - np.uint64(1))
    sums = [crc32(block.astype("<u4").tobytes()) for block in filled.reshape(blocks, length)] if blocks else []
    return length, [s.to_bytes(4, "little") + w[:n + 2].astype("<u4").tobytes()
                    for s, w, n in zip(sums, words, written, strict=True)]


def decode(blocks: list[bytes], length: int, vocabulary: int) -> np.ndarray:
    """The ids of coded blocks, the zeros that filled the last one included.

    Raises ``ValueError`` if a block's ids don't match its checksum.
    """
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 1), dtype=np.uint64)
    for k, block in enumerate(blocks):
        words[k, :len(block) // 4 - 1] = np.frombuffer(block, dtype="<u4", offset=4)
    model = _Model(len(blocks), vocabulary)
    code, span = words[:, 0] << _WORD | words[:, 1], np.full(len(blocks), 2**64 - 1, dtype=np.uint64)
    read, last = np.full(len(blocks), 2), words.shape[1] - 1
    columns = np.empty((length, len(blocks)), dtype=np.uint32)
    for column in columns:
        model.predict()
        span >>= _LINE_BITS
        ids, start, part = model.find(np.minimum(code // span, np.uint64(LINE - 1)).astype(np.int64))
        code -= span * start.astype(np.uint64)
        span *= part.astype(np.uint64)
        short = np.flatnonzero(span < _FULL)
        code[short] = code[short] << _WORD | words[short, np.minimum(read[short], last)]
        span[short] <<= _WORD
        read[short] += 1
        model.learn(ids)
        column[:] = ids
    ids = np.ascontiguousarray(columns.T)
    for k, block in enumerate(blocks):
        if crc32(ids[k].astype("<u4").tobytes()) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {k} of {len(blocks)} is damaged: its ids don't match their checksum")
    return ids.ravel()
