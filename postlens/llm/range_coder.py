"""Adaptive range coding of token ids in independent blocks.

A block starts from fresh models, so it decodes on its own.  For each id,
tables of what followed the last two ids (order 2) and the last id (order 1)
predict one id each.  One coded symbol says which prediction holds or, if
neither does, how large the id is; its place among ids of that size follows.  The symbol's frequencies mix those of the whole block (order 0) with
those seen after the same last id.

All blocks of a call advance together, one id at a time, as numpy arrays with
one entry per block ("lane").  Encoding and decoding run the same model code.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
MAX_LANES = 1024
MAX_ID_BITS = 21
_SLOTS = 1024
_CONTEXTS = 256
#: Symbols: prediction of order 2, of order 1, then size classes, each of which quadruples the one before.
_SYMBOLS, _CLASSES = 8, 6
#: Frequencies are out of 65,536; two adaptive tables give up to _TOP each, and every symbol keeps at least 32.
_TOP = 32640
_STEPS = np.arange(0, 256, 32, dtype=np.uint16)
#: Where each lower bound moves when a symbol was seen: those above it to the top, the others to zero.
_TARGET = np.where(np.arange(_SYMBOLS)[None, :] > np.arange(_SYMBOLS)[:, None], _TOP, 0).astype(np.int16)
#: A table's bounds as one item, which numpy gathers and scatters faster than a row.
_TABLE = np.dtype(f"V{2 * _SYMBOLS}")
_U16, _U32 = np.uint64(16), np.uint64(32)
_LOW_MASK = np.uint64((1 << 48) - 1)
_LEAST_RANGE = np.uint64(1 << 32)
#: Multiplying eight bytes of 0 or 1 by this leaves their sum in the highest byte.
_BYTE_SUM, _U56 = np.uint64(0x0101010101010101), np.uint64(56)


def _interval(bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower bound and width of the symbols at the flat places ``at``."""
    low = bounds.take(at)
    # After the last symbol comes the next lane's first bound, 0, which is 65,536 in 16 bits.
    width = bounds.take(at + 1, mode="wrap") - low
    return low.astype(np.uint64), width.astype(np.uint64)


class _Encoder:
    """Range encoders of 48 bits, one per lane; output in 16-bit words, carries added to words already out."""

    def __init__(self, lanes: int, n_ids: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 1 << 48, np.uint64)
        self.words = np.zeros(lanes * (3 * n_ids + 4), np.uint16)
        self.starts = np.arange(lanes) * (3 * n_ids + 4)
        self.at = self.starts.copy()
        self.first = np.arange(lanes) * _SYMBOLS

    def _emit(self, lane: np.ndarray) -> None:
        low, at = self.low.take(lane), self.at.take(lane)
        self.words[at] = low >> _U32
        self.at[lane] = at + 1
        self.low[lane] = (low << _U16) & _LOW_MASK

    def code(self, bounds: np.ndarray, sizes: np.ndarray, symbol: np.ndarray, rest: np.ndarray) -> tuple:
        """Code a symbol per lane, given all lower bounds, and then ``rest``, one of as many values as its size says."""
        low, share = _interval(bounds, self.first + symbol)
        unit = self.range >> _U16
        self.range = (unit * share) // sizes.take(symbol)
        self.low += unit * low + self.range * rest.astype(np.uint64)
        carried = np.flatnonzero(self.low > _LOW_MASK)
        if len(carried):
            self.low &= _LOW_MASK
            at = self.at[carried] - 1
            while len(at):
                self.words[at] += np.uint16(1)
                at = at[self.words[at] == 0] - 1
        short = np.flatnonzero(self.range < _LEAST_RANGE)
        while len(short):
            self._emit(short)
            wider = self.range.take(short) << _U16
            self.range[short] = wider
            short = short[wider < _LEAST_RANGE]
        return symbol, rest

    def finish(self) -> list[np.ndarray]:
        for _ in range(3):
            self._emit(np.arange(len(self.low)))
        return [self.words[a:b] for a, b in zip(self.starts, self.at)]


class _Decoder:
    """The counterpart of ``_Encoder``: holds each lane's code value relative to its low end."""

    def __init__(self, blocks: list[np.ndarray]):
        # Past the end of the last block, damaged data reads zeros.
        self.words = np.concatenate([*blocks, np.zeros(1, np.uint16)])
        self.at = np.cumsum([0, *map(len, blocks[:-1])])
        self.value = np.zeros(len(blocks), np.uint64)
        for _ in range(3):
            self.value = (self.value << _U16) | self.words.take(self.at, mode="clip")
            self.at += 1
        self.range = np.full(len(blocks), 1 << 48, np.uint64)
        self.first = np.arange(len(blocks)) * _SYMBOLS

    def code(self, bounds: np.ndarray, sizes: np.ndarray, symbol: None, rest: None) -> tuple:
        unit = self.range >> _U16
        target = np.minimum(self.value // unit, 65535).astype(np.uint16)
        reached = (bounds <= target[:, None]).view(np.uint64).ravel()
        symbol = ((reached * _BYTE_SUM) >> _U56).astype(np.int64) - 1
        low, share = _interval(bounds, self.first + symbol)
        size = sizes.take(symbol)
        self.value -= unit * low
        self.range = (unit * share) // size
        rest = np.minimum(self.value // self.range, size - np.uint64(1))
        self.value -= self.range * rest
        short = np.flatnonzero(self.range < _LEAST_RANGE)
        while len(short):
            at = self.at.take(short)
            self.value[short] = (self.value.take(short) << _U16) | self.words.take(at, mode="clip")
            self.at[short] = at + 1
            wider = self.range.take(short) << _U16
            self.range[short] = wider
            short = short[wider < _LEAST_RANGE]
        return symbol, rest.astype(np.int32)


def _code_blocks(coder: _Encoder | _Decoder, lanes: int, steps: int, base_bits: int,
                 ids: np.ndarray | None) -> np.ndarray:
    """Run the model over all lanes; with ``ids`` (a row per step) it encodes them, without it decodes."""
    order_zero = np.tile((np.arange(_SYMBOLS) * _TOP // _SYMBOLS).astype(np.int16), (lanes, 1))
    by_last = np.tile(order_zero[0], lanes * _CONTEXTS).view(_TABLE)
    context_start = np.arange(lanes) * _CONTEXTS
    # What followed the last id, then what followed the last two.
    follows = np.zeros(2 * lanes * _SLOTS, np.int32)
    slot_start = (np.arange(2 * lanes) * _SLOTS).reshape(2, lanes)
    # The first class holds the ids under 2**base_bits, each other one those with up to two bits more.
    floors = np.zeros(_SYMBOLS, np.int32)
    floors[3:] = 1 << (base_bits + 2 * np.arange(_CLASSES - 1))
    sizes = np.concatenate([[1, 1, 1 << base_bits], 3 * floors[3:]]).astype(np.uint64)
    if ids is not None:
        classes = 2 + np.maximum(np.frexp(ids.astype(np.float32))[1] - base_bits + 1, 0) // 2
    last = before = np.zeros(lanes, np.int32)
    out = np.zeros((steps, lanes), np.int32)
    symbol = rest = None
    for step in range(steps):
        mixed = last * np.int32(40503)
        slots = slot_start + (np.stack([mixed >> 2, (mixed + before * np.int32(30011)) >> 3]) & (_SLOTS - 1))
        one, two = follows.take(slots)
        if ids is not None:
            value = ids[step]
            symbol = np.where(value == two, 0, np.where(value == one, 1, classes[step]))
            rest = np.where(symbol > 1, value - floors.take(symbol), 0)
        row = context_start + ((mixed >> 4) & (_CONTEXTS - 1))
        own = by_last.take(row).view(np.int16).reshape(lanes, _SYMBOLS)
        symbol, rest = coder.code(order_zero.view(np.uint16) + own.view(np.uint16) + _STEPS, sizes, symbol, rest)
        target = _TARGET.take(symbol, axis=0)
        order_zero += (target - order_zero) >> 5
        own += (target - own) >> 4
        by_last[row] = own.view(_TABLE).ravel()
        if ids is None:
            value = np.where(symbol > 1, floors.take(symbol) + rest, np.where(symbol == 0, two, one))
            out[step] = value
            symbol = rest = None
        follows[slots] = value
        before, last = last, value
    return out


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[int], list[int], int]:
    """Coded blocks joined, each block's words of 16 bits and checksum, and the bits of the smallest size class."""
    id_bits = int(ids.max(initial=0)).bit_length()
    if id_bits > MAX_ID_BITS:
        raise ValueError(f"token ids of {id_bits} bits; at most {MAX_ID_BITS} can be coded")
    base_bits = max(6, id_bits - 2 * (_CLASSES - 1))
    payload, n_words, checksums = [], [], []
    for first in range(0, len(ids), BLOCK_IDS * MAX_LANES):
        part = ids[first:first + BLOCK_IDS * MAX_LANES]
        steps = min(len(part), BLOCK_IDS)
        lanes = -(-len(part) // steps)
        padded = np.zeros(lanes * steps, np.int32)
        padded[:len(part)] = part
        coder = _Encoder(lanes, steps)
        _code_blocks(coder, lanes, steps, base_bits, np.ascontiguousarray(padded.reshape(lanes, steps).T))
        for lane, words in enumerate(coder.finish()):
            payload.append(words.astype("<u2").tobytes())
            n_words.append(len(words))
            checksums.append(zlib.crc32(part[lane * steps:(lane + 1) * steps].astype("<u4").tobytes()))
    return b"".join(payload), n_words, checksums, base_bits


def decode_ids(payload: bytes, n_words: list[int], checksums: list[int], base_bits: int, n_ids: int) -> np.ndarray:
    """The ids of coded blocks; raises ``ValueError`` if blocks are missing or fail their checksums."""
    words = np.frombuffer(payload, "<u2")
    bounds = np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)])
    if len(n_words) != -(-n_ids // BLOCK_IDS) or bounds[-1] != len(words):
        raise ValueError("coded token blocks are incomplete")
    out = [np.zeros(0, "<u4")]
    for first in range(0, len(n_words), MAX_LANES):
        own = bounds[first:first + MAX_LANES + 1]
        steps = min(n_ids - first * BLOCK_IDS, BLOCK_IDS)
        coder = _Decoder([words[a:b] for a, b in zip(own, own[1:])])
        part = _code_blocks(coder, len(own) - 1, steps, base_bits, None).T.astype("<u4").ravel()
        part = part[:n_ids - first * BLOCK_IDS]
        for lane in range(len(own) - 1):
            if zlib.crc32(part[lane * steps:(lane + 1) * steps].tobytes()) != checksums[first + lane]:
                raise ValueError(f"coded token block {first + lane} is damaged")
        out.append(part)
    return np.concatenate(out)
