"""Token ids of whole texts from the tokenizers library, each distinct word encoded about once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from postlens.llm.textscan import TextSlice, span_hashes, text_slices

SLOT_BITS = 20
SLOT_IDS = 8


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default that of the word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encode texts word by word, for vocabularies that drop white space and never merge across it.

    Texts are cut at spaces and line feeds, and before a comma or full stop
    that follows an ASCII letter; such a tokenizer always splits there.  Ids
    of recent words lie in a table of fixed size, one slot for each hash.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._key = np.zeros(1 << SLOT_BITS, np.uint64)
        self._length = np.zeros(1 << SLOT_BITS, np.int64)
        self._ids = np.zeros((1 << SLOT_BITS, SLOT_IDS), np.uint32)

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and each text's bounds in them; a null counts as empty."""
        parts, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for piece in text_slices(column):
            ids, bounds = self.encode_slice(piece)
            parts.append(ids)
            lengths.append(np.diff(bounds))
        return np.concatenate(parts), np.cumsum(np.concatenate(lengths))

    def pieces(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of the parts that are encoded one by one."""
        data = piece.data
        gap = np.ones(len(data) + 1, bool)
        np.logical_or(data == 32, data == 10, out=gap[:-1])
        cut = np.zeros(len(data) + 1, bool)
        cut[piece.bounds] = True
        folded = data[:-1] | 32
        cut[1:-1] |= ((data[1:] == 44) | (data[1:] == 46)) & (folded >= 97) & (folded <= 122)
        before = np.concatenate([[True], gap[:-1]])
        start = np.flatnonzero(~gap & (before | cut))
        end = np.flatnonzero(~before & (gap | cut))
        return start, end

    def _look_up(self, piece: TextSlice) -> tuple:
        """Pieces of a slice with their lengths in ids; those not in the table are encoded and stored."""
        start, end = self.pieces(piece)
        keys = span_hashes(piece.data, start, end) | np.uint64(1)
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        known = self._key[slot] == keys
        length = np.where(known, self._length[slot], 0)
        missing = np.flatnonzero(~known)
        new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        raw = piece.data.tobytes()
        words = [raw[start[k]:end[k]].decode() for k in missing[first]]
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)] if words else []
        new_length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new_ids = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(new_length.sum()))
        length[missing] = new_length[which]
        return start, length, slot, known, missing, which, new, new_length, new_ids

    def _store(self, new: np.ndarray, new_length: np.ndarray, new_ids: np.ndarray) -> None:
        new_start = np.cumsum(new_length) - new_length
        keep = np.flatnonzero(new_length <= SLOT_IDS)
        slot, last = np.unique((new[keep] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), return_index=True)
        keep = keep[last]
        self._key[slot], self._length[slot] = new[keep], new_length[keep]
        for place in range(SLOT_IDS):
            some = new_length[keep] > place
            self._ids[slot[some], place] = new_ids[new_start[keep[some]] + place]

    def count_slice(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Byte start of each piece of a slice and the number of ids that it becomes."""
        start, length, _, _, _, _, *fresh = self._look_up(piece)
        self._store(*fresh)
        return start, length

    def count_text(self, text: bytes) -> int:
        """Number of ids of one short text."""
        return len(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def encode_slice(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and each text's bounds in them."""
        start, length, slot, known, missing, which, new, new_length, new_ids = self._look_up(piece)
        at = np.cumsum(length) - length
        out = np.empty(int(length.sum()), np.uint32)
        known = np.flatnonzero(known)
        for place in range(SLOT_IDS):
            known = known[length[known] > place]
            out[at[known] + place] = self._ids[slot[known], place]
        own = length[missing]
        within = np.arange(int(own.sum())) - np.repeat(np.cumsum(own) - own, own)
        new_start = np.cumsum(new_length) - new_length
        out[np.repeat(at[missing], own) + within] = new_ids[np.repeat(new_start[which], own) + within]
        self._store(new, new_length, new_ids)
        return out, np.append(at, len(out))[np.searchsorted(start, piece.bounds)]


_encoders: dict[int, WordEncoder] = {}


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder for a vocabulary; its table serves all tasks that run here."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]
