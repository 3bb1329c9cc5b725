"""Subword ids of many texts at once, tokenising each distinct piece only once."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from fieldrev.llm.arrow_text import flat_ranges, hash_spans

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before each white space that follows another character.

    Byte-level BPE never merges across such a place, so the ids of a text
    are those of its pieces.  Returns starts, ends and each text's first
    piece (with a final total).
    """
    before = np.concatenate([np.zeros(3, np.uint8), data])[: len(data) + 2]
    last, second, third = before[2:], before[1:-1], before[:-2]
    # After a character that may be white space beyond ASCII, nothing is cut.
    wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | (
        (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    )
    cut = _SPACE[data] & ~_SPACE[last] & ~wide
    filled = offsets[:-1][np.diff(offsets) > 0]
    cut[filled] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


class Subwords:
    """Encodes byte spans with a tokenizer file; remembers up to ``max_known`` pieces."""

    def __init__(self, path: str, max_known: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_known, self.known = max_known, {}

    def distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefix: bytes = b"") -> tuple:
        """Ids of the distinct spans one after the other, how many each has, which of them each span is, and their hashes.

        ``prefix`` goes before each span.
        """
        hashes, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        keys, raw = hashes.tolist(), data.tobytes()
        new = [(k, i) for k, i in zip(keys, first.tolist()) if k not in self.known]
        if len(self.known) + len(new) > self.max_known:
            self.known = {k: self.known[k] for k in keys if k in self.known}
        texts = [(prefix + raw[starts[i] : ends[i]]).decode("utf-8", "replace") for _, i in new]
        for (k, _), found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[k] = found.ids
        lists = [self.known[k] for k in keys]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum()))
        return flat, sizes, which, hashes

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans one after the other, and how many each span has."""
        flat, sizes, which, _ = self.distinct(data, starts, ends)
        counts = sizes[which]
        return flat[flat_ranges((np.cumsum(sizes) - sizes)[which], counts)], counts
