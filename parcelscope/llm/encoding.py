"""Token ids of whole texts, with repeated words encoded once per worker."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Spark already runs a worker for each core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Texts are cut into words, each with the white space before it. A tokenizer whose own split
# rule cuts where white space begins gives the same ids for these parts as for the whole text.
_GAP = r"([\x20\x09-\x0D]+)"
_WIDE_GAP = r"[\x20\x09-\x0D]{2}"
# Signs after a letter or digit start a part of their own.
_SIGN = r"([\p{L}\p{N}])([!-/:-@\[-`{-~])"
# Other characters that some tokenizers take for white space, and the mark used for cutting; such texts stay whole.
_OTHER_SPACE = r"[\x00\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _cut(texts: pa.Array, wide_gaps: bool) -> pa.Array:
    """The parts of each text, as lists."""
    texts = pc.replace_substring_regex(texts, _SIGN, "\\1\0\\2")
    if wide_gaps:
        texts = pc.replace_substring_regex(texts, _GAP, "\0\\1")
    else:
        texts = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
    return pc.split_pattern(texts, "\0")


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the words of the latest texts.

    ``remember`` is how many words are held before the older ones are forgotten.
    Texts are worked on in portions of about ``portion`` bytes. A special token that
    stands in a text gets its own id, as the tokenizer has it; with ``quote_special`` it
    counts as ordinary text, so a document that quotes an end marker does not end there.
    """

    def __init__(self, path: str, remember: int = 600_000, portion: int = 1 << 23, quote_special: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = quote_special
        special = [] if quote_special else [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.stays_whole = "|".join([_OTHER_SPACE, *map(re.escape, special)])
        self.remember = remember
        self.portion = portion
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order, as little-endian unsigned 32-bit integers; a null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            limit = self.portion + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield from self._encode_portion(texts.slice(start, stop - start))
            start = stop

    def _encode_portion(self, texts: pa.Array) -> list[bytes]:
        whole, wide = (
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) for pattern in (self.stays_whole, _WIDE_GAP)
        )
        out = [b""] * len(texts)
        for row in np.flatnonzero(whole):
            out[row] = self._encode_words([texts[row].as_py()])[0]
        for wide_gaps in (False, True):
            rows = np.flatnonzero((wide == wide_gaps) & ~whole)
            parts = _cut(texts.take(pa.array(rows)), wide_gaps)
            words = parts.flatten().dictionary_encode()
            ids = pa.array(self._recall(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
            # Taken values lie one after the other, so a text's ids are one range of bytes.
            sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(sizes)])[parts.offsets.to_numpy()].tolist()
            held = ids.buffers()[2]
            for row, a, b in zip(rows.tolist(), bounds, bounds[1:], strict=False):
                out[row] = held[a:b].to_pybytes() if b > a else b""
        return out

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _recall(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, encoding those that are not remembered."""
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        unseen = [w for w in new if w not in self.before]
        for i in range(0, len(unseen), 128):
            some = unseen[i : i + 128]
            self.known.update(zip(some, self._encode_words(some), strict=True))
        ids = [self.known[w] for w in words]
        if len(self.known) > self.remember:
            # Words still in use come back from the older half, the others are forgotten.
            self.known, self.before = {}, self.known
        return ids


@cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the process."""
    return TextEncoder(path)
