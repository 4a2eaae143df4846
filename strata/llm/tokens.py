"""Token ids of whole texts, with the ``tokenizers`` library and a tokenizer file.

Byte-level tokenizers split a text by a fixed pattern and encode each piece on its own.  Here numpy finds the pieces of many
texts at once and looks their ids up in a hash table, and the library encodes the pieces that are not there.  The ids are those of
encoding every text whole.
Texts that spell one of the file's added tokens, such as ``<|endoftext|>``, are in fact encoded whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.batches import _RADIX, _powers, mix, text_chunks

#: A worker remembers pieces in 2 ** SLOT_BITS slots, and starts afresh once their ids fill REMEMBERED_IDS.
SLOT_BITS = 21
REMEMBERED_IDS = 12_000_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Characters with Unicode's White_Space property.
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its class and a value for hashing."""
    first = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_RADIX))


def split_pieces(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of byte-level tokenizers start, in texts given as code points.

    The rules: a run of letters, of digits, or of other signs, each with one blank before it; the English endings 's 't 're 've
    'm 'll 'd; and runs of white space, less the last one if a word follows.
    """
    kinds = _characters()[0][codes]
    n = len(codes)
    space, blank = kinds == _SPACE, codes == 32
    head = np.zeros(n + 1, bool)
    head[offsets] = True
    head, tail = head[:n], head[1:]
    before = np.empty(n, np.uint8)
    before[0], before[1:] = _SPACE, kinds[:-1]
    led = np.zeros(n, bool)
    led[1:] = blank[:-1]
    led &= ~head
    next_space = np.ones(n, bool)
    next_space[:-1] = space[1:]
    next_space |= tail
    starts = head | np.where(space, (before != _SPACE) | ~next_space, (kinds != before) & ~led)
    quotes = np.flatnonzero((codes == 39) & starts)
    if len(quotes):
        ends = offsets[np.searchsorted(offsets, quotes, "right")]
        one = codes[np.minimum(quotes + 1, n - 1)] * (quotes + 1 < ends)
        two = codes[np.minimum(quotes + 2, n - 1)] * (quotes + 2 < ends)
        pairs = {(ord(a), ord(b)) for a, b in ("re", "ve", "ll")}
        length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
        for a, b in pairs:
            length[(one == a) & (two == b)] = 3
        quotes, length, ends = quotes[length > 0], length[length > 0], ends[length > 0]
        starts[quotes + 1] = False
        after = quotes + length
        starts[after[after < ends]] = True
    return np.flatnonzero(starts)


def _byte_signs() -> np.ndarray:
    """Byte-level vocabularies write printable Latin-1 bytes as they are, and the others as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = np.arange(256, dtype="<u2")
    signs[np.setdiff1d(signs, plain)] = np.arange(256, 512 - len(plain))
    return signs


class Encoder:
    """Encodes batches of texts with one tokenizer file; added tokens that a text spells get their own ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        splitter = setup.get("pre_tokenizer") or {}
        self.by_pieces = not setup.get("normalizer") and splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
        self.added = [token["content"] for token in setup.get("added_tokens") or []]
        self.model, self.signs = self.tokenizer.model, _byte_signs()
        self.forget()

    def forget(self, room: int = 0) -> None:
        """Drop all remembered pieces, and make place for the ids of new ones: ``room`` at least."""
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.keys[0] = ~np.uint64(0)  # an empty slot holds a hash that belongs in another
        self.begins, self.sizes = np.zeros(1 << SLOT_BITS, np.uint32), np.zeros(1 << SLOT_BITS, np.uint32)
        self.ids, self.used = np.empty(max(REMEMBERED_IDS, room), np.uint32), 0

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text in order; null counts as empty."""
        texts = texts.fill_null("")
        whole = np.full(len(texts), not self.by_pieces)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if whole.all():
            yield from map(self._encode_whole, texts)
            return
        rest = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        row = 0
        for _, _, data, offsets in text_chunks(rest):
            for ids in self._encode_chunk(data, offsets):
                yield self._encode_whole(texts[row]) if whole[row] else ids
                row += 1

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32)

    def _encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        if not len(data):
            yield from (np.empty(0, np.uint32) for _ in offsets[1:])
            return
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        chars = np.searchsorted(places, offsets)
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        starts = split_pieces(codes, chars)
        up, down = _powers(1 << max(20, len(codes).bit_length()))
        hashes = mix(np.add.reduceat(_characters()[1][codes] * up[: len(codes)], starts) * down[starts])
        if self.used + len(data) > len(self.ids):
            self.forget(len(data))
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        begins, sizes = self.begins[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            _, where, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            where = new[where]
            own_begins, own_sizes = self._encode_pieces(data, places[starts[where]], places[np.append(starts, len(codes))[where + 1]])
            begins[new], sizes[new] = own_begins[which], own_sizes[which]
            self.keys[slots[where]], self.begins[slots[where]], self.sizes[slots[where]] = hashes[where], own_begins, own_sizes
        ends = np.cumsum(sizes)
        out = self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1])]
        cuts = np.append(0, ends)[np.searchsorted(starts, chars)].tolist()
        yield from (out[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    def _encode_pieces(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces given by their bytes, and keep the ids; returns where each piece's ids begin and how many they are."""
        signs, ids, sizes = self.signs[data].tobytes().decode("utf-16-le"), array("I"), []
        for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
            own = [t.id for t in self.model.tokenize(signs[a:b])]
            ids.extend(own)
            sizes.append(len(own))
        sizes = np.array(sizes, np.int64)
        first, self.used = self.used, self.used + len(ids)
        self.ids[first : self.used] = ids
        return first + np.cumsum(sizes) - sizes, sizes


@cache
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
