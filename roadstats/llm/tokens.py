"""Token ids of whole columns of text, equal to what the tokenizer gives text by text.

A byte-level BPE tokenizer first parts a text into pieces that it encodes by
themselves.  Places where it must part (before a single space, between a letter
and a comma) can be found for all texts at once, and most of what lies between
them recurs.  So each distinct chunk is encoded once and its ids are reused.
Other kinds of tokenizer encode whole texts.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadstats.llm.words import text_buffer

_SPACE, _BREAK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _BEYOND = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _BEYOND, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = (_SPACE if c == " " else _BREAK if c in "\t\n\v\f\r" else _LETTER if c.isalpha()
                    else _DIGIT if c.isdigit() else _APOSTROPHE if c == "'" else _SIGN if c.isprintable() else _BEYOND)
    return kinds


_KINDS = _byte_kinds()
_MAY_BEGIN_SPACE = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))
#: Chunks that are one piece: Latin letters, digits, or signs, after one space at most.
_ONE_PIECE = re.compile(
    rb" ?(?:(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4\xC5][\x80-\xBF])+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _chunk_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions at which the tokenizer surely begins a new piece."""
    n = len(data)
    kind = np.full(n + 2, _BREAK, np.uint8)
    kind[1:-1] = _KINDS[data]
    before, here, after = kind[:-2], kind[1:-1], kind[2:]
    # White space beyond ASCII starts with one of these bytes; nothing is cut beside such characters.
    odd = np.zeros(n + 6, bool)
    odd[3:-3] = _MAY_BEGIN_SPACE[data]
    beside = odd[4:-2] | odd[2:-4] | odd[1:-5] | odd[:-6]
    alone = (before > _BREAK) & (after > _BREAK) & (here <= _BREAK) & ~beside
    # Letters, digits and signs lie between the white space and what is left whole.
    change = (before != here) & (np.minimum(before, here) > _BREAK) & (np.maximum(before, here) < _APOSTROPHE)
    cut = np.zeros(n + 1, bool)
    cut[:n] = alone | change
    cut[1:] |= alone & (here == _BREAK)
    cut[at] = True
    return np.flatnonzero(cut[:n])


class TextEncoder:
    """``encode`` gives the ids of many texts as one array and where each text begins."""

    def __init__(self, path: str, max_cached: int = 100_000):
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        splitter = layout.get("pre_tokenizer") or {}
        self._by_chunk = (layout["model"]["type"] == "BPE" and not layout.get("normalizer")
                          and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                          and not splitter.get("add_prefix_space"))
        self._added = [t["content"] for t in layout.get("added_tokens") or []]
        self._letters = _byte_letters()
        self._known: dict[bytes, bytes] = {}
        self._max_cached = max_cached

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_chunk:
            found = self._tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            ids = [np.array(e.ids, np.uint32) for e in found]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])
        # An added token such as <|endoftext|> is one id wherever a text spells it out.
        whole = reduce(pc.or_, (pc.match_substring(texts, t) for t in self._added), pa.array([False] * len(texts)))
        whole = np.flatnonzero(whole.fill_null(False).to_numpy(zero_copy_only=False))
        if not len(whole):
            return self._encode_chunks(texts)
        blank = np.isin(np.arange(len(texts)), whole)
        ids, first = self._encode_chunks(pc.if_else(pa.array(blank), pa.scalar("", texts.type), texts))
        found = [e.ids for e in self._tokenizer.encode_batch(texts.take(pa.array(whole)).to_pylist(), add_special_tokens=False)]
        length = np.zeros(len(texts), np.int64)
        length[whole] = [len(f) for f in found]
        ids = np.insert(ids, np.repeat(first[:-1], length), np.concatenate(found).astype(np.uint32))
        return ids, first + np.concatenate([[0], np.cumsum(length)])

    def _encode_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without added tokens, from those of their distinct chunks."""
        data, at = text_buffer(texts)
        starts = _chunk_starts(data, at)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        offsets = np.append(starts, len(data)).astype(np.int64)
        chunks = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
        coded = chunks.dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, begin = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        length = sizes[which]
        ends = np.cumsum(length)
        picked = np.arange(ends[-1]) + np.repeat(begin[which] - (ends - length), length)
        first = np.append(0, ends)[np.searchsorted(starts, at)]
        return flat[picked], first

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each distinct chunk, as bytes of 32-bit numbers."""
        known = self._known
        if len(known) > self._max_cached:
            known.clear()
        out = [known.get(c) for c in chunks]
        new = [i for i, ids in enumerate(out) if ids is None]
        easy = [i for i in new if _ONE_PIECE.fullmatch(chunks[i])]
        # The merges apply to a single piece directly; 0xFF is in no text and parts them here.
        names = b"\xff".join([chunks[i] for i in easy]).decode("latin-1").translate(self._letters)
        merge = self._tokenizer.model.tokenize
        for i, name in zip(easy, names.split(self._letters[0xFF]) if easy else (), strict=True):
            out[i] = known[chunks[i]] = array("I", [t.id for t in merge(name)]).tobytes()
        hard = [i for i in new if out[i] is None]
        if hard:
            texts = [chunks[i].decode() for i in hard]
            for i, found in zip(hard, self._tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
                out[i] = known[chunks[i]] = array("I", found.ids).tobytes()
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, kept for later batches of the same worker."""
    return TextEncoder(path)
