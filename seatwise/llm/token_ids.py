"""Token ids of Arrow text columns by a public tokenizer file, each distinct word encoded once.

A tokenizer that drops white space and never merges across a word border gives a word the same ids
wherever it stands. Texts are therefore cut at such borders, the distinct pieces of a batch are
encoded once, and the ids of the texts are gathered from them. The pieces seen most recently stay in a
bounded table of the Python worker. Any other tokenizer file encodes whole texts.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatwise.llm.words import text_bytes

END_ID = 1
MAX_PIECES = 300_000

#: Split pattern under which letters, single digits and runs of other signs never share a token.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte classes: blank, letter, other ASCII sign, apostrophe (binds to both sides), unsafe (may be any character).
_BLANK, _LETTER, _SIGN, _APOSTROPHE, _UNSAFE = range(5)


def _byte_classes() -> bytes:
    classes = np.full(256, _SIGN, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = _BLANK
    classes[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = _LETTER
    classes[ord("'")] = _APOSTROPHE
    classes[0x80:] = _UNSAFE
    return classes.tobytes()


_CLASSES = _byte_classes()
_LOWER = bytes(range(256)).lower()


class Encoder:
    """Encodes text columns with one tokenizer file; create it once per Python worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = ((parts[0].get("pattern") or {}).get("Regex") == WORD_SPLIT
                        and spec["model"].get("end_of_word_suffix") == "</w>")
        if self.by_word:
            vocab = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.flat, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one more than texts)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            return self._whole(texts.to_pylist())
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not special.any():
            return self._by_piece(texts)
        rows = []
        for i in range(len(texts)):
            rows.append(self._whole([texts[i].as_py()])[0] if special[i] else self._by_piece(texts.slice(i, 1))[0])
        return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        first = np.concatenate([[0], np.cumsum([len(x) for x in encoded], dtype=np.int64)]).astype(np.int64)
        return np.fromiter((i for x in encoded for i in x), np.uint32, int(first[-1])), first

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offs, raw = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        kind = np.frombuffer(bytearray(raw.tobytes().translate(_CLASSES)), np.uint8)
        # Two-byte letters of the Latin blocks (U+00C0 to U+00FF without the signs U+00D7 and U+00F7).
        latin = np.flatnonzero(raw[:-1] == 0xC3)
        latin = latin[(raw[latin + 1] != 0x97) & (raw[latin + 1] != 0xB7)]
        kind[latin] = kind[latin + 1] = _LETTER
        a, b = kind[:-1], kind[1:]
        border = np.zeros(len(raw) + 1, bool)
        border[1:-1] = (a != b) & (np.minimum(a, b) <= _SIGN) & ((np.minimum(a, b) == _BLANK) | (np.maximum(a, b) == _SIGN))
        border[offs] = True
        cuts = np.flatnonzero(border)
        data = pa.py_buffer(raw.tobytes().translate(_LOWER))
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])
        coded = pieces.dictionary_encode()
        places = self._places(coded.dictionary)
        begin, length = self.first[places], self.first[places + 1] - self.first[places]
        codes = coded.indices.to_numpy(zero_copy_only=False)
        length = length[codes]
        ends = np.cumsum(length)
        ids = self.flat[np.repeat(begin[codes] - (ends - length), length) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(cuts, offs)]

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Place of each distinct piece in the table of known pieces, which learns new ones."""
        if len(self.known) > MAX_PIECES:
            self._forget()
        places = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().astype(np.int64)
        unseen = np.flatnonzero(places < 0)
        if len(unseen):
            new = pieces.take(pa.array(unseen))
            plain = pc.match_substring_regex(new, r"^[a-zß-öø-ÿ]+$").to_numpy(zero_copy_only=False)
            one, rest = new.filter(pa.array(plain)), new.filter(pa.array(~plain))
            words = one.to_pylist()
            ids, _ = self._whole([" ".join(words[i:i + 200]) for i in range(0, len(words), 200)])
            more, ends = self._whole(rest.to_pylist())
            places[np.concatenate([unseen[plain], unseen[~plain]])] = len(self.known) + np.arange(len(unseen))
            self.first = np.concatenate([self.first, len(self.flat) + np.flatnonzero(self.ends_word[ids]) + 1,
                                         len(self.flat) + len(ids) + ends[1:]])
            self.flat = np.concatenate([self.flat, ids, more])
            self.known = pa.concat_arrays([self.known, one, rest])
        return places


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder of a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, first[1:], end_id).astype("<u4"), first + np.arange(len(first))


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
