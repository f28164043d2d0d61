"""Words and word shingles of Arrow text columns as 64-bit hashes, without a Python loop per word.

A text column is one byte buffer with offsets. A 256-entry table folds every byte (lower-casing
A-Z, turning separators into a blank), word borders come from comparing neighbouring bytes, and
words are hashed eight bytes at a time. Everything stays in numpy arrays whose size follows the
batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = 0x20
LONG_WORD = 4096
TEXT_CHUNK = 4_000_000


def fold_table(is_word: np.ndarray) -> bytes:
    """Byte table that lower-cases A-Z and maps every byte outside ``is_word`` to a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return np.where(is_word, table, BLANK).astype(np.uint8).tobytes()


_codes = np.arange(256)
#: Words are runs of anything but ASCII white space.
_spaced = (_codes != 0x20) & ~((_codes >= 0x09) & (_codes <= 0x0D))
SPACED = fold_table(_spaced)
#: The same words with their case.
SPACED_AS_WRITTEN = np.where(_spaced, _codes, BLANK).astype(np.uint8).tobytes()
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = fold_table(((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x41) & (_codes <= 0x5A))
                          | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80))
#: Words are runs of ASCII letters and all non-ASCII characters.
LETTERS = fold_table(((_codes >= 0x41) & (_codes <= 0x5A)) | ((_codes >= 0x61) & (_codes <= 0x7A))
                     | (_codes >= 0x80))


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of splitmix64: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and bytes of a string column; a null has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offs[0]:offs[-1]] if data is not None else np.zeros(0, np.uint8)
    return offs - offs[0], raw


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    view = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
    length = ends - starts
    out = mix((view[starts] & keep[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    long = np.flatnonzero(length > LONG_WORD)
    for i in long:
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, "<u8")[0]
    at = 8
    left = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    while len(left):
        part = view[starts[left] + at] & keep[np.minimum(length[left] - at, 8)]
        out[left] = mix(out[left] * np.uint64(0x9E3779B97F4A7C15) + part)
        at += 8
        left = left[length[left] > at]
    return out


def scan_words(texts: pa.Array, table: bytes = SPACED) -> Words:
    """All words of all texts, folded by ``table``."""
    offs, raw = text_bytes(texts)
    data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    inside = data != BLANK
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    inner = offs[(offs > 0) & (offs < len(data))]
    begins[inner] = inside[inner]
    finishes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offs), starts, ends, data)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted; a shorter text is one shingle."""
    rolled = _rolled(hashes, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            s = np.sort(rolled[a:b - size + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            out.append(_rolled(hashes[a:b], b - a)[:1])
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each position with that many words left."""
    n = max(0, len(hashes) - size + 1)
    acc = np.full(n, size, np.uint64)
    for k in range(size):
        acc = mix(acc * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n])
    return acc


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = TEXT_CHUNK) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each; texts stay whole."""
    if not batch.num_rows:
        return
    offs, _ = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offs, offs[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
