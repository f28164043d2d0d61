"""Personal data in texts, plain and disguised, with spans in the characters of the source.

Plain identifiers are matched on the text itself. Disguised ones ("jo [at] example dot com", spelled digits, letters
of other scripts that look like ASCII) are matched on a normalized copy. The copy is made by transducers that
remember which source characters each of its characters came from, so every match maps back to the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import text_chunks
from seatwise.session import map_texts

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, plain: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the ASCII letters in the same place.
LOOKALIKES = str.maketrans("аеорсухіјѕԁԛԝһАВЕКМНОРСТУХІЈЅαοντΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwhABEKMHOPCTYXIJSaovtABEZHIKMNOPTYX")
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
#: Characters without width that are slipped between letters.
INVISIBLE = "­​‌‍⁠﻿"

_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DOT = r"(?:\s+dot\s+|\s*[\[({<]\s*dot\s*[\])}>]\s*)"


def _disguises(least: int) -> re.Pattern[str]:
    """Disguises, with spelled numbers of at least so many digits, or of any length after a spelled plus.

    Blanks are only tried from where a run of them begins, so that long runs take linear time.
    """
    more = rf"(?:[\s-]+{_DIGIT_WORD})"
    return re.compile(
        rf"(?P<gone>[{INVISIBLE}]+)"
        rf"|(?P<at>(?<!\s)\s*[\[({{<]\s*at\s*[\])}}>]\s*|(?<!\s)\s+at\s+(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*{_DOT}[A-Za-z0-9]))"
        rf"|(?P<dot>(?<!\s){_DOT})"
        rf"|(?P<digits>\b(?:plus[\s-]+)?{_DIGIT_WORD}{more}{{{least - 1},}}\b)", re.IGNORECASE)


_DISGUISE, _DISGUISE_SHORT = _disguises(4), _disguises(1)
#: A digit word beside a digit, a plus or another digit word, as in any number that is spelled in part or in short groups.
_SHORT = (rf"[0-9+][\s().-]*{_DIGIT_WORD}\b|\b{_DIGIT_WORD}[\s().-]*[0-9]|\bplus[\s-]+{_DIGIT_WORD}\b"
          rf"|\b{_DIGIT_WORD}\.{_DIGIT_WORD}\b")
_HAS_SHORT = re.compile(_SHORT, re.IGNORECASE)
_LONE_DIGIT = re.compile(rf"\W*{_DIGIT_WORD}\W*", re.IGNORECASE)
_SPELLED = re.compile(rf"plus|{_DIGIT_WORD}", re.IGNORECASE)


def _compatible() -> dict[int, str]:
    """Characters whose compatibility form is one ASCII letter, digit or sign (full-width, mathematical and such)."""
    out = {}
    for code in range(0xA0, sys.maxunicode + 1):
        if code < 0x3000 or 0xFE00 <= code < 0x10000 or 0x1D400 <= code < 0x1D800 or 0x1F100 <= code < 0x1FC00:
            plain = unicodedata.normalize("NFKC", chr(code))
            if len(plain) == 1 and "!" <= plain <= "~":
                out[code] = plain
    return out


FOLDED = _compatible() | LOOKALIKES
_SUSPECT = (r"(?i)\bdot\b|[\[({<]\s*(?:at|dot)\s*[\])}>]|" + rf"{_DIGIT_WORD}(?:[\s-]+{_DIGIT_WORD}){{3}}|{_SHORT}" + "|["
            + "".join(rf"\x{{{c:x}}}" for c in sorted({*FOLDED, *map(ord, INVISIBLE)})) + "]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each @ takes the run of allowed characters before it, so the search is linear."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the plain identifiers of a text, by kind and start."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def normalize(text: str, disguises: re.Pattern[str] = _DISGUISE) -> tuple[str, list[int], list[tuple[int, int]]]:
    """Undo disguises: the normalized text, where each of its pieces begins, and the source span of each piece.

    A piece is either one rewritten disguise or a run of source characters kept one for one.
    """
    folded = text.translate(FOLDED)
    pieces: list[tuple[str, int, int]] = []
    last = 0
    for m in disguises.finditer(folded):
        pieces.append((folded[last:m.start()], last, m.start()))
        if m["digits"]:
            for w in _SPELLED.finditer(folded, *m.span()):
                pieces.append((DIGIT_WORDS.get(w[0].lower(), "+"), *w.span()))
        else:
            pieces.append(("@" if m["at"] else "." if m["dot"] else "", *m.span()))
        last = m.end()
    pieces = [p for p in [*pieces, (folded[last:], last, len(folded))] if p[0]]
    begins, at = [], 0
    for p in pieces:
        begins.append(at)
        at += len(p[0])
    return "".join(p[0] for p in pieces), begins, [p[1:] for p in pieces]


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Ascending starts and ends of the stretches that the spans cover together."""
    starts, ends = [], []
    for a, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _from_source(text: str, disguises: re.Pattern[str]) -> tuple[str, list[tuple[int, int, int]]]:
    """The normalized text, and its identifiers as spans of the source."""
    clean, begins, sources = normalize(text, disguises)
    found = []
    for kind, start, end in identifiers(clean):
        i, j = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        kept = lambda k: sources[k][1] - sources[k][0] == (begins[k + 1] if k + 1 < len(begins) else len(clean)) - begins[k]
        found.append((kind, sources[i][0] + (start - begins[i] if kept(i) else 0),
                      sources[j][0] + end - begins[j] if kept(j) else sources[j][1]))
    return clean, found


def _beyond(text: str, spans: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> Iterator[tuple[tuple[int, int, int], str]]:
    """The spans that reach beyond the known ones, each with its text outside the first known stretch it meets."""
    starts, ends = _joined([(a, b) for _, a, b in known])
    for kind, a, b in spans:
        k = bisect_right(ends, a)
        rest = text[a:b] if k == len(ends) or b <= starts[k] else text[a:starts[k]] + text[ends[k]:b]
        if rest:
            yield (kind, a, b), rest


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only after normalizing, as source spans that reach beyond the plain identifiers.

    Short spelled numbers are common in prose, so they are read as digits in a second copy, which can only add numbers. One
    digit word beside a number that is complete without it ("call +1 555 010 9999 one day") is prose.
    """
    clean, spans = _from_source(text, _DISGUISE)
    found = [s for s, _ in _beyond(text, spans, plain)]
    lower = clean.lower()
    if any(w in lower for w in DIGIT_WORDS) and _HAS_SHORT.search(lower):
        numbers = [s for s in _from_source(text, _DISGUISE_SHORT)[1] if KINDS[s[0]] != "email"]
        found += [s for s, rest in _beyond(text, numbers, plain + found) if not _LONE_DIGIT.fullmatch(rest)]
    return found


def _spans(texts: pa.Array) -> Iterator[tuple[str, list[tuple[int, int, int, bool]]]]:
    """Each text with its spans ``(kind, start, end, plain)``, by kind and start."""
    texts = texts.fill_null("")
    plainly = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    suspect = pc.match_substring_regex(texts, _SUSPECT).to_pylist()
    for text, look, odd in zip(texts.to_pylist(), plainly, suspect):
        plain = identifiers(text) if look else []
        found = [(*s, True) for s in plain]
        if odd:
            found = sorted(found + [(*s, False) for s in disguised(text, plain)])
        yield text, found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; a span has its kind, start, end (exclusive, in code points) and
    whether it stands plainly in the text.

    Spans are ordered by kind (as in ``KINDS``) and start. Spans of different kinds may overlap. A disguised span may hold
    a plain one, as when only part of an address is disguised, but never lies within plain ones. Null texts are empty; repeated rows get a row each; other columns are ignored.
    """
    def find(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                spans = [[{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in s]
                         for _, s in _spans(rows.column("text"))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(spans, layout)], names=["doc_id", "spans"])

    layout = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), find, f"doc_id long, spans {SPANS}")


def _redacted(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    out, last = [], 0
    for a, b, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if a >= last:
            out += [text[last:a], f"[{KINDS[kind].upper()}]"]
        last = max(last, b)
    return "".join([*out, text[last:]])


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each identifier in ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first. A null text stays null.
    """
    def rewrite(batches):
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                i = rows.schema.get_field_index("text")
                texts = [_redacted(t, s) if s else t for t, s in _spans(rows.column("text"))]
                column = pc.if_else(rows.column("text").is_valid(), pa.array(texts, rows.schema.field(i).type), None)
                yield rows.set_column(i, rows.schema.field(i), column)

    return map_texts(docs, rewrite, docs.schema)
