"""Byte-pair token ids by way of cached pre-tokens.

A byte-pair tokenizer splits a text into pre-tokens (words, numbers, punctuation runs) and
merges inside each of them only. Text repeats its pre-tokens, so looking up what each one
encodes to is many times faster than running the merges over whole texts, and gives the same
ids: the cache is filled by the tokenizers library itself.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata

import regex
from tokenizers import Tokenizer

# The split rule that the byte-level pre-tokenizer applies when its own regex is on.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""
# Letters and white space of Latin text, for a pattern that the faster standard module can run.
LATIN_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af"
LATIN_SPACE = r" \t-\r\x85\xa0"

# Byte-level vocabularies write visible Latin-1 bytes as themselves, and the other bytes in
# order as the characters from U+0100.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
HIDDEN = [b for b in range(256) if b not in VISIBLE]
BYTE_CHARACTERS = "".join(chr(b if b in VISIBLE else 0x100 + HIDDEN.index(b)) for b in range(256))

CACHE_ENTRIES = 400_000
CACHED_LENGTH = 64


class PretokenCache(dict):
    """What ``make`` gives for a pre-token; bounded in entries and in their length."""

    def __init__(self, make, known=()):
        super().__init__(known)
        self.make, self.known = make, dict(known)

    def __missing__(self, piece):
        value = self.make(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHE_ENTRIES + len(self.known):
                self.clear()
                self.update(self.known)
            self[piece] = value
        return value


class Pretokenizer:
    """Splits texts into the pre-tokens of a tokenizers-library file.

    Latin text is split by a pattern for the standard ``re`` module, any other text by the
    full pattern. Python's and the library's Unicode tables may differ in age, so each character
    outside ASCII is tried once against the library; a text with a character that no pattern
    treats as the library does is left to the library.
    """

    def __init__(self, spec: str):
        conf = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.plain = Tokenizer.from_str(json.dumps(conf | {"normalizer": None, "added_tokens": []}))
        self.merge = self.plain.model.tokenize
        steps = conf["pre_tokenizer"].get("pretokenizers", [conf["pre_tokenizer"]])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.pieces = regex.compile(split).findall
        latin = split.replace(r"\p{L}", LATIN_LETTERS).replace(r"\p{N}", "0-9").replace(r"\s", LATIN_SPACE)
        self.latin_pieces = re.compile(latin).findall
        self.normalizes = conf["normalizer"] is not None
        self.specials = {t["content"]: t["id"] for t in conf["added_tokens"]}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.latin: set[str] = set(map(chr, range(128)))
        self.alike: set[str] = set()
        self.unlike: set[str] = set()

    def merged(self, piece: str) -> list[int]:
        """The ids of one pre-token, by the library's merges."""
        return [t.id for t in self.merge(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))]

    def normalized(self, text: str) -> str:
        return unicodedata.normalize("NFC", text).lower() if self.normalizes else text

    def _sorted_in(self, char: str) -> None:
        """Finds out which patterns treat a character as the library does."""
        probe = f"x{char}x1{char}1 {char} .{char}. x{char}"
        spans = [span for _, span in self.plain.pre_tokenizer.pre_tokenize_str(probe)]
        pieces = [probe[a:b] for a, b in spans]
        changed = self.normalizes and (
            unicodedata.combining(char)
            or self.tokenizer.normalizer.normalize_str(probe) != regex.sub(r"\s+", " ", self.normalized(probe))
        )
        if changed or self.pieces(probe) != pieces:
            self.unlike.add(char)
        else:
            # Some letters leave the Latin range when they are lower-cased.
            lowered = self.normalized(probe)
            is_latin = self.latin_pieces(probe) == pieces and self.latin_pieces(lowered) == self.pieces(lowered)
            (self.latin if is_latin else self.alike).add(char)

    def split(self, text: str) -> list[str] | None:
        """The pre-tokens of a text without special strings, or None: leave it to the library."""
        if text.isascii() or (chars := set(text)) <= self.latin:
            return self.latin_pieces(self.normalized(text))
        for char in chars - self.latin - self.alike - self.unlike:
            self._sorted_in(char)
        if not chars.isdisjoint(self.unlike):
            return None
        return (self.latin_pieces if chars <= self.latin else self.pieces)(self.normalized(text))

    def segments(self, text: str):
        """The text cut at special strings: (segment, None) or (special string, its id)."""
        for part in self.special.split(text) if any(s in text for s in self.specials) else [text]:
            if part:
                yield part, self.specials.get(part)


class TokenIds(Pretokenizer):
    """Encodes whole texts to little-endian 32-bit ids, equal to the library's."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.cache = PretokenCache(self._ids)

    def _ids(self, piece: str) -> bytes:
        return packed(self.merged(piece))

    def encode(self, text: str) -> bytes:
        out = []
        for part, special in self.segments(text):
            if special is not None:
                out.append(packed([special]))
            elif (pieces := self.split(part)) is None:
                out.append(packed(self.tokenizer.encode(part, add_special_tokens=False).ids))
            else:
                out.extend(map(self.cache.__getitem__, pieces))
        return b"".join(out)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_LOADED: dict[tuple, object] = {}


def per_process(kind, spec, *args):
    """One instance of ``kind`` for each Python worker, shared by the tasks that it runs."""
    key = (kind, hash(spec))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = kind(spec, *args)
    return _LOADED[key]
