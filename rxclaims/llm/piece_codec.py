"""SentencePiece encoding and decoding in linear time with a table of last tokens.

Byte-pair merging has two properties that make a prefix table possible. Cutting an encoding
between two of its tokens leaves two texts that encode to just those parts, so every prefix of
a text has one encoding and one last token. And a row of tokens is an encoding exactly if each
two neighbours are: merging their joined text gives the same two tokens back.

So the encoder goes through a text once. An automaton lists the vocabulary pieces that end at
each character; the one that may follow the last token of the text before it is stored as the
last token there. Reading the table backwards gives the ids.

No piece holds a space mark behind another character, nor a punctuation mark behind a letter.
Nothing merges across those places, so the text between two of them is encoded on its own and
its result is reused when it occurs again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rxclaims.llm.pretokens import PretokenCache, per_process
from rxclaims.llm.texts import texts_of

MARK = "▁"
# Places inside a text across which no piece may reach: before a mark, and behind a word. (One
# piece is a superscript two with a full stop, so it counts as punctuation, like the underscore.)
SEAM = re.compile(f"[^{MARK}]{MARK}|[^\\W²_](?:\\W|[²_])")
UNIT = re.compile(f"{MARK}*(?:[^\\w{MARK}]|[²_])*[^\\W²_]+|{MARK}*(?:[^\\w{MARK}]|[²_])+|{MARK}+")
PAIRS_KEPT = 1_000_000


class PieceCodec:
    """Encodes and decodes as a SentencePiece BPE model with byte fallback does.

    For models with the identity normalizer, a leading space mark and no piece that spans two
    words; any other model raises ValueError.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.texts: dict[int, str] = {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i)):
                self.ids[piece], self.scores[piece], self.texts[i] = i, library.get_score(i), piece
        if len(self.byte_ids) != 256 or any(map(SEAM.search, self.ids)) or library.encode("  a", out_type=str)[0][:2] != MARK * 2:
            raise ValueError("the model needs byte fallback, kept spaces and pieces within words")
        self.byte_values = {i: b for b, i in self.byte_ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.halves: dict[str, list[str]] = {}
        self.ends: dict[str, list] = {}
        self.starts: dict[str, list] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.words = PretokenCache(self._word)
        self.units = UNIT.findall

    def merged(self, text: str, stop: int = 1) -> list[str]:
        """Merges step by step, down to ``stop`` parts: always the neighbours with the best
        joined piece, leftmost first."""
        parts = list(text)
        while len(parts) > stop:
            joined = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The parts that stand at one end of a piece while it is merged, from the whole piece
        down to a character, each with the score that made it and the score that ends it."""
        parts, ended = [], float("-inf")
        while True:
            made = self.scores[piece] if len(piece) > 1 else float("inf")
            parts.append((piece, made, ended))
            if len(piece) == 1:
                return parts
            if piece not in self.halves:
                self.halves[piece] = self.merged(piece, 2)
            piece, ended = self.halves[piece][side], made

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the two pieces back: no part at the
        end of the left one merges with a part at the start of the right one before both have
        grown on."""
        found = self.fits.get((left, right))
        if found is None:
            if left not in self.ends:
                self.ends[left] = self._edge(left, 1)
            if right not in self.starts:
                self.starts[right] = self._edge(right, 0)
            found = True
            for a, a_made, a_ended in self.ends[left]:
                for b, b_made, b_ended in self.starts[right]:
                    score = self.scores.get(a + b)
                    if score is not None and score > a_ended and score >= b_ended and b_ended < a_made and a_ended < b_made:
                        found = False
            if len(self.fits) >= PAIRS_KEPT:
                self.fits.clear()
            self.fits[left, right] = found
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; characters outside the vocabulary stand alone."""
        last = [""] * len(text)
        known = self.fits.get
        for end, (piece, size) in self.automaton.iter(text):
            if last[end]:
                continue
            if size <= end:
                left = last[end - size] or text[end - size]
                fits = known((left, piece))
                if not (self.may_follow(left, piece) if fits is None else fits):
                    continue
            last[end] = piece
        out, end = [], len(text) - 1
        while end >= 0:
            piece = last[end] or text[end]
            out.append(piece)
            end -= len(piece)
        return out[::-1]

    def _spaces(self, unit: str) -> list[str]:
        """A unit behind several marks. The pieces of marks alone share one score, so their
        order of merging depends on the place; the word takes the marks that it merges with,
        and the marks left over merge from the left."""
        marks = len(unit) - len(unit.lstrip(MARK))
        if marks == len(unit):
            return self._marks(marks)
        word = self.pieces(unit[marks - 1 :])
        return self._marks(marks) + word[1:] if word[0] == MARK else self._marks(marks - 1) + word

    def _marks(self, n: int) -> list[str]:
        """The pieces of marks alone, which grow from the left up to the longest in turn."""
        longest = max(len(p) for p in self.ids if not p.strip(MARK))
        full = max(0, n // longest - 1)
        return [MARK * longest] * full + self.merged(MARK * (n - full * longest))

    def _word(self, unit: str) -> tuple[int, str, str]:
        pieces = self._spaces(unit) if unit[:2] == MARK * 2 else self.pieces(unit)
        try:
            ids = [self.ids[piece] for piece in pieces]
            plain = "".join([self.texts[i] for i in ids]).replace(MARK, " ")
        except KeyError:
            ids = [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()])]
            plain = self.plain(ids)
        return len(ids), ",".join(map(str, ids)), plain

    def plain(self, ids: list[int]) -> str:
        """The text of ids, space marks as spaces; runs of byte ids are read as UTF-8."""
        data = b"".join(
            bytes([self.byte_values[i]]) if i in self.byte_values else self.texts[i].encode() for i in ids
        )
        return data.decode("utf-8", "replace").replace(MARK, " ")

    def coded(self, text: str) -> list[tuple[int, str, str]]:
        """For each unit of a text: its number of ids, the ids joined by commas, its plain text."""
        return list(map(self.words.__getitem__, self.units(MARK + text.replace(" ", MARK)))) if text else []

    def encode(self, text: str) -> list[int]:
        return [int(i) for _, ids, _ in self.coded(text) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        return self.plain(ids).removeprefix(" ")


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``model`` is the content of a SentencePiece BPE model file. No begin or end ids. The first
    digest is of the decimal ids joined by commas, the second of the text that the ids decode
    to, in UTF-8. A null text counts as empty: no ids, and the digests of an empty string.
    Repeated rows give a row each; other columns are ignored. Whole texts are coded where they
    are read, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = per_process(PieceCodec, shared.value)
        for doc_ids, texts in texts_of(batches):
            rows = []
            for text in texts:
                units = codec.coded(text)
                decoded = "".join([u[2] for u in units]).removeprefix(" ")
                rows.append((sum([u[0] for u in units]), digest(",".join([u[1] for u in units])), digest(decoded)))
            n, ids, decoded = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        coded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
