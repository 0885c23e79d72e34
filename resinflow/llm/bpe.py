"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by a tokenizer file's pattern, and each distinct piece is encoded
once. The encoder walks over the piece taking the longest vocabulary token at
each place (found for all places at once by an Aho-Corasick automaton) that may
follow the token before it; where none may, it steps back. Two tokens may stand
together when merging their joint bytes in rank order gives just these two, and
a row of tokens whose neighbours all may is exactly what merging gives. The
verdicts are kept in a pair table, and a place found to be a dead end is never
tried again, so the walk is linear in the piece. Decoding copies each token's
bytes from one long array by a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from resinflow.llm.textcodes import map_text
from resinflow.sources.tables import read_table

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts in Latin-1, where short character classes say it faster.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                          f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
KEPT_PIECES = 300_000
KEPT_PAIRS = 400_000
LONGEST_KEPT = 64
DECODED_AT_ONCE = 1 << 18
UNRANKED = (1 << 60, -1)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


@dataclass
class Vocabulary:
    """What a tokenizer file says; small and fixed, so it may be broadcast."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    whole: dict[str, int]

    @cached_property
    def coder(self) -> Coder:
        return Coder(self)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "coder"}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, letters = content["model"], _byte_letters()
    ids = model["vocab"]
    whole = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    tokens = {number: bytes(map(letters.__getitem__, word)) for word, number in ids.items() if word not in whole}
    tokens |= {number: word.encode() for word, number in whole.items()}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    return Vocabulary(tokens, [(ids[left], ids[right], ids[left + right]) for left, right in pairs], whole)


class Coder(dict):
    """Encodes and decodes; as a dictionary, holds the encoded form (ids as little-endian 32-bit integers) of pieces met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.ranks = {(left, right): (rank, joined) for rank, (left, right, joined) in enumerate(vocabulary.merges)}
        self.whole = vocabulary.whole
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.whole)) + ")") if self.whole else None
        usual = {number: word for number, word in vocabulary.tokens.items() if number not in self.whole.values()}
        self.bytes = {word[0]: number for number, word in usual.items() if len(word) == 1}
        self.text = {number: word.decode("latin-1") for number, word in usual.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.starts = ahocorasick.Automaton()  # reversed, so that matches that end together begin together in the piece
        for number, word in self.text.items():
            self.starts.add_word(word[::-1], (number, len(word)))
        self.starts.make_automaton()
        table = [vocabulary.tokens.get(number, b"") for number in range(max(vocabulary.tokens) + 1)]
        self.stock = np.frombuffer(b"".join(table), np.uint8)
        self.lengths = np.array([len(word) for word in table])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def merged(self, text: str) -> list[int]:
        """Merge bytes in rank order, the definition of the encoding."""
        ids = [self.bytes[ord(letter)] for letter in text]
        while len(ids) > 1:
            merges = [self.ranks.get(pair, UNRANKED) for pair in zip(ids, ids[1:])]
            first = min(merges)
            if first == UNRANKED:
                break
            at = merges.index(first)
            ids[at:at + 2] = [first[1]]
        return ids

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens may stand together; ``left`` is -1 at a piece's beginning."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        alone = [left, right] if left >= 0 else [right]
        known = (left, right) not in self.ranks and self.merged("".join(map(self.text.__getitem__, alone))) == alone
        self.pairs[left, right] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, its UTF-8 bytes given as Latin-1 letters."""
        size, pairs = len(piece), self.pairs
        found: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        for end, token in self.starts.iter(piece[::-1]):
            found[size - 1 - end].append(token)  # longest first
        ids, ends, dead, last, at = [], [0], set(), -1, 0
        choices = [iter(found[0])]
        while at < size:
            for number, length in choices[-1]:
                fits = pairs.get((last, number))
                if fits is None:
                    fits = self.may_follow(last, number)
                if fits and at + length not in dead:
                    at += length
                    last = number
                    ids.append(number)
                    ends.append(at)
                    choices.append(iter(found[at]))
                    break
            else:
                dead.add(at)
                choices.pop()
                ends.pop()
                ids.pop()
                at, last = ends[-1], ids[-1] if ids else -1
        return ids

    def __missing__(self, piece: str) -> bytes:
        code = np.array(self.encode_piece(piece.encode().decode("latin-1")), "<u4").tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = code
        return code

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        try:
            text.encode("latin-1")
            pieces = LATIN_PIECES
        except UnicodeEncodeError:
            pieces = PIECES
        parts = self.split.split(text) if self.split else [text]
        codes = []
        for part in parts:
            if part in self.whole:
                codes.append(np.array([self.whole[part]], "<u4").tobytes())
            else:
                codes.append(b"".join(map(self.__getitem__, pieces.findall(part))))
        return b"".join(codes)

    def decode(self, code: bytes) -> str:
        """The text of encoded ids; bytes that are not UTF-8 become replacement characters."""
        ids, parts = np.frombuffer(code, "<u4"), []
        for at in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[at:at + DECODED_AT_ONCE]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            parts.append(self.stock[np.arange(ends[-1]) + np.repeat(self.offsets[some] - ends + lengths, lengths)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


def with_token_ids(docs: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``ids`` (array of token ids) and ``n_tokens``.

    Null text counts as empty and has no ids. Kept columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def compute(column: pa.Array) -> list[pa.Array]:
        codes = [shared.value.coder.encode(text) for text in column.to_pylist()]
        ends = np.cumsum([0, *(len(code) // 4 for code in codes)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
        return [ids, pa.array(np.diff(ends), pa.int64())]

    return map_text(docs, "text", keep, [StructField("ids", ArrayType(IntegerType())),
                                         StructField("n_tokens", LongType())], compute)


def with_token_digests(docs: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the number of tokens and digests of the ids and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def compute(column: pa.Array) -> list[pa.Array]:
        coder, rows = shared.value.coder, []
        for text in column:
            code = coder.encode(text.as_py())
            rows.append((len(code) // 4, hashlib.sha256(code).hexdigest(),
                         hashlib.sha256(coder.decode(code).encode()).hexdigest()))
        return [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return map_text(docs, "text", keep, [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                                         StructField("decoded_sha256", StringType())], compute)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; ``tokenizer`` defaults to the byte-level file in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_digests(read_table(spark, tables_dir, "documents"), tokenizer, ["doc_id"])
