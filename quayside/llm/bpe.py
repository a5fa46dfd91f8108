"""Byte-pair encoding of whole texts with the vocabulary of a given tokenizer file, and decoding.

Texts are encoded exactly as merging pairs by rank would do, without merging:
an Aho-Corasick automaton lists the tokens that start at each position of a
word, the longest is tried first, and a table of compatible pairs tells whether
merging could leave these two tokens side by side.  If nothing fits, the last
token gives way to a shorter one.  A position that failed once is never tried
again, so the work is linear in the length of the word.

The file is in the JSON format of common tokenizer libraries, with a word-end
suffix, lower-casing and white space dropped.  Only Spark's driver reads it;
executors get a broadcast copy.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType

from quayside.llm.columns import with_column

# Each Python worker of an executor has tables of its own: of at most twice as many runs and words, and eight bytes for each pair.
KEPT_WORDS = 60_000
KEPT_PAIRS = 1_000_003


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class PairTable:
    """Tells which two tokens can stand side by side after all merges, given each token's two parts."""

    def __init__(self, parts: dict[int, tuple[int, int]]) -> None:
        self.parts = parts
        self.merged = {pair: token for token, pair in parts.items()}
        self.known = array("q", [-1]) * KEPT_PAIRS

    def compatible(self, left: int, right: int) -> bool:
        """Whether the tokens can be neighbours.  Each pair has one place for its answer, which the latest pair there takes."""
        pair = left << 31 | right
        place = pair % KEPT_PAIRS
        known = self.known[place]
        if known >> 1 != pair:
            self.known[place] = known = pair << 1 | self._compatible(left, right)
        return known & 1 == 1

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the latest merges at the seam; the pair is impossible if an earlier merge would have joined it.

        Tokens are numbered in the order of their merges, and of two equal
        merges the one further left comes first.
        """
        bound = float("inf")
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < bound:
                return False
            if left > right and left in self.parts:
                bound, left = left, self.parts[left][1]
            elif right in self.parts:
                bound, right = right + 1, self.parts[right][0]
            elif left in self.parts:
                bound, left = left, self.parts[left][1]
            else:
                return True


class Recent(dict):
    """Results of a function, for the latest arguments.

    Once full it starts anew, and takes back from the results before those that
    are asked for again; so common arguments always stay.
    """

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute, self.before = compute, {}

    def __missing__(self, asked: str) -> bytes:
        found = self.before.get(asked)
        if found is None:
            found = self.compute(asked)
        if len(self) >= KEPT_WORDS:
            self.before = dict(self)
            self.clear()
        self[asked] = found
        return found


class WordEncoder:
    """Token numbers, as 32-bit integers in bytes, of lower-cased ``runs`` of text without white space, and of their ``words``."""

    def __init__(self, config: dict) -> None:
        self.runs, self.words = Recent(self._encode_run), Recent(self._encode_word)
        model, suffix = config["model"], config["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        values = {letter: chr(byte) for byte, letter in enumerate(byte_letters())}
        self.pairs = PairTable({vocabulary[left + right]: (vocabulary[left], vocabulary[right])
                                for left, right in map(self._two, model["merges"])})
        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            closes = token.endswith(suffix) and len(token) > len(suffix)
            symbols = "".join(values[letter] for letter in (token[:-len(suffix)] if closes else token))
            symbols = self._closed(symbols) if closes else symbols
            self.automaton.add_word(symbols, (number, len(symbols)))
        self.automaton.make_automaton()

    @staticmethod
    def _two(merge: list[str] | str) -> list[str]:
        return merge.split(" ") if isinstance(merge, str) else merge

    @staticmethod
    def _closed(symbols: str) -> str:
        """Mark the last byte of a word: its symbol lies 256 higher."""
        return symbols[:-1] + chr(256 + ord(symbols[-1]))

    def _encode_run(self, run: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pattern.findall(run)))

    def _encode_word(self, word: str) -> bytes:
        return array("i", self.encode_word(word.encode())).tobytes()

    def encode_word(self, word: bytes) -> list[int]:
        """Token numbers of one word."""
        symbols = self._closed(word.decode("latin-1"))
        at: list[list[tuple[int, int]]] = [[] for _ in symbols]
        for last, token in self.automaton.iter(symbols):
            at[last + 1 - token[1]].append(token)
        compatible = self.pairs.compatible
        chosen: list[tuple[int, int]] = []
        failed = set()
        start, before = 0, None
        while start < len(symbols):
            while at[start]:
                token = at[start].pop()
                end = start + token[1]
                if end not in failed and (before is None or compatible(before, token[0])):
                    chosen.append(token)
                    start, before = end, token[0]
                    break
            else:
                failed.add(start)
                start -= chosen.pop()[1]
                before = chosen[-1][0] if chosen else None
        return [number for number, _ in chosen]


class Coder:
    """Encodes and decodes texts with one tokenizer file."""

    def __init__(self, file: str) -> None:
        config = json.loads(file)
        self.words = WordEncoder(config)
        self.special = {token["content"]: np.array([token["id"]], np.int32).tobytes() for token in config["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.odd_controls = regex.compile("[\x1c-\x1f]")
        names = config["model"]["vocab"] | {token["content"]: token["id"] for token in config["added_tokens"]}
        texts = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            texts[number] = name.encode() + b" "
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])

    def encode(self, text: str) -> bytes:
        """Token numbers of a text, as 32-bit integers in bytes; special tokens in the text are recognised."""
        if self.special_pattern and "<|" in text:
            return b"".join(self.special.get(part) or self._plain(part) for part in self.special_pattern.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        runs = self.spaces.split(text) if self.odd_controls.search(text) else text.split()
        return b"".join(map(self.words.runs.__getitem__, runs))

    def decode(self, numbers: np.ndarray) -> bytes:
        """The tokens' texts, joined by spaces, copied from one table of all tokens by their offsets."""
        starts = self.offsets[numbers]
        lengths = self.offsets[numbers + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        return self.bytes[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])][:-1].tobytes()


@lru_cache(maxsize=2)
def _coder(file: str) -> Coder:
    return Coder(file)


class Tokenizer:
    """Encodes and decodes columns with one tokenizer file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.file = spark.sparkContext.broadcast(file.read())

    def encode(self, docs: DataFrame, text: str = "text", result: str = "ids") -> DataFrame:
        """Add the token numbers of each whole text; none for a null or empty text."""
        file = self.file

        def encoded(texts: pa.Array) -> pa.Array:
            coder = _coder(file.value)
            parts = [coder.encode(text) if text else b"" for text in texts.to_pylist()]
            bounds = np.cumsum([0, *(len(part) // 4 for part in parts)])
            numbers = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(parts))])
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), numbers)

        return with_column(docs, result, ArrayType(IntegerType()), text, encoded)

    def decode(self, docs: DataFrame, numbers: str = "ids", result: str = "decoded", drop_numbers: bool = False) -> DataFrame:
        """Add the text of each list of token numbers, special tokens included; empty for null or no numbers."""
        file = self.file

        def decoded(lists: pa.Array) -> pa.Array:
            coder = _coder(file.value)
            texts = [coder.decode(numbers.values.to_numpy()) if numbers.is_valid else b"" for numbers in lists]
            return pa.array(texts, pa.binary()).cast(pa.string())

        return with_column(docs, result, StringType(), numbers, decoded, drop_numbers)
