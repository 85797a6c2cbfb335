"""Token ids of texts, by the tokenizers library."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripwire.session import ship_package

#: The characters that Unicode counts as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Tokenizers never merge across white space that follows another character.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WHITE_RUN = re.compile(f"[{SPACE}][ \n]")
#: The commonest kind of piece: Latin letters, perhaps with signs after them.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
STOPS = ".,!?;:*#$%&|()-"
LATIN_WORD = re.compile(f"[{LATIN}]+")
TOKEN_ID = attrgetter("id")

#: Words remembered in each of two generations, and the longest of them in characters.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40


class Encoder(dict):
    """Encodes texts with a tokenizer that splits text into words first (all
    byte-level and word-end BPE files do).

    As a dictionary it holds the ids of words: each is encoded when it is first
    met and forgotten when it has not been met for long. A key stands for the
    word after a space, or after a line break if it begins with one. Plain
    words go straight to the tokenizer's model, in the alphabet of its own
    pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Texts that hold one of these go to the tokenizer whole, which gives it an id of its own.
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens") or ()]
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.lower_case = '"type":"Lowercase"' in "".join(tokenizer_json.split())
        self.alphabet = {}
        for letter in [" ", *filter(re.compile(f"[{LATIN}]").match, map(chr, range(ord("A"), ord("ɏ") + 1)))]:
            text = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            self.alphabet[ord(letter)] = "".join(t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self.space = self.alphabet[ord(" ")]
        #: Whether the alphabet leaves ASCII letters as they are; texts for lower-case files have no others here.
        self.plain = all(self.alphabet[ord(c)] == c for c in ("az" if self.lower_case else "azAZ"))
        self.line_break = self.whole("\n")
        #: The ids of signs after a word, which tokenizers never join to its letters.
        self.stop_ids = lru_cache(10_000)(self.whole)

    def whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            begins_line = key[:1] == "\n"
            stops = key[len(key.rstrip(STOPS)):]
            bare = key[begins_line:len(key) - len(stops)]
            if not (bare.isalpha() and (bare.isascii() or LATIN_WORD.fullmatch(bare))):
                ids = self.whole(key if begins_line else " " + key)
            elif stops:
                ids = self[key[:-len(stops)]] + self.stop_ids(stops)
            else:
                own = bare if self.plain and bare.isascii() else bare.translate(self.alphabet)
                before, start = (self.line_break, "") if begins_line else (b"", self.space)
                ids = before + array(self.code, map(TOKEN_ID, self.model.tokenize(start + own))).tobytes()
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        if piece[0] == "\n":
            return self[piece]
        return self[piece[1:]] if piece[0] == " " and piece[1:2] != "\n" else self.whole(piece)

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """Per text its ids and `end_id`, as little-endian integers of `dtype`; a null text is empty."""
        end, out = np.array([end_id], self.dtype).tobytes(), []
        for text in texts:
            text = whole = text or ""
            if self.lower_case:  # only A-Z here; the tokenizer sees to the rest
                text = text.encode().lower().decode()
            if "<" in text and any(special in text for special in self.special):
                out.append(self.whole(whole) + end)
                continue
            if WHITE_RUN.search(text):
                ids = map(self._piece, PIECE.findall(text))
            else:
                first, *words = text.replace("\n", " \n").split(" ")
                ids = [self.whole(first), *map(self.__getitem__, words)]
            out.append(b"".join(ids) + end)
            if len(self) > REMEMBERED:
                self.older = dict(self)
                self.clear()
        return out


_ENCODERS: dict[int, Encoder] = {}


def encoder(source: Broadcast) -> Encoder:
    """This worker process's encoder for a tokenizer file's broadcast text."""
    key = hash(source.value)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(source.value)
    return _ENCODERS[key]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text, for `encoder` on the executors."""
    ship_package(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
