"""Byte-level BPE: exact encoding in one pass over each word, and decoding by an offset table.

Merging by rank gives a text exactly one sequence of tokens, and a sequence is that one exactly if
each pair of neighbours is compatible: no merge joins their edges before the tokens are complete.
So the encoder takes the longest token at each place, found by an Aho-Corasick automaton, checks it
against the token before, and goes back to a shorter one where they are not compatible.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from itertools import count

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.workers import keep

#: How the vocabulary's texts are cut into words, none of which a token crosses.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Two white-space characters in a row.
WIDE_GAP = re.compile(r"\s\s")
#: Memory that the encoded words which a Python worker remembers may take, about; others are encoded anew each time.
REMEMBERED_BYTES = 48 << 20
#: Longer words, such as whole sentences without spaces, aren't remembered.
REMEMBERED_CHARS = 64
#: What an entry of a dictionary takes besides its characters and token ids.
ENTRY_BYTES = 180
#: Pairs of neighbours whose compatibility is remembered.
REMEMBERED_PAIRS = 1 << 18
NEVER = 1 << 60


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = count(256)
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _token_texts(content: dict) -> list[bytes]:
    """The bytes of each token of a parsed vocabulary file, by token id; none for unused ids."""
    byte_of = {letter: b for b, letter in enumerate(_byte_letters())}
    texts = {i: bytes(byte_of[c] for c in token) for token, i in content["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"].encode() for t in content.get("added_tokens", [])}
    return [texts.get(i, b"") for i in range(max(texts) + 1)]


class OffsetTable:
    """Decodes token ids: the bytes of all tokens in a row, and where each token's begin."""

    def __init__(self, vocabulary: str) -> None:
        texts = _token_texts(json.loads(vocabulary))
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array(list(map(len, texts)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.letters[places].tobytes().decode("utf-8", "replace")


class BytePairCoder(dict):
    """A vocabulary's encoder; as a dict, it maps text between two spaces to its packed token ids."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.free = REMEMBERED_BYTES
        content = json.loads(vocabulary)
        ids = content["model"]["vocab"]
        texts = _token_texts(content)
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.size = list(map(len, texts))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        #: The rank of the merge of two tokens, by both ids in one number.
        self.rank: dict[int, int] = {}
        #: For each token its left and right part, and the rank of the merge that made it.
        self.parts = [[-1] * len(texts), [-1] * len(texts)]
        self.made = [NEVER] * len(texts)
        for n, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[left + right]
            self.rank[ids[left] << 32 | ids[right]] = self.made[whole] = n
            self.parts[0][whole], self.parts[1][whole] = ids[left], ids[right]
        self.compatible = lru_cache(REMEMBERED_PAIRS)(lambda left, right: self._first_merge(left, right) is None)

        self.whole = {texts[i]: i for i in ids.values()
                      if self.made[i] == NEVER or self._first_merge(self.parts[0][i], self.parts[1][i]) == self.made[i]}
        self.tokens = ahocorasick.Automaton()
        for text, i in self.whole.items():
            self.tokens.add_word(text.decode("latin-1"), i)
        self.shorter = {i: self.whole.get(next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.whole), b""))
                        for t, i in self.whole.items()}
        self.tokens.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one side of a token as it grows, largest first, with the rank at which each is absorbed."""
        found, absorbed = [], NEVER
        while token >= 0:
            found.append((token, absorbed))
            token, absorbed = self.parts[side][token], self.made[token]
        return found

    def _first_merge(self, left: int, right: int) -> int | None:
        """The rank of the first merge across the border of two neighbours, if there is one."""
        rank, right_edge = self.rank, self._edge(right, 0)
        found = [m for a, a_ends in self._edge(left, 1) for b, b_ends in right_edge
                 if (m := rank.get(a << 32 | b)) is not None and m < a_ends and m <= b_ends]
        return min(found, default=None)

    def word_tokens(self, word: bytes) -> list[int]:
        if word in self.whole:
            return [self.whole[word]]
        sizes, shorter, compatible, length = self.size, self.shorter, self.compatible, len(word)
        longest = [0] * length
        for end, token in self.tokens.iter(word.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token
        at, token = 0, longest[0]
        chosen: list[int] = []
        before = None
        stuck: set[int] = set()  # places from which the rest of the word can't be encoded
        while True:
            end = at + sizes[token]
            if end not in stuck and (before is None or compatible(before, token)):
                chosen.append(token)
                if end == length:
                    return chosen
                at, before, token = end, token, longest[end]
            elif (less := shorter[token]) is not None:
                token = less
            else:
                stuck.add(at)
                token = chosen.pop()
                at -= sizes[token]
                before = chosen[-1] if chosen else None

    def __missing__(self, text: str) -> bytes:
        packed = self._encode_plain(" " + text)
        if self.free > 0 and len(text) <= REMEMBERED_CHARS:
            self.free -= ENTRY_BYTES + len(text) + len(packed)
            self[text] = packed
        return packed

    def _encode_plain(self, text: str) -> bytes:
        packed = []
        for word in WORDS.findall(text):
            if word[0] != " " or (ids := self.get(word[1:])) is None:
                tokens = self.word_tokens(word.encode())
                ids = struct.pack(f"<{len(tokens)}I", *tokens)
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers. Special tokens' strings stand for those tokens."""
        if self.cut is not None and self.cut.search(text):
            return b"".join(self.special[t].to_bytes(4, "little") if t in self.special else self.encode(t)
                            for t in self.cut.split(text))
        if WIDE_GAP.search(text):
            return self._encode_plain(text)
        # A single space always begins a word, so what stands between two can be encoded by itself.
        first, *rest = text.split(" ")
        return self._encode_plain(first) + b"".join(map(self.__getitem__, rest))


def vocabulary_file(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Tokenizer:
    """Column functions for one vocabulary, whose file (fixed, some MB) is read here and sent to the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        with open(path or vocabulary_file(), encoding="utf-8") as f:
            vocabulary = f.read()
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)
        self.offsets = spark.sparkContext.broadcast(OffsetTable(vocabulary))

    def encode(self, text: Column) -> Column:
        """Packed token ids (little-endian unsigned 32-bit); null counts as the empty text."""
        shared = self.vocabulary

        @F.pandas_udf("binary")
        def packed(texts: pd.Series) -> pd.Series:
            encode = keep(BytePairCoder, shared).encode
            return pd.Series([encode(t) for t in texts], dtype=object)

        return packed(F.coalesce(text, F.lit("")))

    def decode(self, tokens: Column) -> Column:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        shared = self.offsets

        @F.pandas_udf("string")
        def text(packed: pd.Series) -> pd.Series:
            decode = shared.value.decode
            return pd.Series([decode(t) for t in packed], dtype=object)

        return text(F.coalesce(tokens, F.lit(b"")))


def encode_texts(docs: DataFrame, path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """doc_id, n_tokens and tokens (packed ids) of every row; null texts have no tokens."""
    tokens = Tokenizer(docs.sparkSession, path).encode(F.col(text_column))
    return docs.select(F.col(id_column).alias("doc_id"), tokens.alias("tokens")).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), "tokens")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Repeated rows each get a row; an empty table gives none.
    """
    text = Tokenizer(docs.sparkSession, path).decode(F.col("tokens"))
    return encode_texts(docs, path).select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                                           F.sha2(text, 256).alias("decoded_sha256"))
