"""Language identification by piece probabilities, summed over all segmentations.

The pieces of a fixed public vocabulary get a probability for each language, estimated from labelled
texts. The forward algorithm adds up the probabilities of all ways to put a word together from
pieces. A text's score for a language is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import keep

UNKNOWN = "und"
#: Different labelled texts per language that the probabilities are estimated from, about; all if there are fewer.
FIT_TEXTS = 2000
#: Added to every count, so that a piece not seen in a language stays possible.
PRIOR = 0.5
#: The probability of a character that no piece covers, in every language.
STRANGE = 1e-7
#: Longer runs of letters are scored in parts of this length, within the range of floating-point numbers.
PART = 30
#: Characters of text that are split into words at a time.
PIECE_CHARS = 1 << 20
#: Word scores that a Python worker remembers between batches.
REMEMBERED_WORDS = 300_000
WORD = re.compile(r"[^\W\d_]+")
LETTER = regex.compile(r"\p{L}")


def vocabulary_file(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(2)
def _pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@dataclass
class PieceModel:
    """Languages, and for each piece its probability in each of them."""

    languages: list[str]
    places: dict[str, int]
    chances: np.ndarray


class WordScores(dict):
    """Log-probabilities of words in each language; as a dict, it maps a word to its row in ``table``."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        self.longest = max(map(len, model.places), default=1)
        self.table = np.zeros((0, len(model.languages)))

    def add(self, words: Iterable[str]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.table = self.table[:0]
        by_length = defaultdict(list)
        for word in words:
            if word not in self:
                by_length[len(word)].append(word)
        tables = [self.table]
        for length, same in by_length.items():
            self.update(zip(same, range(len(self), len(self) + len(same))))
            tables.append(sum(self._forward([w[i:i + PART] for w in same], i == 0)
                              for i in range(0, length, PART)))
        self.table = np.concatenate(tables)

    def _forward(self, words: list[str], at_start: bool) -> np.ndarray:
        """Words of one length at once: the log of the summed probability of all segmentations."""
        places, chances = self.model.places, self.model.chances
        absent, strange = len(chances) - 2, len(chances) - 1
        if at_start:
            words = ["▁" + w for w in words]
        reached = [np.ones((len(words), chances.shape[1]))]
        for end in range(1, len(words[0]) + 1):
            total = 0.0
            for start in range(max(0, end - self.longest), end):
                default = strange if end - start == 1 else absent
                rows = [places.get(w[start:end], default) for w in words]
                if end - start == 1 or any(r != absent for r in rows):
                    total = total + reached[start] * chances[rows]
            reached.append(total)
        return np.log(reached[-1])


def _sampled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language, chosen by their hashes; copies count once."""
    digest = F.xxhash64("text")
    counts = docs.groupBy("lang").agg(F.approx_count_distinct(digest).alias("texts")).collect()
    share = F.coalesce(*[F.when(F.col("lang") == r.lang, F.lit(per_language / r.texts)) for r in counts], F.lit(1.0))
    return docs.withColumn("digest", digest).filter(F.col("digest") / 2.0 ** 64 + 0.5 <= share).dropDuplicates(
        ["lang", "digest"]).drop("digest")


def fit(docs: DataFrame, text: Column, language: Column, path: str | None = None,
        per_language: int = FIT_TEXTS) -> Broadcast:
    """Piece probabilities of each language; rows without text or language are left out.

    The result has one number per piece and language, however large ``docs`` is.
    """
    with open(path or vocabulary_file(), "rb") as f:
        vocabulary = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = _pieces(shared.value)
        for batch in batches:
            counts = Counter()
            for lang, content in zip(batch["lang"], batch["text"]):
                for piece in cut.encode(" ".join(WORD.findall(content.lower()))):
                    counts[lang, piece] += 1
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "piece", "n"])

    labelled = docs.select(text.alias("text"), language.alias("lang")).dropna()
    counted = (_sampled(labelled, per_language).mapInPandas(count_pieces, "lang string, piece int, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in counted})
    pieces = _pieces(vocabulary)
    usable = [i for i in range(pieces.get_piece_size())
              if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    chances = np.full((pieces.get_piece_size(), len(languages)), PRIOR)
    for r in counted:
        chances[r.piece, languages.index(r.lang)] += r.n
    chances = chances[usable]
    chances = np.vstack([chances / chances.sum(0), np.zeros(len(languages)), np.full(len(languages), STRANGE)])
    places = {pieces.id_to_piece(i): n for n, i in enumerate(usable)}
    return docs.sparkSession.sparkContext.broadcast(PieceModel(languages, places, chances))


def _word_blocks(texts: Iterable[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """The words of all texts with letters, as (place of the text, words), about ``PIECE_CHARS`` characters at a time."""
    block, size = [], 0
    for place, text in enumerate(texts):
        if not text or not LETTER.search(text):
            continue
        text, start = text.lower(), 0
        while start < len(text):
            cut_word = WORD.match(text, start + PIECE_CHARS)
            end = cut_word.end() if cut_word else min(start + PIECE_CHARS, len(text))
            block.append((place, WORD.findall(text, start, end)))
            size += end - start
            start = end
            if size >= PIECE_CHARS:
                yield block
                block, size = [], 0
    yield block


def identify(text: Column, model: Broadcast) -> Column:
    """lang and score of a text: the likeliest learned language and its share of the total likelihood.

    Texts that are null or have no letter get ``und`` and 0, as all do if nothing was learned.
    Equally likely languages are taken in sorted order.
    """
    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        scores = keep(WordScores, model)
        languages = scores.model.languages
        totals: dict[int, np.ndarray] = {}
        for block in _word_blocks(texts) if languages else ():
            scores.add(set().union(*(words for _, words in block)))
            for place, words in block:
                if words:
                    rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                    totals[place] = totals.get(place, 0.0) + scores.table[rows].sum(0)
        out = []
        for place in range(len(texts)):
            total = totals.get(place)
            if total is None:
                out.append((UNKNOWN, 0.0))
                continue
            best = int(total.argmax())
            out.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return predicted(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training; rows without an id are trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _fit_on(docs: DataFrame) -> Broadcast:
    return fit(docs.filter(~is_held_out(F.col("doc_id"))), F.col("text"), F.col("lang"))


def languages_of(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and predict all: doc_id, held_out, lang_pred, score."""
    guess = identify(F.col("text"), _fit_on(docs))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some learned language, with their columns unchanged."""
    return docs.filter(identify(F.col("text"), _fit_on(docs))["lang"] != UNKNOWN)
