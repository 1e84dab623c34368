"""License texts, headers and notices in documents: MinHash bands retrieve templates, exact containment verifies them.

Templates are cut into parts of at most ``WINDOW`` shingles, so that no comparison grows with a license's
length. A window of a document and a part with similarity s share one of ``BANDS`` bands with probability
1 - (1 - s) ** BANDS, which is above 0.999999 where 0.8 of the part's shingles are in the window (s is then 2/3
at least), and a long text has many parts. A part that is found says where its whole template should
be; there the share of the template's shingles is counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import terms

SHINGLE, CONTAINMENT, BANDS, WINDOW = 5, 0.8, 16, 32
#: License texts as ``<license>.<form>.txt``; the form is text, header or notice.
TEMPLATES = Path(__file__).with_name("licenses")
#: Known shingles of a document that are looked at together.
STEP = 1024
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
_HINT_BITS = np.uint64((1 << 20) - 1)


def read_templates(folder: str | Path = TEMPLATES) -> dict[tuple[str, str], str]:
    """The texts of a folder by license and form."""
    files = sorted(Path(folder).glob("*.*.txt"))
    return {(f.name.rsplit(".", 2)[0], f.name.rsplit(".", 2)[1]): f.read_text("utf-8") for f in files}


def shingles(words: list[bytes]) -> np.ndarray:
    rows = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE))))
    return np.fromiter(map(xxhash.xxh64_intdigest, rows, repeat(0)), np.uint64)


class Templates:
    """The shingles of all templates, with the parts that hold each."""

    def __init__(self, texts: dict[tuple[str, str], str]) -> None:
        self.names = list(texts)
        self.hashes = [shingles([w for some in terms(t) for w in some]) for t in texts.values()]
        if any(not len(h) for h in self.hashes):
            raise ValueError(f"a template needs at least {SHINGLE} words")
        self.longest = max(map(len, self.hashes), default=0)
        self.parts: list[tuple[int, int, np.ndarray]] = []
        for number, hashes in enumerate(self.hashes):
            at = 0
            for part in np.array_split(hashes, -(-len(hashes) // WINDOW)):
                self.parts.append((number, at, part))
                at += len(part)
        keys = np.concatenate([*(p for _, _, p in self.parts), np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.part_of = np.repeat(np.arange(len(self.parts)), [len(p) for _, _, p in self.parts])[order]
        self.hint = np.zeros(int(_HINT_BITS) + 1, bool)
        self.hint[keys & _HINT_BITS] = True

    def _known(self, hashes: np.ndarray) -> dict[int, list[int]]:
        """For each part the places of its shingles."""
        places = np.flatnonzero(self.hint[hashes & _HINT_BITS])
        first, last = (np.searchsorted(self.keys, hashes[places], side) for side in ("left", "right"))
        found = defaultdict(list)
        for place, a, b in zip(places.tolist(), first.tolist(), last.tolist()):
            for part in set(self.part_of[a:b].tolist()):
                found[part].append(place)
        return found

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Template, first shingle and containment of all that is found among the shingles of some text."""
        starts = defaultdict(set)
        for part, places in self._known(hashes).items():
            number, offset, content = self.parts[part]
            for i in range(0, len(places), STEP):
                starts[number].update((near_windows(hashes, content, np.array(places[i:i + STEP])) - offset).tolist())
        for number, found in starts.items():
            template = self.hashes[number]
            # Words may have been added to a long text or left out, so it is looked for in somewhat more than its length.
            slack = len(template) // 8 if len(template) > WINDOW else 0
            for at in sorted({s // slack * slack for s in found} if slack else found):
                begin = max(0, at - slack)
                region = hashes[begin:max(0, at) + len(template) + 2 * slack]
                share = float(np.isin(template, region).mean())
                if share >= CONTAINMENT:
                    yield number, begin + (int(np.isin(region, template).argmax()) if slack else 0), share


def near_windows(hashes: np.ndarray, part: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the windows that share a band with a part of a template.

    A band's smallest value is one of the part's own shingles, so only windows with one of those (``known``) can match.
    A text shorter than the part is one window.
    """
    steps = np.arange(len(part))
    starts = np.unique(np.clip(known[:, None] - steps, 0, max(0, len(hashes) - len(part))))
    windows = hashes[np.minimum(starts[:, None] + steps, len(hashes) - 1)]
    near = np.zeros(len(starts), bool)
    for factor in _FACTORS:
        near |= (windows * factor).min(1) == (part * factor).min()
    return starts[near]


def find_notices(text: str | None, templates: Templates) -> list[tuple[str, str, int, float]]:
    """License, form, first word (counted from 0) and containment of each find; of overlapping ones the best."""
    found: dict[tuple[int, int], float] = {}
    overlap, start, words = 2 * templates.longest + SHINGLE, 0, []
    for some in terms(text):
        start += max(0, len(words) - overlap)
        words = words[-overlap:] + some
        for number, at, share in templates.matches(shingles(words)):
            found[number, start + at] = max(share, found.get((number, start + at), 0))
    kept: list[tuple[int, int, float]] = []
    for (number, at), share in sorted(found.items()):
        if kept and kept[-1][0] == number and at - kept[-1][1] < len(templates.hashes[number]):
            if share > kept[-1][2]:
                kept[-1] = number, at, share
        else:
            kept.append((number, at, share))
    return [(*templates.names[number], at, share) for number, at, share in kept]


def notices(text: Column, texts: dict[tuple[str, str], str]) -> Column:
    """What is found in a text as an array of license, form, first_word and containment; empty for null texts.

    Templates of fewer than five words can't be found and are refused.
    """
    templates = Templates(texts)
    fields = "license", "form", "first_word", "containment"

    @F.pandas_udf("array<struct<license: string, form: string, first_word: long, containment: double>>")
    def scanned(batch: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(fields, n)) for n in find_notices(t, templates)] for t in batch], dtype=object)

    return scanned(text)


def scan(docs: DataFrame, folder: str | Path = TEMPLATES) -> DataFrame:
    """doc_id, notices and licenses (distinct, sorted) of every row of ``docs``.

    ``folder`` holds the license texts to look for; punctuation, case and line breaks don't matter. Null and empty texts
    have no notices, repeated rows each get a row, and an empty table gives none.
    """
    return docs.select("doc_id", notices(F.col("text"), read_templates(folder)).alias("notices")).select(
        "doc_id", "notices", F.array_sort(F.array_distinct("notices.license")).alias("licenses"))
