"""License texts in made-up documents."""

import random

import numpy as np
import pytest

from ledgerlens.llm import license_scan, texts

TEXTS = license_scan.read_templates()


def hashes(text):
    return license_scan.shingles([w for some in texts.terms(text) for w in some])


def test_notices(spark):
    gpl, mit = TEXTS["GPL-3.0", "notice"].strip(), TEXTS["MIT", "notice"].strip()
    rows = [(1, f"x {mit}\ny {gpl.upper()} z {mit}, see LICENSE"), (2, None), (3, ""), (4, "under the MIT License"), (5, "w " * 3000 + mit)]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan(table).collect()}
    assert got[1].licenses == ["GPL-3.0", "MIT"] and sorted(n.first_word for n in got[1].notices) == [1, 7, 17]
    assert got[2].notices == got[3].notices == got[4].notices == [] and got[5].notices[0].first_word == 3000
    assert license_scan.scan(table).count() == 6 and license_scan.scan(table.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [texts.PIECE, 5000])
def test_full_texts_with_changes(monkeypatch, piece):
    """Every template, with other line breaks and some words changed, is found if 0.8 of it is still there."""
    monkeypatch.setattr(texts, "PIECE", piece)
    rng = random.Random(2)
    templates = license_scan.Templates(TEXTS)
    expected = 0
    for (name, form), text in TEXTS.items():
        for rate in (0, 0.01, 0.03, 0.06):
            words = [f"name{rng.randrange(99)}" if rng.random() < rate else w for w in text.split()]
            around = ["lorem"] * rng.randrange(400)
            document = "\n".join([*around, *words, "and", "more"])
            share = np.isin(hashes(text), hashes(document)).mean()
            found = {n[:2]: n[3] for n in license_scan.find_notices(document, templates)}
            if share >= license_scan.CONTAINMENT:
                expected += 1
                assert found[name, form] == pytest.approx(share, abs=0.02)
            else:
                assert (name, form) not in found
    assert expected > 30


def test_bands_miss_no_window(monkeypatch):
    """Against the containment of every window, on texts of few words, also when read in small pieces."""
    rng = random.Random(1)
    notice = "a b c d e f g h i j k l"
    templates, template = license_scan.Templates({("L", "notice"): notice}), hashes(notice)
    for piece in (texts.PIECE, 40):
        monkeypatch.setattr(texts, "PIECE", piece)
        for _ in range(60):
            words = [w for _ in range(4) for w in rng.choices("xyzab", k=rng.randrange(9)) + notice.split()[:rng.choice([5, 11, 12])]]
            own = hashes(" ".join(words))
            shares = [np.isin(template, own[i:i + 8]).mean() for i in range(max(1, len(own) - 7))]
            got = license_scan.find_notices(" ".join(words), templates)
            assert bool(got) == (max(shares) >= license_scan.CONTAINMENT)
            assert all(shares[at] == share for _, _, at, share in got)
    assert license_scan.find_notices("a b c d e f g h i j k", templates) == [("L", "notice", 0, 0.875)]
