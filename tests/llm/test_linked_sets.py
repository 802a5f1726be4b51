"""The in-task part of the similarity join against a comparison of all pairs."""

import itertools

import numpy as np
import pytest

from panelwright.llm import jaccard_join
from panelwright.llm.jaccard_join import Likeness, linked_sets


def _by_all_pairs(sets, likeness):
    label = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[i], sets[j]))
        if likeness.linked(both, len(sets[i]) + len(sets[j]) - both):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("seed", range(40))
def test_groups_of_edited_sets_equal_all_pairs(seed):
    """Every group holds edited copies of one set, so links form long chains."""
    rng, sets = np.random.default_rng(seed), []
    for _ in range(12):
        base = np.unique(rng.integers(0, 2**63, rng.integers(1, 60)).astype(np.uint64))
        for _ in range(rng.integers(1, 15)):
            copy = base[rng.random(len(base)) > rng.choice([0, 0.05, 0.1, 0.2])]
            if len(copy):
                sets.append(copy)
    assert list(linked_sets(sets, Likeness())) == _by_all_pairs(sets, Likeness())


def test_a_large_area_of_unlike_texts_is_divided(spark, monkeypatch):
    """Made-up texts that all open alike form one area, but only two of them are near copies:
    no text is compared with all the others."""
    monkeypatch.setattr(jaccard_join, "AREA_SHINGLES", 1000)
    opening = " ".join(f"open{k}" for k in range(26))
    texts = [f"{opening} " + " ".join(f"w{i}x{k}" for k in range(18)) for i in range(60)]
    texts.append(texts[7] + " end")
    dealt, kept = [], jaccard_join.stored

    def stored(df, name):
        result = kept(df, name)
        if name == "area-tasks":
            dealt.append(result.count())
        return result

    monkeypatch.setattr(jaccard_join, "stored", stored)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {**{i: i for i in range(60)}, 60: 7}
    assert dealt == [2]
