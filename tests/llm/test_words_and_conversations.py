"""Spelling variants, language models and the conversation trie against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.llm import conversation_trie, language_id, spelling_variants


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("group_words", [1024, 3])
def test_variants_equal_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", group_words)
    # Made-up words with slips: many edits of few roots, runs of one letter, and one very long word.
    rng = random.Random(2)
    roots = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(12)] + ["aaaaaaa", "aaaaaaaa", "x" * 3000]
    words = []
    for root in roots:
        words += [root] * rng.choice([6, 40, 300])
        for _ in range(8):
            k, letter = rng.randrange(len(root)), rng.choice("abéÿ")
            slip = rng.choice([root[:k] + root[k + 1:], root[:k] + letter + root[k:], root[:k] + letter + root[k + 1:]])
            words += [slip] * rng.choice([4, 5, 7, 30])
    rng.shuffle(words)
    texts = [" ".join(words[k:k + 50]) for k in range(0, len(words), 50)] + [None, "", "Upper9UPPER ÀÉÎÕÜß short 漢字漢字漢字漢"] * 5
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)

    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{6,}", (t or "").translate({c: c + 32 for c in range(65, 91)})))
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root_of(w):
        return root_of(form[w]) if form[w] else w

    want = {w: (form[w], root_of(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    got = spelling_variants.spelling_variants(docs).collect()
    assert len(got) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want
    assert sum(w[0] is not None for w in want.values()) > 10
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def brute_trie(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(m) - 1) * words
            leaves[k[:d]] += not children[k]
    ends = {k: ",".join(str(c) for c in m if len(conversations[c]) == len(k)) for k, m in members.items()}
    return sorted(((m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
                    hashlib.sha256(ends[k].encode()).hexdigest()) for k, m in members.items()), key=str)


@pytest.mark.parametrize("batch_turns", [400_000, 25])
def test_trie_equals_brute_force(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(conversation_trie, "BATCH_TURNS", batch_turns)
    rng = random.Random(4)  # made-up turns
    turns, conversations = [], {c: [] for c in (-3, 500)}
    for c in range(300):
        length = 90 if c in (7, 8) else rng.randint(1, 9)
        own = [(rng.choice(["user", None]), rng.choice(["a b", "a  b", "", None, "é\n漢 c"])) for _ in range(length)]
        own = [("user", "Hello there")] * (c % 3 > 0) + own if c not in (7, 8) else [("user", "again")] * (length - (c == 8))
        places = rng.sample(range(200), len(own))
        turns += [(c, None if k == 0 else places[k], role, text, 0.5) for k, (role, text) in enumerate(own)]
        order = sorted(range(len(own)), key=lambda k: (k > 0, places[k]))
        conversations[c] = [(own[k][0] or "", own[k][1] or "") for k in order]
    turns.append((None, 1, "user", "of no conversation", 0.5))
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth double").repartition(5)
    listed = spark.createDataFrame([(-3,), (500,), (7,), (None,)], "conv_id long")
    got = sorted(map(tuple, conversation_trie.conversation_trie(data, listed).collect()), key=str)
    assert got == brute_trie(conversations)
    assert conversation_trie.conversation_trie(data.limit(0)).count() == 0


def test_most_even_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert conversation_trie.most_even(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def prose(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)  # two made-up languages with common letters
    spoken = {"aa": ["ka", "lo", "mi", "ne", "ra"], "bb": ["ak", "ol", "im", "en", "ar", "ñu"]}
    rows = [(k, prose(rng, spoken[lang], rng.randint(3, 60)), lang) for k in range(400) for lang in spoken]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs.filter("doc_id % 4 != 0"))
    odd = [(900, None, "aa"), (901, " 12 !?", "bb"), (902, "漢字" * 300, None), (903, "Ka", None), (904, prose(rng, spoken["aa"], 300_000), None)]
    held_out = spark.createDataFrame([r for r in rows if r[0] % 4 == 0] + odd, "doc_id long, text string, score string")
    got = language_id.score_languages(held_out.withColumnRenamed("score", "lang"), models, ["doc_id", "lang"]).collect()
    assert len(got) == 205 and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 900)
    assert sum(r.known for r in got if r.doc_id < 900) > 190
    special = {r.doc_id: r for r in got if r.doc_id >= 900}
    assert [special[k].lang_pred for k in (900, 901, 903, 904)] == ["und", "und", "aa", "aa"]
    assert special[900].score == special[901].score == 0 and special[904].known and not special[902].known
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.score_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_language_model_is_interpolated_kneser_ney(spark):
    texts = ["abab abc", "abc ba cab", "bab"]  # made-up words
    models = language_id.fit_languages(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, lang string"))
    counts = {5: Counter()}
    for text in texts:
        padded = f"    {text} "
        counts[5].update(padded[k:k + 5] for k in range(len(padded) - 4))
    for k in (4, 3, 2, 1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])

    def p(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        total = sum(n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1])
        if not total:
            return p(gram[1:])
        followers = sum(g[:-1] == gram[:-1] for g in counts[len(gram)])
        return (max(counts[len(gram)][gram] - 0.75, 0) + 0.75 * followers * p(gram[1:])) / total

    for text in ("abab", "cabba", "xa b", "ccc"):
        grams, _ = language_id.letter_sequences([text])
        padded = f"    {text} "
        want = [math.log2(p(padded[k:k + 5])) for k in range(len(padded) - 4)]
        assert np.allclose(models.log_probabilities(grams)[:, 0], want, atol=1e-4)


def test_length_of_texts_changes_nothing(spark, monkeypatch):
    rng = random.Random(1)
    texts = [prose(rng, ["ka", "lo"], n) for n in (4, 900, 2)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs)
    whole = language_id.score_languages(docs, models, ["doc_id"]).orderBy("doc_id").select(F.round("bits", 9), "n_letters").collect()
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 10)
    assert whole == language_id.score_languages(docs, models, ["doc_id"]).orderBy("doc_id").select(F.round("bits", 9), "n_letters").collect()
