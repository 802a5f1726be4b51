"""The text operators against brute-force versions on small made-up tables."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelwright.llm import decontaminate, jaccard_join, layout, mixing, repeated_passages, sharding
from panelwright.llm import spot_signatures, token_counts, toxicity, warc
from panelwright.llm.components import components


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return set(zip(*(words[j:] for j in range(k)))) if len(words) >= k else {tuple(words)} if words else set()


@pytest.mark.parametrize("words, percent, task_size", [(3, 90, None), (5, 80, None), (3, 50, 600)])
def test_links_equal_all_pairs(documents, rows, monkeypatch, words, percent, task_size):
    if task_size:  # areas are then cut into blocks, and regions split by pivots
        monkeypatch.setattr(jaccard_join, "AREA_SHINGLES", task_size)
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = jaccard_join.near_duplicates(documents, jaccard_join.Likeness(words, percent)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_one_of_each_group_stays(documents):
    kept = {r.doc_id for r in jaccard_join.one_of_each(documents).select("doc_id").collect()}
    groups = jaccard_join.near_duplicates(documents).collect()
    assert kept == {r.component_id for r in groups}


def test_links_lead_through_rows_without_an_id(spark):
    # Made up for the test: the middle text is like both others, which are not alike.
    words = [f"w{k}" for k in range(100)]
    first, middle, last = (" ".join(w) for w in (["x"] * 8 + words[8:], words, words[:92] + ["y"] * 8))
    docs = spark.createDataFrame([(1, first), (None, middle), (None, middle), (None, "else"), (2, last), (3, None)], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()]
    assert Counter(got) == {(None, 1): 2, (None, None): 1, (1, 1): 1, (2, 1): 1, (3, 3): 1}
    apart = jaccard_join.near_duplicates(docs.filter("doc_id is not null")).collect()
    assert {(r.doc_id, r.component_id) for r in apart} == {(1, 1), (2, 2), (3, 3)}


def test_regions_split_by_pivots_find_every_link():
    import numpy as np

    rng = np.random.default_rng(5)
    sets = []
    for family in range(12):  # near copies at all distances from their original
        base = rng.choice(10**6, 100, replace=False) + family * 10**6
        for _ in range(30):
            fresh = rng.integers(10**8, 10**9, rng.integers(0, 25))
            sets.append(np.unique(np.concatenate([base[len(fresh):], fresh])).astype(np.uint64))
    likeness = jaccard_join.Likeness(3, 90)
    got = jaccard_join.linked_sets(sets, likeness)
    group = np.arange(len(sets))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
            group[group == max(group[a], group[b])] = min(group[a], group[b])
    assert got.tolist() == group.tolist()


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 140)}}


@pytest.mark.parametrize("length", [400, 40])
def test_repeated_strings_equal_brute_force(documents, rows, length):
    texts = [(i, t.encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = []
    for i, text in texts:
        reach, kept, marks = 0, bytearray(), []
        for k in range(len(text)):
            if k + length <= len(text) and seen[text[k:k + length]] > 1:
                reach = k + length
            marks.append(k < reach)
            if k >= reach:
                kept.append(text[k])
        want.append((i, len(text), sum(marks), sum(k for k, _ in itertools.groupby(marks)), bytes(kept)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.without_repeats(documents, length).collect()]
    assert sorted(got) == sorted(want)


def test_contamination_equals_brute_force(spark, documents, rows):
    texts = dict(rows)
    items = [(1, " ".join(texts[70].split()[:30]).upper()), (2, texts[8]), (10, "Two, words!"), (3, None), (4, "?!"),
             (None, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = [(i, tuple(w[k:k + min(13, len(w))])) for i, t in items if (w := words(t))
               for k in range(len(w) - min(13, len(w)) + 1)]
    want = {}
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        places = {}
        for n in {len(w) for _, w in windows}:
            for k in range(len(own) - n + 1):
                places.setdefault(tuple(own[k:k + n]), []).append(k)
        for item, window in windows:
            for k in places.get(window, ()):
                hit |= set(range(k, k + len(window)))
                found.add(item)
        found = sorted(str(f) for f in found if f is not None)
        want[i] = (len(own), len(hit), found, bool(hit) and 20 * len(hit) >= len(own))
    got = decontaminate.contamination(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == want
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[3]}
    cut = decontaminate.cut_passages(documents, benchmark)
    assert cut.columns == documents.columns
    assert decontaminate.contamination(cut, benchmark).filter("n_words > 0 and n_hit = n_words").count() == 0


def test_places_are_looked_up_by_hash_alone(documents, spark, monkeypatch):
    benchmark = documents.filter("doc_id in (8, 70, 91)").selectExpr("doc_id AS item_id", "text")
    hits = decontaminate.find_hits(documents, benchmark)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[h#\d+L\], \[h#\d+L\], LeftSemi", plan)
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    shuffled = decontaminate.find_hits(documents, benchmark)
    assert Counter(map(tuple, hits.collect())) == Counter(map(tuple, shuffled.collect())) != Counter()


def test_words_of_every_kind_of_character(spark):
    # Made-up text: each character of two ranges, and some of the highest, between letters.
    text = "".join(f"A{chr(c)}b " for c in [*range(1, 0x250), 0x212A, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF])
    got = spark.createDataFrame([(text,)], "text string").select(decontaminate.words(F.col("text"))).first()[0]
    lower = text.translate({c: c + 32 for c in range(65, 91)})
    assert got == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_texts_that_share_an_id_are_judged_apart(spark):
    # Made-up texts and benchmark item.
    leak, clean = " ".join(f"leak{k}" for k in range(20)), [" ".join(f"w{j}x{k}" for k in range(30)) for j in range(3)]
    rows = [(None, leak), (None, clean[0]), (None, None), (7, clean[1]), (7, f"{leak} more"), (7, f"{leak} more"), (8, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")

    def key(row):
        return row[0] or 0, row[1] or ""

    kept = [tuple(r) for r in decontaminate.drop_contaminated(docs, benchmark).collect()]
    assert sorted(kept, key=key) == sorted((r for r in rows if "leak" not in (r[1] or "")), key=key)
    cut = [tuple(r) for r in decontaminate.cut_passages(docs, benchmark).collect()]
    assert sorted(cut, key=key) == sorted(((i, t and t.replace(leak, "").strip()) for i, t in rows), key=key)
    hits = decontaminate.contamination(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in hits) == [(0, 0), (0, 0), (0, 20), (7, 0), (7, 20), (7, 20), (8, 0)]


def test_shards_keep_the_limit(spark, documents):
    limit = 5000
    got = sharding.assign_shards(documents, limit=limit)
    assert sorted(got.columns) == sorted(documents.columns) and got.count() == documents.count()
    sizes = got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("b"), F.count("*").alias("n")).collect()
    assert all((r.b or 0) <= limit or r.n == 1 for r in sizes) and len(sizes) > 4
    names = [r.shard for r in sizes]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    repeated = spark.range(400).select(F.lit(1).alias("doc_id"), F.lit("x" * 100).alias("text"))
    largest = sharding.assign_shards(repeated, limit=4000).groupBy("shard").count().agg(F.max("count")).first()[0]
    assert largest <= 40


def test_mix_reaches_its_budget(spark):
    rows = [(k, f"{'word ' * (k % 50)}", "big" if k % 10 else "small" if k % 20 else None) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    count = mixing.word_count(F.col("text"))
    before = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(count).alias("n")).collect()}
    after = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum(count).alias("n")).collect()}
    total = sum(before.values())
    assert abs(sum(after.values()) - total) < 3 * 50
    assert after["small"] / before["small"] <= mixing.MOST_REPEATS + 0.1
    assert after["big"] < before["big"] and after["small"] > 2 * before["small"]


def test_toxic_sentences_are_found(spark):
    # Made-up insult in a made-up language.
    clean = [(k, "mira tolu benat. sora kelit onu! tavi " + "renu " * (k % 9), 0) for k in range(300)]
    toxic = [(k + 300, "mira tolu benat. sora grobnak onu! tavi " + "renu " * (k % 9), 1) for k in range(60)]
    data = spark.createDataFrame(clean + toxic + [(900, None, 1), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.filter("doc_id % 5 != 0"))
    got = {r.doc_id: r for r in toxicity.score_documents(data, model, ["doc_id"]).collect()}
    assert all((got[i].score >= 0.5) == bool(y) for i, _, y in clean + toxic)
    assert {got[i].worst_sentence for i, _, _ in toxic} == {1}
    assert got[900].score == got[901].score == 0
    nothing = toxicity.fit_toxicity(data, data.limit(0))
    assert toxicity.score_documents(data, nothing, ["doc_id"]).agg(F.max("score")).first()[0] < 1e-6


def test_scores_do_not_depend_on_the_next_row(spark):
    # Made-up insult "grobn", which only the last text holds.
    insult = toxicity._slots(np.frombuffer(b"grobn", np.uint8), np.array([0, 5]))[:1]
    model = toxicity.ToxicityModel(insult, np.array([20.0]), -10.0)
    texts = ["mira gr", "obnak", "mira gr", "", "o", "bn", "mira grobn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = toxicity.score_documents(docs, model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.score > 0.5 for r in got] == [False] * 6 + [True]


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.example/ b", long), (5, None, long), (3, "http://c.example/", long), (2, "u", "short"),
             (4, "u", "short"), (6, "u", None), (None, "u", long), (7, "u", long + "x")]
    resolved = warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in resolved.collect()}
    assert kinds == {i: ("revisit", 5) if i in (1, 3, None) else ("response", None) for i, _, _ in pages}
    warc.write_archives(resolved, f"{scratch}/archives")
    for r in warc.read_archives(spark, f"{scratch}/archives").collect():
        html = {str(i): h or "" for i, _, h in pages if i}.get(r.page_id, long).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert bytes(r.payload) == (html if r.record_type == "response" else b"")


def test_archive_files_are_limited_by_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 100_000)
    monkeypatch.setattr(warc, "FILE_RECORDS", 50)
    # Made-up pages, most of them small and some larger than a usual one.
    pages = [(k, "u", f"{k} " * (20_000 if k % 10 == 0 else 100)) for k in range(200)]
    resolved = warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    warc.write_archives(resolved, f"{scratch}/archives")
    sizes = [os.path.getsize(f"{scratch}/archives/{f}") for f in os.listdir(f"{scratch}/archives") if f.startswith("part-")]
    assert max(sizes) < 150_000 and len(sizes) < 30
    got = {int(r.page_id): bytes(r.payload).decode() for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert got == {k: html for k, _, html in pages}


def test_page_layout():
    page = ("<title>no</title><p>One <b>two</b>\n three<p>Four<br>five<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>Longer<td>12</table><pre>a  b\n c</pre><div hidden>no</div>"
            "<div style='display: none'>no</div></span>end&amp;")
    assert layout.render(page) == ("One two three\n\nFour\nfive\n\n- a\n- b\n  3. x\n  4. y\n\n"
                                   "Name    N\nLonger  12\n\na  b\n c\n\nend&")
    assert layout.render(None) == layout.render("<script>x</script>") == ""
    assert layout.render("<div>" * 20_000 + "deep") == "deep"


def test_cells_that_span_columns_and_rows():
    page = ("<table><tr><th rowspan=2>County<th colspan=2>2024<th>All<tr><td>Jan<td>Feb<td>-"
            "<tr><td>Kent<td><td>7<td>7<tr><td colspan=3>A long note on all months<td>9</table>")
    assert layout.render(page) == ("County  2024               All\n"
                                   "        Jan  Feb           -\n"
                                   "Kent         7             7\n"
                                   "A long note on all months  9")
    below = "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td colspan=x>d<td rowspan=99999999 colspan=5000>e</table>"
    assert layout.render(below) == "a  b\n   c\n   d  e"


def test_pages_without_end_of_head():
    for page in ("<head><title>T</title><h1>A</h1><p>Text", "<head>\n<title>T<b></title>\n<meta><h1>A</h1><p>Text",
                 "<html><head><noscript><p>no</noscript><style>p {}</style>A<p>Text", "<head><title>T</title></head><h1>A</h1><p>Text"):
        assert layout.render(page) == "A\n\nText"


def test_formulas_and_labels_of_drawings():
    formula = ("<p>Mass <math><semantics><mrow><mi>m</mi><mo>=</mo><mfrac><mi>E</mi><msup><mi>c</mi><mn>2</mn></msup></mfrac>"
               "<mo>+</mo><msqrt><mi>a</mi><mo>+</mo><mn>1</mn></msqrt></mrow>"
               "<annotation encoding='TeX'>no</annotation></semantics></math> here")
    assert layout.render(formula) == "Mass m=E/(c^2)+√(a+1) here"
    drawing = ("<p>See <svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0'/>"
               "<text x=1>Start <tspan>now</tspan><tspan x=1 dy=9>then</tspan></text><text>End</text></svg>there")
    assert layout.render(drawing) == "See Start now then End there"
    assert layout.render("<desc>Text</desc>") == "Text"


def test_fingerprints(documents):
    docs = documents.select("doc_id", "text", F.concat("text", F.lit(" the new ending")).alias("other"))
    made = spot_signatures.with_fingerprints(docs, {"text": "a", "other": "b"})
    got = {r.doc_id: r for r in made.withColumn("near", spot_signatures.likeness("a", "b")).collect()}
    assert got[5].a == got[62].a and got[5].a != got[6].a
    assert all(0 <= r.near <= 1 for r in got.values())
    assert spot_signatures.fingerprint_likeness("", "") == 1 and spot_signatures.fingerprint_likeness("", got[5].a) == 0


def test_fingerprints_of_texts_without_common_words():
    # Made-up lists and sentences.
    rng = random.Random(3)

    def invented(n):
        return ["".join(rng.choices("bcdfgklmnprst", k=7)) for _ in range(n)]

    listed = [invented(200) for _ in range(20)]
    han = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(300))
    texts = [" | ".join(words) for words in listed] + [han]
    edited = [" | ".join(words[:150] + invented(50)) for words in listed] + [han[:225] + han[:75]]
    for a, b in zip(*(spot_signatures.spot_sets(pa.array(t)) for t in (texts, edited))):
        assert len(a) > 60 and 0.45 < len(np.intersect1d(a, b)) / len(np.union1d(a, b)) < 0.75
    for words in listed:  # one other word anywhere makes another fingerprint
        changed = [" ".join([*words[:k], "changed", *words[k + 1:12]]) for k in range(12)]
        assert len({s.tobytes() for s in spot_signatures.spot_sets(pa.array([*changed, " ".join(words[:12])]))}) == 13


def test_links_by_fingerprint_equal_all_pairs(documents, rows):
    likeness = spot_signatures.SpotLikeness(percent=80)
    ids, sets = [i for i, _ in rows], list(spot_signatures.spot_sets(pa.array([t for _, t in rows])))
    group = {i: i for i in ids}
    for a, b in itertools.combinations(range(len(ids)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[ids[a]], group[ids[b]]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(documents, likeness).collect()}
    assert got == group and len(set(group.values())) < len(group) - 10


def test_edited_counts_equal_fresh_counts(spark, documents):
    vocabulary = token_counts.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    edits = F.expr("array(struct(600 as start, 700 as stop, ' new words' as replacement), "
                   "struct(0 as start, 1 as stop, null as replacement), null)")
    docs = token_counts.with_token_trees(documents, vocabulary).withColumn("edits", edits)
    for r in token_counts.apply_edits(docs, vocabulary).collect():
        assert r.n_tokens == vocabulary.count(r.text) == r.token_tree[1]
        assert r.char_tree[1] == len(r.text) and r.encoded_chars < 5000


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_join.near_duplicates(none), repeated_passages.without_repeats(none), mixing.mix(none),
                   sharding.assign_shards(none), decontaminate.contamination(none, benchmark)):
        assert result.count() == 0
    assert decontaminate.contamination(documents, benchmark).filter("n_hit > 0").count() == 0


def test_fingerprints_in_order(spark, documents):
    # Made-up rows: repeated ids, no id, and the documents of the other tests.
    rows = [(r.doc_id, r.text) for r in documents.collect()] + [(None, "of no id"), (None, None), (3, "another third")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))

    def edit(text, following):
        return text[len(text) // 2:] + following[:5]

    want = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        own, edited, after = (s.tolist() for s in spot_signatures.spot_sets(pa.array([text, edit(text, following), following])))

        def near(a, b):
            return 1.0 if a == b else len({*a} & {*b}) / len({*a, *b})

        want.append((i, len(text), hashlib.sha256(edit(text, following).encode()).hexdigest(), near(own, edited), near(own, after)))
    got = spot_signatures.likeness_in_order(docs, edit).collect()
    got = [(r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in got]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert spot_signatures.likeness_in_order(docs.limit(0), edit).count() == 0
    assert spot_signatures.likeness_in_order(docs.filter("doc_id = 7"), edit).first().near_next == 1


def test_long_words_and_texts_stay_whole(monkeypatch):
    from panelwright.llm import bytehash

    # Made-up texts with words longer than a small block.
    rng = random.Random(6)
    long = ["".join(rng.choices("abcde", k=700)) for _ in range(3)]
    texts = pa.array([f"{long[0]} b {long[1]}. c! d {long[2]}", " . ".join(["a bcd efg."] * 90), None, "x" * 900, "", " ".join(long)])

    def results():
        words = [(h.tolist(), c.tolist()) for _, h, c in bytehash.word_hashes(texts)]
        sets = [s.tolist() for s in jaccard_join.Likeness(3, 90).sets(texts)]
        return sum((w for w, _ in words), []), sum((c for _, c in words), []), sets, [s.tolist() for s in spot_signatures.spot_sets(texts)]

    whole = results()
    assert whole[1] == [6, 359, 0, 1, 0, 3] and len(whole[2][0]) == 4
    monkeypatch.setattr(bytehash, "BLOCK_BYTES", 64)
    assert len(list(bytehash.text_pieces(texts, bytehash.WHITE_SPACE))) > 20
    assert results() == whole


def test_pieces_of_a_text_count_as_one(monkeypatch):
    from panelwright.llm import bytehash

    rng = random.Random(9)  # made-up sentences
    texts = [" ".join("".join(rng.choices("abc. !", k=6)) for _ in range(n)) for n in (300, 1, 40, 200)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([1, 0, 0, 1])], ["text", "toxic"])
    model_slots = np.arange(0, 1 << toxicity.SLOT_BITS, 300)[:toxicity.FEATURES]

    def seen():
        hits = []
        for row, data, offsets in bytehash.text_pieces(batch.column("text"), toxicity._ENDS, toxicity.GRAM - 1):
            sentences, (of, _, feature) = toxicity._hits(data, offsets, toxicity._lookup(model_slots))
            hits += [(row + r, f) for r, f in zip(of.tolist(), feature.tolist())] + [(row + k, -n) for k, n in enumerate(sentences.tolist())]
        counts = next(toxicity._gram_counts(iter([batch]))).to_pydict()
        sums = Counter()
        for row, f in hits:
            sums[row, min(f, -1) if f < 0 else f] += 1 if f >= 0 else 0
        return counts, {k: v for k, v in sums.items() if v}, [sum(-f for r, f in hits if r == row and f < 0) for row in range(4)]

    whole = seen()
    monkeypatch.setattr(bytehash, "BLOCK_BYTES", 50)
    assert seen() == whole


@pytest.mark.parametrize("name", ["score", "worst_sentence", "whole", "last_turn", "hit_id", "hit_spans", "copy_id", "mix_pass", "_times", "tokens"])
def test_stages_keep_columns_of_any_name(spark, name):
    # Made-up documents that already have a column named like an operator's own.
    docs = spark.createDataFrame([(k, f"w{k} x{k} y{k} z{k} v{k}", "s", f"kept {k}") for k in range(20)],
                                 f"doc_id long, text string, source string, `{name}` string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "w3 x3 y3 z3 v3")], "item_id long, text string")
    for result, rows in ((toxicity.drop_toxic(docs, labels), 20), (jaccard_join.one_of_each(docs), 20),
                         (decontaminate.drop_contaminated(docs, benchmark), 19), (decontaminate.cut_passages(docs, benchmark), 20),
                         (mixing.mix(docs), 20)):
        assert result.columns[:3] == docs.columns[:3] and name in result.columns
        assert result.count() == rows
        if name != "mix_pass":
            assert all(r[name] == f"kept {r.doc_id}" for r in result.collect())
