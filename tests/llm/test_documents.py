"""Operators on documents against brute force, exact round trips and held-out accuracy."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import benchmark_leaks, near_duplicates, packing, pretokens, quality, repeats, token_counts
from tests.llm.samples import documents, odd_documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_text(rows):
    return sorted(rows, key=repr)


def words(text):
    return (text or "").encode().lower().split()


def shingles(text, width):
    own = words(text)
    return {tuple(own[k : k + width]) for k in range(len(own) - width + 1)} or ({tuple(own)} if own else set())


def copy_groups(rows, width):
    """Each row's id, set size and component, from comparing all pairs."""
    sets, root = [(i, shingles(t, width)) for i, t in rows], {i: i for i, _ in rows}
    near = [(i, j) for i, a in sets for j, b in sets if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in rows:
        before = dict(root)
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return by_text((i, len(s), root[i]) for i, s in sets)


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_brute_force(spark, width):
    got = near_duplicates.near_duplicates(documents(spark), width).collect()
    assert by_text((r.doc_id, r.n_shingles, r.component_id) for r in got) == copy_groups(odd_documents(), width)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_copies_with_shared_edits_match_brute_force(spark):
    """Copies of one text around the limit: many share edits, few are near enough."""
    rng, base = random.Random(8), prose(4, 120).split(" ")
    rows = []
    for k in range(240):
        text = list(base)
        for at in rng.sample(range(0, 120, 6), rng.randint(1, 6)):
            text[at] = rng.choice(["red", "blue"])
        rows.append((k, " ".join(text)))
    want = copy_groups(rows, 4)
    assert 10 < len({component for *_, component in want}) < 230
    got = near_duplicates.near_duplicates(documents(spark, rows), 4).collect()
    assert by_text((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_links_across_two_leaders_are_found(spark):
    """A chain in which neighbours are near but the ends aren't."""
    stream = prose(3, 400).split(" ")
    rows = [(k, " ".join(stream[8 * k : 8 * k + 300])) for k in range(8)]
    first, last = shingles(rows[0][1], 4), shingles(rows[7][1], 4)
    assert len(first & last) < 0.8 * len(first | last)
    got = near_duplicates.near_duplicates(documents(spark, rows), 4).collect()
    assert {r.component_id for r in got} == {0}


def test_token_counts_are_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = token_counts.count_tokens(documents(spark), TOKENIZER, limit=100, table_entries=16).collect()
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_documents()]
    assert by_text((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == by_text(expected)
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_packing_places_every_token_once(spark):
    tokenizer, size = Tokenizer.from_file(TOKENIZER), 256
    rows = packing.pack_documents(documents(spark), TOKENIZER, size).collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in odd_documents()]
    pieces = Counter()
    for (doc_id, _), own in zip(odd_documents(), ids):
        for start in range(0, len(own), size):
            part = own[start : start + size]
            pieces[doc_id, start, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)), len(own)] += 1
    assert pieces == Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= size and set(ends) == set(range(len(ends)))


def test_patterns_hold_the_histogram():
    histogram = {100: 7, 60: 9, 40: 30, 33: 5, 1: 1000}
    held = Counter()
    for pattern, count in packing.packing_patterns(histogram, 100):
        assert sum(pattern) <= 100 and count > 0
        for length in pattern:
            held[length] += count
    assert held == histogram


@pytest.mark.parametrize("step", [1, 2])
def test_quality_is_learnt_from_positives(spark, step):
    """Invented labels of all or half of the texts: those with signs behind their words are bad."""
    rows = [(k, prose(k, 80) if k % 3 else prose(k, 80).replace(" ", "*** ")) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), None) for k in range(0, 400, step)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(documents(spark, rows + odd_documents()[-9:]), labels)
    assert scored.count() == 409 and scored.where("score is null or score < 0 or score > 1").count() == 0
    new = scored.where(quality.held_out_ids()).where("doc_id >= 50").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in new) >= 0.95 * len(new)


def test_repeats_match_brute_force(spark):
    passage, least = prose(70, 60), 40
    rows = odd_documents()[:12] + [(50, prose(71, 10) + passage), (51, passage + prose(72, 10)), (52, None), (None, "é" * 60), (53, passage[:50] + "é" + passage[50:])]
    seen = Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[k : k + least] for k in range(len(data) - least + 1))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = {x for k in range(len(data) - least + 1) if seen[data[k : k + least]] > 1 for x in range(k, k + least)}
        expected.append((i, len(gone), len([x for x in gone if x - 1 not in gone]), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()))
    for large_group in (20_000, 1):
        got = repeats.cut_repeats(documents(spark, rows), least, large_group).collect()
        assert by_text((r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == by_text(expected)


def test_leaks_are_found_with_other_numbers_and_names(spark):
    """An invented question, told again with other names, numbers and units."""
    items = [(1, "Last week old Tom bought 12 apples and 7 pears for Anna while Tom waited at the market for 20 minutes."), (2, "Too short."), (3, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    again = "Said she: last week old Bob bought 1,250 apples and 9 pears for Lea while {} waited at the market for 5 hours."
    rows = [(1, items[0][1]), (2, again.format("Bob")), (3, again.format("Max")), (4, prose(4, 50)), (5, None), (6, ""), (None, items[0][1].upper()), (7, "apples and pears at the market for his sister")]
    docs = documents(spark, rows)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 1), (None, 1)}
    assert {r.doc_id for r in benchmark_leaks.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6, 7}


def test_leaks_are_found_when_new_numbers_coincide(spark):
    """An invented question with equal new numbers, and a copy of a long one with a number that it holds elsewhere."""
    short = "Last week old Tom bought {} apples and {} pears for his sister at the market near the river."
    long = f"{short.format(12, 7)} Then she gave some of them to her friends and kept the others in the kitchen until {{}} people came to eat."
    benchmark = spark.createDataFrame([(1, short.format(12, 7)), (2, long.format(30))], "item_id long, text string")
    docs = documents(spark, [(1, short.format(9, 9)), (2, long.format(7)), (3, prose(4, 50))])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_short_questions_are_found_with_other_numbers(spark):
    """Invented questions with few words between their numbers."""
    items = [(1, "What is 15 percent of 240 dollars?"), (2, "Add 3 4 5 and 6 7 8 and 9 10 11 and 12 13 14 and 15 16.")]
    texts = ["Try this: What is 20 percent of 50 euros? Think.", "what is 20 percent of 50 euros", "So what is 20 percent of 50 euros?", "What is 20 percent of 50 euros worth?", "Which is 20 percent of 50 euros?"]
    texts += ["Add 9 8 7 and 1 2 3 and 30 4 5 and 6 12 31 and 10 11.", "Add 9 8 7 and 1 2 3 and 30 4 5 and 6 12 31 and 10.", "Yes. So, what is 15 percent of 240 dollars then?"]
    found = benchmark_leaks.find_leaks(documents(spark, list(enumerate(texts))), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (5, 2), (7, 1)}


def test_different_texts_with_one_id_all_stay(spark):
    import corpus_pipeline

    copied, lone, other = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, copied), (2, copied), (2, lone), (2, lone), (2, other), (3, other), (None, copied), (4, None)]
    kept = corpus_pipeline.keep_one_of_copies(spark, documents(spark, rows), "").collect()
    assert by_text((r.doc_id, r.text) for r in kept) == by_text([(1, copied), (2, lone), (2, other), (None, copied), (4, None)])


def test_pipeline_on_odd_documents(spark, odd_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.count() > 0 and packed.where("length < 1 or length > 2048").count() == 0


def test_full_caches_give_the_tokenizers_own_ids(monkeypatch):
    """Texts hold two words of a regular pattern that simple hashes confuse, and more pre-tokens than the cache keeps."""
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 64)
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    texts = [f"{a} {b}", b, "", " ", *(prose(k, 300) for k in range(6)), prose(0, 300), *(t for _, t in odd_documents() if t)]
    cache, tokenizer = pretokens.PreTokenCache(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text in texts:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        ids, _ = cache.token_ids(data, np.array([0, len(data)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
