"""Corpus operators on small tables, against brute force or public libraries.

All texts are made up for the tests. The tables have nulls, empty texts, repeated
rows and columns whose names clash with those that the operators add.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import (
    benchmark_overlap,
    byte_bpe,
    components,
    language,
    licenses,
    quality,
    repeats,
    search,
    simhash,
    token_counts,
    url_rules,
)
from encore.llm.texts import share, tokenizer_file

SYLLABLES = ["ka", "ro", "mi", "ten", "sul", "ver", "bo", "lan", "dri", "op", "ush", "ine"]
ODD = [None, "", " \n\t", "a", "ä ß 漢字 🙂", "word " * 3000]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, texts, extra="string"):
    """Documents with a column ``n_tokens`` and others that clash with added ones."""
    rows = [(i, text, "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, fingerprint string, labels string")


def test_components_match_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)]
    links += [(None, 3), (7, 7)]
    found = dict(components.connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    near = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in near:
        reached, todo = {start}, [start]
        while todo:
            todo += (new := near[todo.pop()] - reached)
            reached |= new
        assert found.get(start, start) == min(reached)


def test_components_of_nothing(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.choice([1, 5, 80, 400])) for _ in range(60)]
    texts += [t + " end" for t in texts[:30]] + texts[:5] + [texts[2].upper()] + ODD
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_trie_join_finds_all_pairs_of_a_dense_group():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (900, 3)).astype(np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(0xDEADBEEF))
    i, j = simhash.trie_pairs(values, np.array([0]), np.array([len(values)]), 4)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    expected = {(a, b) for a, b in zip(*np.nonzero(apart <= 4), strict=True) if a < b}
    assert {tuple(sorted(pair)) for pair in zip(i.tolist(), j.tolist(), strict=True)} == expected
    assert len(i) == len(expected)


def test_near_links_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", 16)
    monkeypatch.setattr(simhash, "TILE", 8)
    rows = [(i, i) for i in range(128)]  # small numbers: chains of single-bit steps
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 1)
    found = components.connected_components(links, "a", "b")
    assert found.where("component = 0").count() == 127


@needs_tokenizers
def test_bpe_matches_library_and_decodes(spark):
    import tiktoken
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("ab'sdt \n019é漢🙂\x85\x1c.!A", k=rng.randrange(80))) for _ in range(300)]
    ranks = share(spark, file)
    ids = byte_bpe.add_token_ids(table(spark, texts), ranks)
    for row in ids.withColumn("back", byte_bpe.decoder(ranks)(F.col("token_ids"))).collect():
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(row.token_ids)
        assert bytes(row.back).decode() == (texts[row.doc_id] or "")


@needs_tokenizers
def test_token_counts_match_library(spark):
    from tokenizers import Tokenizer
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(file.decode())
    rng = random.Random(5)
    parts = ["a", "'s", " ", "  ", "\n", "9", "é", "漢", "🙂", ".", "the", "<|endoftext|>", "<|end", "\x85", "²"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(300)]
    for chunk in (3, 1 << 16):
        for row in token_counts.add_token_counts(table(spark, texts), share(spark, file), chunk_chars=chunk).collect():
            assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_license_phrases_and_notices(spark):
    texts = ODD + ["The MIT  License, MIT-license!", "See the GNU General Public License.",
                   "Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that these conditions are met", "free of charge"]
    rows = {texts[r.doc_id]: r for r in licenses.add_licenses(table(spark, texts)).collect()}
    both = rows[texts[6]]
    assert (both.n_words, both.n_base, both.first_word, both.last_word, both.labels) == (5, 2, 1, 3, "mit")
    assert (rows[texts[7]].base_labels, rows[texts[7]].score) == ("gpl", 1.0)
    assert (rows[texts[8]].base_labels, rows[texts[8]].labels) == ("", "bsd")
    assert 0.6 <= rows[texts[8]].score < 1
    assert (rows["free of charge"].labels, rows["free of charge"].score) == ("", 0.0)
    assert (rows[None].n_words, rows[None].first_word, rows[""].labels) == (0, None, "")


def test_url_rules(spark):
    urls = ["https://A.example.ORG/es/1?x=/en", "http://www.org", "http://x.org/", "http://x.org/en/1", "x.org/",
            None, "", "http://shop.example.org/en/12", "http://myexample.org/es/1", "ftp://b.com/de/#a/b"]
    urls += [f"http://a{i}.example.org/es/{i}" for i in range(30)] + ["http://b.net/es/7", "http://b.net/xx/7"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages, min_support=0.05).collect()}
    assert len(rows) == len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("www.org", "", None)
    assert [rows[i].rule for i in (2, 3, 4, 5, 6)] == ["org/", "org/", None, None, None]
    assert (rows[5].host, rows[5].path) == ("", "")
    assert [rows[i].rule for i in (7, 8, 9)] == ["example.org/en/1", "org/", "com/de/"]
    assert (rows[40].rule, rows[40].verdict, rows[41].verdict) == (None, "block", "allow")


def test_search_matches_full_scoring(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.choice([3, 30, 300])) for _ in range(250)]
    texts += texts[:20] + ODD
    docs = table(spark, texts).repartition(3)
    found = {}
    for row in search.more_like_these(docs, docs.where("doc_id % 10 = 0"), k=5).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.doc_id, row.score))
    bags = [Counter(re.findall(r"[^\W_]+", (t or "").lower())) for t in texts]
    n, mean = len(texts), sum(map(lambda b: b.total(), bags)) / len(texts)
    df = Counter(term for bag in bags for term in bag)
    for query in range(0, len(texts), 10):
        scores = []
        for doc, bag in enumerate(bags):
            score = sum(np.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * bag[t] * 2.2
                        / (bag[t] + 1.2 * (0.25 + 0.75 * bag.total() / mean)) for t in sorted(bags[query]) if t in bag)
            if score:
                scores.append((-round(score, 9), doc))
        expected = [(i, doc) for i, (_, doc) in enumerate(sorted(scores)[:5], 1)]
        assert [(rank, doc) for rank, doc, _ in sorted(found.get(query, []))] == expected


def test_shard_matches_full_scoring_on_long_lists(monkeypatch):
    monkeypatch.setattr(search, "FIRST_BLOCKS", 2)
    rng = random.Random(14)
    for _ in range(200):
        lists = [{doc: rng.choice([0.5, 1.0, rng.random() ** 4 * 9]) for doc in rng.sample(range(900), rng.randint(1, 500))}
                 for _ in range(rng.randint(1, 30))]
        scores = Counter()
        for postings in lists:
            scores.update(postings)
        expected = sorted(scores, key=lambda doc: (-round(scores[doc], 9), doc))[:7]
        shard = search.Shard([], {}, np.zeros(0), 0, 1.0)
        rows = [(term, doc, score) for term, postings in enumerate(lists) for doc, score in postings.items()]
        shard.fill(900, *map(np.array, zip(*rows, strict=True)), len(lists), rng.randint(0, len(lists)))
        found = zip(*shard.top_documents(np.arange(len(lists)), 7), strict=True)
        assert [doc for doc, _ in sorted(found, key=lambda x: (-round(x[1], 9), x[0]))][:7] == expected


def test_blocks_below_the_list_are_not_visited(monkeypatch):
    monkeypatch.setattr(search, "FIRST_BLOCKS", 1)
    shard, visited = search.Shard([], {}, np.zeros(0), 0, 1.0), []
    docs = np.arange(6400)
    shard.fill(6400, np.repeat([0, 1], 6400), np.tile(docs, 2), np.tile(1.0 / (1 + docs // search.BLOCK_DOCS), 2), 2, 0)
    add = shard.add_common
    monkeypatch.setattr(shard, "add_common", lambda docs, *rest: visited.append(len(docs)) or add(docs, *rest))
    found, scores = shard.top_documents(np.array([0, 1]), 10)
    assert sorted(found) == list(range(search.BLOCK_DOCS)) and set(scores) == {2.0}
    assert visited == [search.BLOCK_DOCS]


def test_estimates_leave_few_documents_to_score_in_full(monkeypatch):
    rng = np.random.default_rng(16)
    shard, scored = search.Shard([], {}, np.zeros(0), 0, 1.0), []
    scores = rng.random((40, 6400))
    shard.fill(6400, np.repeat(np.arange(40), 6400), np.tile(np.arange(6400), 40), scores.ravel(), 40, 10)
    add = shard.add_common
    monkeypatch.setattr(shard, "add_common", lambda docs, *rest: scored.append(len(docs)) or add(docs, *rest))
    queries = [np.flatnonzero(rng.random(40) < 0.7) for _ in range(20)]
    for terms, estimate in zip(queries, shard.estimates(queries), strict=True):
        found, _ = shard.top_documents(terms, 10, estimate=estimate)
        assert set(found) == set(np.argsort(-scores[terms].sum(axis=0))[:10])
    assert sum(scored) <= 20 * 12


def test_search_in_several_passes(spark):
    rng = random.Random(15)
    docs = table(spark, [prose(rng, 60) for _ in range(80)])
    counts = search.document_counts(docs)
    queries = search.query_terms(docs, counts)
    whole, parts = (sorted(search.search(docs, queries, 80, 4800, block_words=size).collect()) for size in (10**6, 2500))
    assert len(whole) == 800 and whole == parts


def test_repeated_passages(spark):
    rng = random.Random(7)
    shared = prose(rng, 60)
    texts = [prose(rng, 200) for _ in range(20)] + ODD
    clean = texts[5]
    for i in (1, 3, 4):
        words = texts[i].split()
        texts[i] = " ".join(words[:i * 30]) + f"\n{shared}  " + " ".join(words[i * 30:])
    places = repeats.repeated_passages(table(spark, texts)).collect()
    assert {p.doc_id for p in places} == {1, 3, 4}
    assert {p.doc_id for p in places if p.is_first} == {1}
    for place in places:
        words = (texts[place.doc_id] or "").split()[place.first_word:place.first_word + place.n_words]
        assert " ".join(words) in shared
    cut = {r.doc_id: r.text for r in repeats.drop_repeated_passages(table(spark, texts)).collect()}
    assert len(cut) == len(texts)
    assert shared in cut[1] and cut[5] == clean and cut[20] is None and cut[21] == ""
    middle = " ".join(shared.split()[20:40])
    assert middle not in cut[3] and middle not in cut[4]


def test_chunks_survive_insertions():
    words = repeats.word_hashes(prose(random.Random(8), 400))
    longer = np.concatenate([repeats.word_hashes("new words here"), words])
    before, after = (set(repeats.chunk_digests(w, repeats.borders(w, 11))) for w in (words, longer))
    assert len(before) > 40 and len(after - before) <= 3


@pytest.mark.parametrize("min_words", [5, 16, 45])
def test_repeated_passages_match_all_stretches(spark, min_words):
    rng = random.Random(19)
    parts = [prose(rng, rng.choice([3, 9, 20, 46, 70])) for _ in range(25)] + ["to and fro " * 30, "and " * 80, "漢字仮名交じり文" * 9]
    texts = [" ".join(rng.choices(parts, k=6)) + prose(rng, 5) for _ in range(40)] + ODD
    places = {}
    for i, text in enumerate(texts):
        words = re.findall("[漢字仮名交じり文]|[^ \n\t漢字仮名交じり文]+", text or "")
        for at in range(len(words) - min_words + 1):
            places.setdefault(tuple(words[at:at + min_words]), set()).add((i, at))
    expected = {(i, at, min(same)[0]) for same in places.values() if len({i for i, _ in same}) > 1 for i, at in same}
    found = repeats.repeated_passages(table(spark, texts).repartition(3), min_words=min_words).collect()
    assert {(p.doc_id, at, p.first_doc_id) for p in found
            for at in range(p.first_word, p.first_word + p.n_words - min_words + 1)} == expected


def test_repeated_words_are_a_passage(spark):
    rng = random.Random(16)
    ends = [prose(rng, 40) for _ in range(8)]
    times = [("and ", 60), ("and ", 150), ("to and fro, ", 20), ("to and fro, ", 50)]
    texts = [f"{ends[2 * i]} {words * n}{ends[2 * i + 1]}" for i, (words, n) in enumerate(times)]
    found = {p.doc_id: (p.first_word, p.n_words, p.first_doc_id) for p in repeats.repeated_passages(table(spark, texts)).collect()}
    assert found == {0: (40, 60, 0), 1: (40, 150, 0), 2: (40, 60, 2), 3: (40, 150, 2)}


def test_repeated_passages_are_cut_to_the_word(spark):
    rng = random.Random(17)
    shared, ends = prose(rng, 51), [prose(rng, 40) for _ in range(6)]
    texts = [f"{ends[i]} {shared} {ends[i + 3]}" for i in range(3)]
    cut = {r.doc_id: r.text for r in repeats.drop_repeated_passages(table(spark, texts)).collect()}
    assert cut == {0: texts[0], 1: f"{ends[1]} {ends[4]}", 2: f"{ends[2]} {ends[5]}"}


def test_short_lines_of_different_documents_are_no_passage(spark):
    rng = random.Random(18)
    texts = []
    for i in range(300):
        one, other = prose(rng, 15), prose(rng, 15)
        texts += [f"{one} {i} {prose(rng, 30)}", f"{prose(rng, 30)} {i} {other}", f"{one} {other}"]
    assert repeats.repeated_passages(table(spark, texts)).count() == 0


@needs_tokenizers
def test_language_of_held_out_texts(spark):
    rng = random.Random(9)
    sounds = {"aa": ["ka", "ro", "mi", "lu"], "bb": ["sch", "ung", "ein", "ver"]}
    rows = [("".join(" " * (rng.random() < 0.4) + rng.choice(sounds[lang]) for _ in range(40)), lang)
            for lang in sounds for _ in range(60)]
    rng.shuffle(rows)
    model = language.learn_languages(
        spark.createDataFrame(rows[:60] + [(None, "aa"), ("x", None)], "text string, lang string"),
        tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = [text for text, _ in rows[60:]] + [None, "", "12 !?"]
    found = {r.doc_id: r for r in language.add_language(table(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(60)] == [lang for _, lang in rows[60:]]
    assert [(found[i].lang_pred, found[i].lang_score) for i in (60, 61, 62)] == [("und", 0.0)] * 3


def test_word_probability_sums_all_ways_to_cut():
    model = language.PieceModel(["x"], ["a", "b", "ab"], np.array([[0.5], [0.2], [0.3]]))
    assert np.allclose(np.exp(model.log_probabilities(["ab", "aba", "a"])),
                       [[0.5 * 0.2 + 0.3], [(0.5 * 0.2 + 0.3) * 0.5], [0.5]])
    assert np.isclose(model.expected_pieces(["ab"], np.ones(1), 0)[2], 0.3 / 0.4)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(10)
    good = [prose(rng, 150).capitalize() + "." for _ in range(80)]
    bad = [" ".join(f"{w}###" for w in prose(rng, 150).split()) for _ in range(80)]
    texts = [t for pair in zip(good, bad, strict=True) for t in pair] + ODD
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(None, 1), (3000, 0), (101, None)],
                                   "doc_id long, quality int")
    docs = table(spark, texts)
    scores = {r.doc_id: r.quality_score for r in quality.add_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(100, 160))
    assert all(0 <= s <= 1 for s in scores.values())


def test_attention_gradient():
    rng = np.random.default_rng(11)
    model = quality.fit([], np.zeros(0))
    x, doc, y = rng.random((5, quality.KINDS ** 2 + 2)), np.array([0, 0, 1, 1, 1]), np.array([1.0, 0.0])
    model.c += rng.normal(size=quality.HIDDEN)

    def loss() -> float:
        p = model.forward(x, doc, 2)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for part, slope in zip(vars(model).values(), model.gradient(x, doc, y), strict=True):
        at = tuple(rng.integers(0, n) for n in part.shape)
        part[at] += 1e-6
        high = loss()
        part[at] -= 2e-6
        assert np.isclose((high - loss()) / 2e-6, slope[at], atol=1e-6)
        part[at] += 1e-6


def test_benchmark_items_with_edits(spark):
    rng = random.Random(12)
    items = [prose(rng, 40) for _ in range(6)]
    edited = items[2].split()
    edited[7], edited[20] = "xx", edited[20] + "s"
    around = [prose(rng, 100) for _ in range(9)]
    texts = around + ODD + [f"{around[0]}\n{items[1].upper()}! {around[1]}", items[3].replace(" ", ",\n"),
                            f"{around[2]} {' '.join(edited)}", f"{around[3]} {items[4][:len(items[4]) // 2]}"]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlap.benchmark_overlaps(table(spark, texts), benchmark).collect()}
    assert set(found) == {(15, 1), (16, 3), (17, 2)}
    assert found[15, 1].edits == 0 and texts[15][found[15, 1].start:found[15, 1].end] == items[1].upper()
    assert 0 < found[17, 2].edits <= 12
    kept = benchmark_overlap.drop_contaminated(table(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(15), 18]


def test_empty_tables(spark):
    docs, benchmark = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (simhash.near_duplicate_groups(docs), repeats.repeated_passages(docs), licenses.add_licenses(docs),
                   search.more_like_these(docs, docs), benchmark_overlap.benchmark_overlaps(docs, benchmark),
                   url_rules.judge_urls(pages)):
        assert result.count() == 0
    full = table(spark, ["some text"])
    assert benchmark_overlap.benchmark_overlaps(full, benchmark).count() == 0
    model = quality.learn_quality(full, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.add_quality(full, model).first().quality_score == 0.5


def test_rows_without_id_or_repeated(spark):
    text = prose(random.Random(13), 100)
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text)], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == {2}
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()) == ["2", "None"]
    assert {r.doc_id for r in repeats.repeated_passages(docs).collect()} == {2, 4}
    assert search.more_like_these(docs, docs.where(F.col("doc_id") == 2)).count() >= 2
