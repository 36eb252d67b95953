"""Each text operator against a plain restatement of what it computes, on small built rows."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from mkopo.llm import exact_duplicates, fingerprints, html_text, licenses, near_duplicates, packing, pieces, quality, url_filter, warc
from mkopo.llm.documents import keep_documents
from mkopo.llm.graph import components

SCHEMA = "doc_id long, text string, n_shingles string, digest int"
SENTENCE = "the quick brown fox jumps over the lazy dog while seven other animals watch it from a small hill near the old river"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, nulls, blanks and a long one; two columns clash with results."""
    words = SENTENCE.split()
    texts = [
        SENTENCE, SENTENCE, " ".join([*words[:-1], "lake"]), " ".join(words[::-1]), None, "", " \n ", "one", "one", "One two",
        " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(100, 3000)), "  two  spaces ▁ and\n\n é執 \x0b end ",
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts, 10)] + [(None, SENTENCE, None, None), (10, SENTENCE, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_all_pairs_comparison(docs, n):
    texts = {r.doc_id: shingles(r.text, n) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in texts}
    for _ in texts:
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, n).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (len(texts[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("n", [2, 5])
def test_short_texts_with_one_more_word_are_near_duplicates(spark, n):
    words = SENTENCE.split()
    # for each number of shingles from 4 to 9, a text of its own words and the same text plus one word
    texts = [" ".join(f"{w}{size}" for w in words[: size + n - 1 + more]) for size in range(4, 10) for more in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), n)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i in range(12)}


def test_strays_in_blocks_find_the_same_groups(docs, monkeypatch):
    expected = sorted(near_duplicates.near_duplicates(docs, 2).collect(), key=str)
    monkeypatch.setattr(near_duplicates, "FEW", 1)
    assert sorted(near_duplicates.near_duplicates(docs, 2).collect(), key=str) == expected


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (50, 60), (7, 7)], "x long, y long")
    assert dict(components(links).collect()) == {i: 1 for i in range(2, 31)} | {50: 40, 60: 40}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, keep):
    rows = docs.collect()
    for row in exact_duplicates.exact_duplicates(docs, keep).collect():
        same = [r.doc_id for r in rows if hashlib.sha256((r.text or "").encode()).hexdigest() == row.text_sha256]
        best = (min if keep == "smallest" else max)(i for i in same if i is not None)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(same), row.doc_id == best)


def test_keeping_documents_keeps_columns_and_one_of_repeated_rows(docs):
    kept = keep_documents(docs, exact_duplicates.exact_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [10, 12, 13, 14, 16, 17, 19, 20, 21, 22]


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in pieces.encode_and_decode(docs, tokenizer("piece_bpe_32k.model")).collect():
        ids = library.encode(texts[row.doc_id])
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    unique = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    cut = packing.cut_documents(unique, tokenizer("byte_bpe_50k.json"), window=64, with_ids=True)
    rows = packing.pack(cut, 64).toPandas()
    for r in unique.collect():
        ids = np.concatenate(rows[rows.doc_id == r.doc_id].sort_values("start")["ids"].to_list()).tolist()
        assert ids == [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64


def test_packed_sequences_have_their_tokens(spark, docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    packed = {(r.doc_id, r.start): r.ids for r in corpus_pipeline.pack_sequences(spark, docs.filter("doc_id = 12"), "").collect()}
    assert packed == {(12, 0): [*library.encode(docs.filter("doc_id = 12").first().text, add_special_tokens=False).ids, 0]}


def test_added_tokens_in_a_text_get_their_own_ids():
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        ours = packing.ByteTokenizer(file.read())
    # made-up texts with the name of a special token in them
    for text in ["one <|endoftext|> two  three", "<|endoftext|>", "a<|endoftext|><|endoftext|>b \n", " <|endoftext| >", "  x <|endoftext|>"]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_uses_each_length_as_often_as_it_occurs():
    counts = {length: (length * 37) % 90 for length in range(1, 257)}
    plan = packing.plan_windows(counts, 256)
    used = np.bincount([x for lengths, n in plan for x in lengths * n], minlength=257)
    assert used.tolist() == [counts.get(i, 0) for i in range(257)]
    assert sum(sum(p) * n for p, n in plan) > 0.99 * 256 * sum(n for _, n in plan)


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é" + "x" * 200
    rows = [(1, "http://a/", big), (2, None, big), (3, "http://b/\nX: y", "short"), (4, "u", "short"), (5, "v", None), (-6, "w", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(warc.plan_records(pages), str(tmp_path))
    found = {r.page_id: r for r in warc.read_archives(archives, str(tmp_path)).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: -6, 2: -6, 3: None, 4: None, 5: None, -6: None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload == (payload if row.record_type == "response" else None)


def test_main_text():
    article = "<h1>Title</h1><p>First &amp; long\n paragraph of the story that people came to read.<p>So."
    around = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>{}<div id="comments"><p>Nice!</div><footer>&copy; us</footer>'
    expected = "Title\nFirst & long paragraph of the story that people came to read.\nSo."
    for inside in ("<article>{}</article>", "<div class=content>{}</div>"):
        assert html_text.main_text(around.format(inside.format(article))) == expected
    assert html_text.main_text(None) == html_text.main_text("<script>var a = 1;") == ""


def test_main_text_goes_on_after_icons_and_has_formulas():
    page = '<article><p>Before <svg class="i"/>the icon.<math/><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>, stop.<svg><text>no</text></svg></article>'
    assert html_text.main_text(page) == "Before the icon.\nIf x=1, stop."


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">Other</div></div>',
        '<div class="widget"><article>{}</article></div><div id="comments"><article>Nice!</article></div>',
        '<div class="layout has-sidebar">{}<div class="sidebar">Other</div></div>',
        '<main><div class="has-sidebar">{}</div><div id="comments"><p>Nice!</div></main>',
    ],
)
def test_names_around_and_in_the_article_hide_nothing(page):
    article = '<h1>Title</h1><p>The story that people came to read.</p><h2 id="social-media">Social media</h2><section id="social-media-2"><p>More of it.</p></section>'
    assert html_text.main_text(page.format(article)) == "Title\nThe story that people came to read.\nSocial media\nMore of it."


@pytest.mark.parametrize("part", ["<p>{}</p>", "<div>{}</div>", "<section><p>{}</p></section>", "{}<br>"])
def test_main_text_goes_on_after_a_gap_in_the_same_element(part):
    links = '<p><a href="/">Other story</a></p>' * 4
    texts = ["word " * 300 + "a", "word " * 300 + "b", "The end."]
    first, second, end = map(part.format, texts)
    page = f"<div><p>Elsewhere.</p></div>{links}<div>{first}{second}{links}{end}</div>{links}<div><p>Elsewhere.</p></div>"
    assert html_text.main_text(page) == "\n".join(texts)


def test_fingerprints_recover_what_differs(spark):
    rows = [(1, [1, 2, 3], [2, 3, 4]), (2, [], []), (3, list(range(500)), list(range(100, 900))), (4, [7], [7])]
    pairs = spark.createDataFrame(rows, "pair int, a array<long>, b array<long>")
    assert dict(fingerprints.differing(pairs).collect()) == {i: len(set(a) ^ set(b)) for i, a, b in rows}


def test_licenses(spark, docs):
    model = licenses.fit_licenses(spark, docs)
    texts = ["Hello.\nReleased under the MIT License.", "My driving license is new.", None, "Licensed under CC BY-NC 4.0."]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert sorted((r.doc_id, r.position, r.family) for r in found.collect()) == [(0, 1, "mit"), (3, 0, "cc-by-nc")]


def test_wrapped_licenses(spark, docs):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or"""
    narrow = "\n".join(mit.replace("\n", " ").split(" ")[:22])
    texts = [f"A tool.\n\n{mit}", bsd, f"{gpl}\n\n{mit}", narrow, f"{mit}\nReleased under the MIT License."]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.fit_licenses(spark, docs))
    assert sorted((r.doc_id, r.position, r.family) for r in found.collect()) == [
        (0, 2, "mit"), (1, 0, "bsd"), (2, 0, "gpl"), (2, 4, "mit"), (3, 0, "mit"), (4, 0, "mit"), (4, 3, "mit"),
    ]


def test_licenses_with_words_added_or_missing(spark, docs):
    # made-up notices: one without the word "license", one stretched by a long remark
    remark = " ".join(["(see the annex)"] * 20)
    stretched = f"Redistribution and use in source and binary forms,\n{remark}\nwith or without modification, are permitted provided\nthat the following conditions are met"
    texts = ["Released under the BSD 3-Clause terms", stretched]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.fit_licenses(spark, docs))
    assert sorted((r.doc_id, r.position, r.family) for r in found.collect()) == [(0, 0, "bsd"), (1, 0, "bsd")]


def test_quality_on_held_out_documents(spark, small_dir):
    docs, labels = spark.read.parquet(f"{small_dir}/documents.parquet"), spark.read.parquet(f"{small_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels)
    scored = docs.join(labels, "doc_id").filter(quality.held_out()).select("quality", quality.quality_score(docs, model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.quality == 1) for r in scored]) > 0.9
    assert 0 < model.score(None) == model.score("") < 1


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1", "http://m.example.com/en/", "http://a.com/x?y", "http://b.net/es/#t", "x", None, "http://notcom/", "http://bad-host.org/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    teach = spark.createDataFrame([(100 + i, f"http://{'bad' if i % 2 else 'good'}-{i}.org/q") for i in range(40)], pages.schema)
    labels = spark.createDataFrame([(100 + i, bool(i % 2)) for i in range(40)], "page_id long, unwanted boolean")
    judged = url_filter.filter_urls(pages.union(teach), ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"], labels)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/", "example.com/en/", "block"),
        ("a.com", "/x", "com/", "allow"),
        ("b.net", "/es/", "net/es/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("notcom", "/", None, "allow"),
        ("bad-host.org", "/q", None, "block"),
    ]


def test_empty_tables(spark, empty):
    assert near_duplicates.near_duplicates(empty).isEmpty()
    assert exact_duplicates.exact_duplicates(empty).isEmpty()
    assert packing.pack(packing.cut_documents(empty, tokenizer("byte_bpe_50k.json"))).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(warc.plan_records(pages), "/nowhere").isEmpty()
    labels = spark.createDataFrame([], "doc_id long, page_id long, quality int, unwanted boolean")
    assert url_filter.filter_urls(pages, ["com/"], [], labels).isEmpty()
    assert quality.fit_quality(empty, labels).score("any text") == 0.5
