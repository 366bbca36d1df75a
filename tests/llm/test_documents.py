"""Corpus operators on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import exact_dedup, fingerprints, html_extraction, line_dedup, mixing, near_dedup, packing, personal_data, toxicity
from spendlens.llm.tokens import TokenEncoder


def test_exact_groups(odd_documents):
    rows = odd_documents.collect()
    sizes = Counter(r.text or "" for r in rows)
    for weak in (None, lambda text: F.lit(b"one key")):  # all texts may share a key
        found = exact_dedup.exact_groups(odd_documents, "largest", *([weak] if weak else []))
        got = Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found.collect())
        keep = {t: max((r.doc_id for r in rows if (r.text or "") == t and r.doc_id is not None), default=None) for t in sizes}
        want = Counter((r.doc_id, keep[r.text or ""], sizes[r.text or ""], hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows)
        assert got == want


def test_exact_copies_leave_one_row(odd_documents, no_documents):
    kept = exact_dedup.drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, 6, 7, 8, 9, None])
    assert exact_dedup.drop_exact_copies(no_documents).count() == 0


def test_copies_with_missing_or_shared_ids(spark):
    rows = [(3, "B"), (7, "A"), (7, "B"), (None, "C"), (None, "D"), (5, "D"), (None, "C"), (4, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, exact_dedup.drop_exact_copies(docs).collect()))
    assert kept == Counter([(3, "B"), (7, "A"), (None, "C"), (5, "D"), (4, "")])


def test_mixing_keeps_columns_named_like_its_own_terms(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "repeat('word ', 9) AS text", "id AS budget", "id AS before", "id AS blocks", "id AS tokens", "id AS share")
    mixed = mixing.mix_sources(docs, max_repeats=2.0).collect()
    assert {r.doc_id for r in mixed} == set(range(40))
    assert all(r.doc_id == r.budget == r.before == r.blocks == r.tokens == r.share for r in mixed)


def test_addresses_with_very_many_zeros():
    zeros = "0" * 5_000
    assert personal_data.strict_spans(f"10.{zeros}7.3.4") == [(0, 1, 5_008)]
    assert not personal_data.strict_spans(f"10.{zeros}700.3.4")


def test_many_spans_are_told_apart_like_by_comparing_all():
    draw = np.random.default_rng(2)
    for _ in range(20):
        spans = [(int(a), 0, int(a + n)) for a, n in zip(draw.integers(0, 400, 30), draw.integers(1, 30, 30))]
        taken, kept, apart = personal_data.Taken(spans), [], personal_data.Taken([])
        for a, n in zip(draw.integers(0, 400, 60), draw.integers(1, 30, 60)):
            span = (int(a), 1, int(a + n))
            assert taken.overlaps(span) == any(x < span[2] and span[0] < y for x, _, y in spans)
            assert apart.overlaps(span) == any(x < span[2] and span[0] < y for x, _, y in kept)
            if not apart.overlaps(span):
                apart.add(span)
                kept.append(span)


def test_repeated_lines(odd_documents, no_documents):
    found = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(odd_documents).collect()}
    assert found[6] == ("Same line of text\nanother one here\nshort", 3, 0)
    assert found[7] == ("new words here\nshort", 3, 1)
    assert found[2] == ("", 1, 1) and found[4] == ("", 1, 0)
    assert found[None] == ("no id at all", 1, 0)
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_near_duplicates(odd_documents, no_documents):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(odd_documents).collect()}
    assert found[1] == (56, 1, True) and found[2] == (56, 1, False) and found[3] == (56, 1, False)
    assert found[4] == (0, 4, True) and found[9] == (0, 9, True)
    assert near_dedup.near_duplicate_groups(no_documents).count() == 0


def test_short_texts_share_fingerprints_with_edited_versions(spark):
    pairs = [
        ("the red fox ran over one hill", "the red fox ran over two rivers"),
        ("we met them in old town", "you saw him in old town"),
        ("今天天气很好我们去公园散步吧", "今天天气很好我们去公园看电影"),
        ("one two three four", "five six seven eight"),
    ]
    both = spark.createDataFrame(pairs, "a string, b string")
    alike = both.select(fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b"))).alias("x"))
    assert [r.x > 0 for r in alike.collect()] == [True, True, True, False]


def _main_texts(spark, pages):
    """The main text of made-up pages, given as address and body."""
    rows = [(i, url, f"<html>{body}</html>") for i, (url, body) in enumerate(pages)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_classes_of_the_layout_do_not_hide_the_article(spark):
    story, aside = "<p>A story of some length.</p>", "<div class='sidebar'><p>Links</p></div>"
    comments = "<div id='comments'><article class='comment'><p>First!</p></article></div>"
    bodies = [
        f"<body class='has-sidebar sticky-header'><article>{story}</article>{aside}</body>",
        f"<body><article class='post comments-open'>{story}{comments}</article>{aside}</body>",
        f"<body><div class='has-sidebar'><main class='social'>{story}</main>{aside}</div></body>",
        f"<body><div class='has-sidebar'><article>{story}{comments}</article>{aside}</div></body>",
        f"<body><div class='text'>{story * 3}</div><div class='related'><article><p>Next</p></article></div></body>",
    ]
    texts = _main_texts(spark, [(f"http://site{i}.example/", body) for i, body in enumerate(bodies)])
    assert texts == ["A story of some length."] * 4 + [" ".join(["A story of some length."] * 3)]


def test_every_template_of_a_host_has_its_text(spark):
    menu = "<div class='menu'><p>Home</p></div>"
    article = f"<body>{menu}<article><p>A long story of many words.</p></article></body>"
    entry = f"<body>{menu}Stray<div class='entry'><p>An entry.</p><ul><li>One item.</li></ul></div></body>"
    post = f"<body>{menu}<div class='page'><div class='post'><p>A post.</p></div></div></body>"
    wanted = ["A long story of many words."] * 6 + ["An entry. One item.", "A post."]
    bodies = [article] * 6 + [entry, post]
    texts = _main_texts(spark, [(url, body) for url in ("http://blog.example/", "no address") for body in bodies])
    assert texts == wanted * 2
    common = [("http://shop.example/", entry)] * 9 + [("http://shop.example/", post)]
    assert _main_texts(spark, common)[-1] == "A post."


def test_packing_is_whole(odd_documents, no_documents):
    rows = packing.pack_documents(odd_documents, with_ids=True).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append((r.piece, r.ids))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in odd_documents.filter("doc_id <> 7").collect():
        ids = [i for _, part in sorted(by_document[r.doc_id]) for i in part]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
    assert packing.pack_documents(no_documents).count() == 0


def test_packing_needs_few_sequences():
    lengths = np.random.default_rng(1).integers(1, 1025, 20_000)
    counts = Counter(lengths.tolist())
    runs = packing.pack_lengths(counts)
    placed = Counter()
    for r in runs:
        placed[r.length] += r.count
    assert placed == counts
    sequences = max(r.sequence + r.count for r in runs)
    assert sequences <= 1.02 * max(lengths.sum() / 1024, (lengths > 512).sum())


@pytest.mark.parametrize("text", ["a   b \n\n  c   ", "\n \nb", "x\x1c\x1dy", "don't <|endoftext|> 's", "　z   é", "🙂 日本語 ½"])
def test_tokens_match_the_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ids, bounds = TokenEncoder(file.read())(pa.array([text, None, text + text]))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    assert ids[: bounds[1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert ids[bounds[2] :].tolist() == tokenizer.encode(text + text, add_special_tokens=False).ids


def test_mixing_keeps_all_and_meets_the_limit(spark, odd_documents, no_documents):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("four").alias("text"), F.when(F.col("id") < 2400, "big").otherwise("small").alias("source")
    )
    mixed = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=100)
    times = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert times["big"] == 2400 and 1780 <= times["small"] <= 1800
    assert mixed.select("doc_id").distinct().count() == 3000
    assert {r.doc_id for r in mixing.mix_sources(odd_documents).collect()} == {r.doc_id for r in odd_documents.collect()}
    assert mixing.mix_sources(no_documents).count() == 0
    assert mixing.mix_sources(docs, max_repeats=None, min_entropy=0.9, budget_tokens=1000).agg(F.sum("mix_tokens")).first()[0] <= 1000


def test_personal_data(spark, odd_documents):
    text = "a.b@c.example.com, call +1 (555) 010-9999 or 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111 not 4111111111111112"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in row.spans.split(","))][0] == "a.b@c.example.com"
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()


def test_personal_data_in_wide_formats(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    known = [(r.doc_id, r.text or "") for r in docs.filter("doc_id % 2 = 0").collect()]
    # Every other document already has its addresses and numbers in wide formats.
    mixed = [(i, personal_data.in_wide_form(t, personal_data.strict_spans(t))[0] if i // 4 % 2 else t) for i, t in known]
    model = personal_data.fit_span_model(spark.createDataFrame(mixed, "doc_id long, text string"))
    wanted, hits, wrong = Counter(), Counter(), 0
    for row in docs.filter("doc_id % 2 = 1").collect():
        text, spans = personal_data.in_wide_form(row.text or "", personal_data.strict_spans(row.text or ""))
        added = model.added(text, personal_data.strict_spans(text))
        for start, kind, end in spans:
            wanted[kind] += 1
            hits[kind] += any(k == kind and a < end and start < b for a, k, b in added)
        wrong += sum(not any(a < end and start < b for a, _, b in spans) for start, _, end in added)
    assert min(wanted[0], wanted[3]) > 50
    assert all(hits[kind] >= 0.9 * wanted[kind] for kind in wanted), (hits, wanted)
    assert wrong <= 0.02 * sum(wanted.values())
    # Made-up contact details.
    text = "Please write to jane.roe (at) mail (dot) example (dot) org or call (555) 010-7788 before 2024-01-15"
    assert [text[a:b] for a, _, b in sorted(model.added(text, []))] == ["jane.roe (at) mail (dot) example (dot) org", "(555) 010-7788"]


def test_personal_data_threshold_comes_from_all_documents(spark):
    # Made-up addresses and numbers; no document has an id that four divides.
    text = "write to anna@example.org or call +49 30 1234567, order 300.400.500.600"
    rows = [(i, text) for i in range(1, 40) if i % 4]
    model = personal_data.fit_span_model(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model is not None and np.isfinite(model.threshold)


def test_personal_data_late_in_long_texts_counts(spark):
    # Made-up numbers; those of 16 digits have a wrong check digit.
    text = "number 4111111111111112 " * 60 + "call +1 (555) 010-7788"
    docs = spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string")
    model = personal_data.fit_span_model(docs)
    assert model is not None and model.trees.trees
    assert personal_data.fit_span_model(docs.filter("doc_id = 1")) is None


def test_the_only_phone_numbers_among_many_documents_count(spark):
    # Made-up numbers; those of 16 digits have a wrong check digit.
    text = F.when(F.col("id").isin(4, 5), "call +1 (555) 010-7788").otherwise("number 4111111111111112")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert personal_data.fit_span_model(docs) is not None


def test_a_rare_toxic_word_can_become_a_feature(spark, no_documents):
    # Made-up texts: only documents 7 and 13 of the toxic ones hold the word "grumblefex".
    rows = [(i, f"plain text number {i % 17} " + ("nasty " if i % 10 == 3 else "") + ("grumblefex" if i in (7, 13) else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    toxic = spark.createDataFrame([(i,) for i in range(400) if i % 10 == 3 or i == 7], "doc_id long")
    _, buckets, _ = toxicity._found(pa.array(["grumblefex"]))
    assert set(buckets) <= set(toxicity.choose_features(docs, toxic))
    labels = toxic.withColumn("toxic", F.lit(1))
    # The weights may be fitted on few documents; the features still come from all.
    assert zlib.crc32(b"7") % 5 and set(buckets) <= set(np.flatnonzero(toxicity.fit_toxicity(docs, labels, 5, 5).column_of >= 0))
    assert toxicity.score_documents(no_documents, labels).count() == 0


def test_toxicity_on_held_out_labels(spark, data_root, odd_documents):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted for r in rows if r.toxic == 1) >= 0.85 * sum(r.toxic for r in rows)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.01 * len(rows)
    assert toxicity.score_documents(odd_documents, labels.filter("false")).filter("score = 0").count() == odd_documents.count()
