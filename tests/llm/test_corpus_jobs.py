"""Text operators on small invented texts, against brute force where SQL cannot state the result."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import (bins, exact_dedup, html_text, near_dedup, packing, quality_classifier, quality_rules,
                          sharding, toxicity, url_filters)
from flowlens.llm.batches import NOT_ALPHANUMERIC, span_hashes, text_groups
from flowlens.llm.components import components

SCHEMA = "doc_id long, text string, shard string, score string, kept string"
#: Invented rows with nulls, repeated rows and ids, empty texts, and columns that operators also add.
ODD = [(1, "A b c", "x", "y", "z"), (2, "a B C", None, None, None), (2, "a B C", None, None, None), (3, None, "", "", ""),
       (4, "", "x", "y", "z"), (None, "lonely text", "x", "y", "z"), (5, "word " * 3000, "x", "y", "z"),
       (5, "other text under the same id", "x", "y", "z")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]


def test_exact_duplicates_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        want = con.execute(exact_dedup.DOCUMENT_DUPLICATES_SQL).fetchall()
        got = exact_dedup.document_duplicates(spark, folder).collect()
        assert Counter(map(tuple, got)) == Counter(want)


def test_chunks_join_to_the_text(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert docs.selectExpr("text").where(
        "text <> ''").select("text", exact_dedup.chunks(docs["text"]).alias("c")).where("concat_ws('', c) <> text").isEmpty()


def test_shards_hold_every_row_once_in_random_order(spark, odd_docs, no_docs, tmp_path):
    rows = sharding.shuffle_into_shards(odd_docs, f"{tmp_path}/a", shards=3, bucket_bytes=100).collect()
    assert Counter((r.doc_id, r.text, r.score) for r in rows) == Counter((i, t, s) for i, t, _, s, _ in ODD)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    assert sharding.shuffle_into_shards(no_docs, f"{tmp_path}/b").count() == 0


def _fewest_bins(items: list[int], capacity: int) -> int:
    best = [len(items)]

    def place(k: int, filled: list[int]) -> None:
        if len(filled) >= best[0]:
            return
        if k == len(items):
            best[0] = len(filled)
            return
        for b in {filled[i]: i for i in range(len(filled)) if filled[i] + items[k] <= capacity}.values():
            place(k + 1, [*filled[:b], filled[b] + items[k], *filled[b + 1:]])
        place(k + 1, [*filled, items[k]])

    place(0, [])
    return best[0]


def test_packing_is_optimal_for_few_items():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.choice([10, 20, 50, 100])
        items = [draw.randint(1, draw.choice([capacity, capacity // 2])) for _ in range(draw.randint(1, 10))]
        packing_ = bins.pack(Counter(items), capacity)
        assert sorted(x for content, n in packing_ for x in content * n) == sorted(items)
        assert all(sum(content) <= capacity for content, _ in packing_)
        assert sum(n for _, n in packing_) == _fewest_bins(sorted(items, reverse=True), capacity)


def test_part_tokenizer_gives_the_tokenizers_ids():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["it's John's don't '' 's x's", "a_b 1234 Ünï×÷ é ß ſ", "日本 語x1 ２ \x1c a\x00b", "",
             " \n ", "<<a>>'s ''tis RE're", "nb sp x y"]
    for group in text_groups(pa.array(texts)):
        ids, cuts = words.encode(group)
        for k, text in enumerate(texts):
            assert ids[cuts[k]:cuts[k + 1]].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS
    assert rows[rows["doc_id"] == 3][["length", "ids_crc32"]].values.tolist() == [[1, zlib.crc32(b"\0" * 4)]]
    assert (rows["piece"] == 0).sum() == len(ODD)
    assert packing.pack_documents(no_docs).count() == 0


def test_near_duplicates_are_linked_and_others_are_not(spark, words):
    draw = random.Random(2)
    base = draw.choices(words, k=300)
    edited = [" ".join(base[:k] + ["edit"] + base[k + 1:]) for k in range(20, 280, 20)]
    other = [" ".join(base[:100] + draw.choices(words, k=200)) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate([" ".join(base), *edited, *other, None, "", "two words", "two words"])),
                                 "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    n = len(edited) + 1
    want = {k: 0 for k in range(n)} | {k: k for k in range(n, n + 5)} | {n + 5: n + 5, n + 6: n + 5, n + 7: n + 7, n + 8: n + 7}
    assert classes == want
    assert near_dedup.without_near_duplicates(docs).count() == 8


def test_near_duplicates_are_found_among_pages_of_one_template(spark, words):
    draw = random.Random(4)
    template, pages = draw.choices(words, k=255), []
    for _ in range(100):  # invented pages; two of each kind have 20 more words in common
        start = draw.choices(words, k=20)
        pages += [template + start + draw.choices(words, k=29) for _ in range(2)]
    shingles = [set(zip(*(page[k:] for k in range(5)))) for page in pages]
    similar = {(a, b) for b in range(len(pages)) for a in range(b)
               if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])}
    assert similar == {(k, k + 1) for k in range(0, len(pages), 2)}
    docs = spark.createDataFrame([(k, " ".join(page)) for k, page in enumerate(pages)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {
        k: k - k % 2 for k in range(len(pages))}


def test_near_dedup_takes_odd_and_empty_tables(odd_docs, no_docs):
    assert near_dedup.near_duplicates(odd_docs).count() == len(ODD)
    assert near_dedup.without_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(f"{k * 7919 % 101:03}", f"{(k + 1) * 7919 % 101:03}") for k in range(60)], "a string, b string")
    assert components(chain).select("root").distinct().count() == 1


def test_maximal_segments_match_their_definition():
    draw = np.random.default_rng(3)

    def segments(values, begin, end):
        sums = [(round(values[i:j + 1].sum(), 9), -i, -j) for i in range(begin, end) for j in range(i, end)]
        score, i, j = max(sums, default=(0, 0, 0))
        return [] if score <= 0 else [*segments(values, begin, -i), (-i, -j, score), *segments(values, 1 - j, end)]

    for _ in range(100):
        scores = np.where(draw.random(20) < 0.5, draw.random(20) * 2, 0)
        places = np.flatnonzero(scores)
        got = [(places[a], places[b], round(s, 9)) for a, b, s in toxicity.maximal_segments(scores[places], places)]
        assert got == segments(np.where(scores > 0, scores, -toxicity.GAP_COST), 0, 20)


def test_passages_of_words_that_occurred_before(spark):
    marked = [f"marked{k}" for k in range(15)]  # invented words that stand for toxic ones
    group = next(text_groups(pa.array([" ".join(marked)])))
    starts, ends, _ = group.spans(NOT_ALPHANUMERIC)
    model = toxicity.ToxicityModel(np.sort(span_hashes(group.data, starts, ends, fold_case=True)), np.full(15, 2.5))
    scattered, dense, gap = (" plain" * 20 + " ").join(marked), " ".join(marked), " plain" * 200 + " "
    text = scattered + gap + dense + gap + dense
    row = toxicity.toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert [(text[p.start:p.end], p.log_odds) for p in row.passages] == [(dense, pytest.approx(37.5))] * 2


def test_classifiers_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    for query, label, least in ((quality_classifier.document_quality, "quality", 0.9),
                                (toxicity.document_toxicity, "toxic", 0.9)):
        rows = [r for r in query(spark, sf001).collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in rows]) >= least


def test_judges_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        assert quality_rules.judge(docs, None).count() == docs.count()
        assert toxicity.not_toxic(docs, labels).columns == docs.columns
        assert quality_rules.passing(docs, labels).count() == 0 or docs is odd_docs


def test_rule_statistics(spark):
    text = "# a b c d e\n\n x a b c d e\n x a b c d e\n"
    row = quality_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string"), None).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (18, 18, 1, 1, 17)
    assert row.base_failed and not row.kept


def test_fixed_url_rules(spark):
    urls = ["http://A.Example.com/en/x", "https://www.example.com/en/", "http://x.org?a=://b.net/es/", "http://b.net/es/1",
            "http://com", "no scheme", None, "http://badexample.com/en/"]
    rows = url_filters.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert [r.rule for r in sorted(rows)] == ["example.com/en/", "www.example.com/en/", None, "net/es/", None, None, None, "com/"]


def test_page_layout():
    page = """<title>no</title><h1>Head  ing</h1>a<b>b</b><p>one<p>two<br>three<ul><li>x<ol start=3><li>n</ol><li>y</ul>
      <table><tr><th>Name<th>Count<tr><td>apple<td>3</table><div style="display:none">no</div><span hidden>no</span>&amp; end"""
    assert html_text.visible_text(page) == (
        "Head ing\n\nab\n\none\n\ntwo\nthree\n\n- x\n  3. n\n- y\n\nName   Count\napple  3\n\n& end")
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 20000 + "deep") == "deep"


def test_components_go_on_from_earlier_links(spark):
    link = lambda *pairs: spark.createDataFrame(pairs, "a string, b string")
    earlier = components(link(("a", "b"), ("c", "d"), ("e", "f")))
    later = components(link(("b", "d"), ("d", "g"), ("h", "i"), ("a", "b")), earlier)
    assert {r.node: r.root for r in later.collect()} == dict(zip("abcdefghi", "aaaaeeahh"))
    assert components(link(("a", "b")), earlier).exceptAll(earlier).isEmpty()
    assert components(link(("a", "a"))).isEmpty()
