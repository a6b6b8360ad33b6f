"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from flowlens.llm import merged_runs
from flowlens.llm import repeated_text as rt
from flowlens.llm.storage import table


def by_counting(docs):
    texts = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(frame):
    return sorted((tuple(r) for r in frame.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()), key=str)


def made_up_docs():
    """Invented texts that share passages of many lengths, with changes close together and periodic parts."""
    draw = random.Random(11)

    def text(n):
        return "".join(draw.choices("abcdeé ", k=n))

    page, line = text(3000), text(150)
    docs = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "ab" * 400, "xyz" * 300 + text(50) + "xyz" * 90, page, page]
    for _ in range(60):
        copy = list(page[draw.randrange(1000):draw.randrange(1500, 3000)])
        for _ in range(draw.randrange(12)):
            copy[draw.randrange(len(copy))] = draw.choice("XYZ")
        docs.append(text(draw.randrange(300)) + "".join(copy) + text(draw.randrange(300)))
        docs.append(text(200) + line + text(200))
        at = draw.randrange(2700)
        docs.append(text(100) + page[at:at + draw.randrange(190, 230)] + text(100))
    return list(enumerate(docs))


def test_merge_sorts_and_knows_common_prefixes():
    draw = random.Random(2)
    words = [bytes(draw.choices(b"ab", k=draw.randrange(9))) for _ in range(500)]
    for count in (1, 2, 5, 8):
        runs = [sorted(words[k::count]) for k in range(count)] + [[]]
        found = list(merged_runs.merged([zip(*merged_runs.front_coded(run)) for run in runs]))
        assert [s for _, _, s in found] == sorted(words)
        assert [n for _, n, _ in found][1:] == [merged_runs.shared(a, b) for a, b in zip(sorted(words), sorted(words)[1:])]


@pytest.mark.parametrize("common_from", [rt.COMMON, 20])
def test_made_up_documents(spark, monkeypatch, common_from):
    docs = made_up_docs()
    monkeypatch.setattr(rt, "MERGED_TOGETHER", 300)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, key string").repartition(4)
    assert result(rt.remove_repeats(frame, common_from)) == by_counting(docs)


def test_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf0001, "documents").collect()]
    assert result(rt.document_repeats(spark, sf0001)) == by_counting(docs)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    rows = [(1, "ab" * 120), (1, "ab" * 120), (None, "c" * 199), (None, None)]
    assert result(rt.remove_repeats(spark.createDataFrame(rows, schema))) == by_counting(rows)
    assert rt.remove_repeats(spark.createDataFrame([], schema)).count() == 0
