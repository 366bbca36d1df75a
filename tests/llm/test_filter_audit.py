"""Filter interactions against a plain walk through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from spendlens.llm import filter_audit


def _walk(rows: list, good: set, toxic: set) -> dict:
    first: dict = {}
    for doc, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc), doc)
    counts: dict = {}
    shapley: Counter = Counter()
    for doc, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc != first[text],
        }
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                c = counts.setdefault((lang or "", order, step), Counter())
                removed = fails[letter] and not gone
                c["removed"] += removed
                c["redundant"] += fails[letter] and gone
                c["unique"] += fails[letter] and sum(fails.values()) == 1
                c["good"] += removed and doc in good
                c["toxic"] += removed and doc in toxic
                shapley[lang or "", letter] += removed
                gone |= fails[letter]
                c["kept"] += not gone
    names = ("kept", "removed", "redundant", "unique", "good", "toxic")
    return {key: (*(c[n] for n in names), shapley[key[0], key[1][key[2] - 1]]) for key, c in counts.items()}


def test_every_step_of_every_order(spark):
    plain = " ".join(f"w{i}" for i in range(220))
    texts = [plain, plain, plain + " #", plain.upper(), "Short", "Short", None, "", " \t\n", "a a a a | b", "ab " * 300, plain + " x", "SHOUT & run"]
    rows = [(i * 2, text, ["en", "de", None][i % 3]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, mask string, n int")
    labels = spark.createDataFrame([(0, 1, 0), (2, 1, 0), (4, 0, 1), (8, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _walk(rows, {0, 2}, {4, 8})
    assert len(found) == 600 * 3
    assert filter_audit.audit_filters(docs.filter("false"), labels).count() == 0


def test_one_row_of_each_text_passes(spark):
    rows = [(None, "same text", "en"), (7, "same text", "en"), (7, "same text", "de"), (7, "same text", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").collect()
    assert sum(r.kept for r in found) == 1 and sum(r.removed for r in found) == 3


def test_large_counts_stay_in_their_fields():
    many = 2**62
    for name, packed in filter_audit.packed_outcomes(0b10101).items():
        assert list(filter_audit.unpack(packed * many)) == [many * int(x) for x in filter_audit.unpack(packed)], name
