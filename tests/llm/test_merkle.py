"""The dataset manifest against a tree that is built whole and hashed from scratch."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from spendlens.llm import merkle


def _sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row: dict) -> str:
    values = [None if row[f] is None else str(row[f]) for f in merkle.FIELDS]
    return _sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the text before and after it in every parent."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    root, above = _tree([_sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)])
    sides = [("", "".join(nodes[i + 1 : i + 2])) if i % 2 == 0 else (nodes[i - 1], "") for i in range(len(nodes))]
    return root, [[side, *above[i // 2]] for i, side in enumerate(sides)]


def _expected(rows: list[dict]) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r))):
        groups.setdefault(row["lang"], []).append(row)
    trees = [_tree([_leaf(r) for r in own]) for own in groups.values()]
    root, tops = _tree([subroot for subroot, _ in trees])
    out = []
    for own, (subroot, ways), top in zip(groups.values(), trees, tops):
        for row, way in zip(own, ways):
            folded = _leaf(row | {"n_chars": row["received"]})
            for before, after in way + top:
                folded = _sha(before, folded, after)
            proof = _sha(*[before + after for before, after in way + top])
            out.append((row["doc_id"], _leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def test_subtree_knows_the_siblings_of_every_node():
    nodes = [_sha(str(i)) for i in range(11)]
    digest, ways = merkle.subtree([n.encode() for n in nodes], 4)
    root, sides = _tree(nodes)
    assert digest.decode() == root
    assert [[(s.before.decode(), s.after.decode()) for s in way] for way in ways] == sides


def test_manifest_and_changed_rows(spark):
    langs = ["en"] * 600 + ["de"] * 7 + [None] * 2 + ["é", ""]
    rows = [
        {"doc_id": i * 3, "source": f"s{i % 4}", "lang": lang, "n_chars": i, "text": f"text {i} é", "received": i + (i % 7 == 0)}
        for i, lang in enumerate(langs)
    ]
    rows[5] |= {"text": None, "source": None, "n_chars": None, "received": None}
    rows[6] |= {"doc_id": None}
    rows[8] = dict(rows[9])
    schema = "doc_id long, source string, lang string, n_chars int, text string, received int, tree string, digest string"
    docs = spark.createDataFrame([(*[r[c] for c in ("doc_id", "source", "lang", "n_chars", "text", "received")], "x", "y") for r in rows], schema)
    found = merkle.check_rows(docs.repartition(5), {"n_chars": "received"})
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)
    assert merkle.check_rows(docs.filter("false")).count() == 0
    single = merkle.check_rows(docs.filter("doc_id = 0").withColumn("n_chars", F.lit(None).cast("int"))).first()
    assert single.leaf == single.subroot == single.root == single.folded_root and single.verified
