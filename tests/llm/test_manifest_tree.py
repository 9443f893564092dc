from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.manifest_tree import verified_documents, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, size int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def path_to_root(nodes, at):
    """Root of a tree over ``nodes``, and for the node ``at`` its siblings on each level."""
    levels = []
    while len(nodes) > 1:
        first = at // 8 * 8
        levels.append((nodes[first:at], nodes[at + 1 : first + 8]))
        nodes, at = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], levels


def brute_force(rows, received):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for lang in langs}
    leaves = {lang: [leaf(r, r[4]) for r in trees[lang]] for lang in langs}
    subroots = [path_to_root(leaves[lang], 0)[0] for lang in langs]
    out = []
    for k, lang in enumerate(langs):
        root, upper = path_to_root(subroots, k)
        for i, row in enumerate(trees[lang]):
            levels = path_to_root(leaves[lang], i)[1] + upper
            node = leaf(row, received(row[4]))
            for left, right in levels:
                node = h(*left, node, *right)
            proof = h(*[x for left, right in levels for x in left + right])
            out.append((row[0], leaves[lang][i], subroots[k], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1], [8, 9, 1], [513, 65, 2] + [1] * 8, [4097]])
def test_matches_brute_force(spark, sizes):
    rows = [(i * 7 % 5003, f"s{i % 3}", f"l{k}é", i, f"Text {i} É", "x", 1) for k, n in enumerate(sizes) for i in range(k * 10_000, k * 10_000 + n)]
    got = verified_documents(spark.createDataFrame(rows, SCHEMA), F.regexp_replace("text", "7", "seven"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, lambda text: text.replace("7", "seven"))


def test_nulls_repeats_and_long_texts(spark):
    rows = [(None,) * 7, (None, "a", None, 1, "", None, 1), (1, None, "en", None, "x" * 300_000, "y", 2), (2, "a", "en", 3, "b", "y", 2), (2, "a", "en", 3, "b", "y", 2), (2, "a", "en", 3, None, "y", 2)]
    got = verified_documents(spark.createDataFrame(rows, SCHEMA), F.col("text"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, lambda text: text)
    assert got.where("verified").count() == len(rows)


def test_empty_table(spark):
    assert verified_documents(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []


def test_proofs_lead_to_the_root(spark):
    rows = [(i, "s", "en" if i % 3 else "de", i, f"t{i}", None, 0) for i in range(700)]
    for r in verify_documents(spark.createDataFrame(rows, SCHEMA), F.lit("another text")).collect():
        node = r["leaf"]
        for left, right in zip(r["proof"][::2], r["proof"][1::2]):
            node = h(left, node, right)
        assert node == r["root"] and not r["verified"]
