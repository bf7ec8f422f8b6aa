"""The manifest against a tree that is built in full. All documents are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fundlens.llm import manifest
from fundlens.runtime import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at long, digest string"


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents():
    """A large source, sources of one document and of one more than a full run, and missing values."""
    rows = [(i, f"Text {i}", "en", "large", i) for i in range(4200)]
    rows += [(10_000 + i, None if i % 2 else "É\n", None, "seventeen", None) for i in range(17)]
    rows += [(20_000 + i, "", "de", f"single{i}", 0) for i in range(20)]
    rows += [(30_000, "no source", "en", None, 1), (30_001, "nor here", "en", None, 1), (None, "no id", "en", "seventeen", 5)]
    return [(*row, 1, "d") for row in rows]


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([H("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def expected(rows):
    sources = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        leaf = H("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, doc_id))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, _, leaf, _ in sorted(sources[s])]) for s in order}
    top, found = levels([trees[s][-1][0] for s in order]), []
    for place, source in enumerate(order):
        for at, (_, _, leaf, doc_id) in enumerate(sorted(sources[source])):
            siblings = ""
            for tree, i in ((trees[source], at), (top, place)):
                for level in tree[:-1]:
                    run = i - i % 16
                    siblings += "".join(level[run:i] + level[i + 1 : run + 16])
                    i //= 16
            found.append((doc_id, leaf, trees[source][-1][0], top[-1][0], H(siblings)))
    return found


@pytest.fixture(scope="module")
def stored(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(6)
    path = new_work_dir(spark, "test_manifest")
    manifest.write_manifest(docs, path)
    return docs, path


def test_proofs_equal_those_of_a_full_tree(stored):
    docs, path = stored
    found = manifest.audit(docs.repartition(3), path).collect()
    assert all(row.verified and row.folded_root == row.root for row in found)
    assert sorted((tuple(row)[:5] for row in found), key=str) == sorted(expected(documents()), key=str)


def test_changes_are_found(stored):
    docs, path = stored
    now = docs.where("doc_id != 5 or doc_id is null").withColumn(
        "text", F.when(F.col("doc_id").isin(7, 20_003), F.lower("text")).when(F.col("doc_id") == 10_000, F.lit("E")).otherwise(F.col("text"))
    )
    failed = {row.doc_id: row for row in manifest.audit(now, path).where("not verified").collect()}
    # The text of 20,003 is empty, so that it stays as it was.
    assert set(failed) == {5, 7, 10_000}
    assert failed[5].folded_root is None and failed[7].folded_root != failed[7].root


def test_rows_that_share_an_id(spark):
    rows = [(1, text, "en", "s", 1, 0, "") for text in ("a", "b", "b")]
    docs, path = spark.createDataFrame(rows, SCHEMA), new_work_dir(spark, "test_manifest")
    manifest.write_manifest(docs, path)
    assert manifest.audit(docs, path).where("verified").count() == 3


def test_empty_table(spark):
    docs, path = spark.createDataFrame([], SCHEMA), new_work_dir(spark, "test_manifest")
    manifest.write_manifest(docs, path)
    assert manifest.audit(docs, path).isEmpty()
