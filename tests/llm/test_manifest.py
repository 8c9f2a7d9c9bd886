"""The distributed hash tree against one built by a plain loop."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridweather.llm.manifest import fold, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, lang string, text string, root string, row int, place string"


def digest(*values):
    return sha256("".join(
        "-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def plain_tree(leaves, fan_out):
    """Root and, per leaf, the siblings from the leaf up."""
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + fan_out] for i in range(0, len(nodes), fan_out)]
        for run in runs:
            for node, below in run:
                for i in below:
                    proofs[i] += [other for other, rest in run if rest is not below]
        nodes = [(sha256("".join(node for node, _ in run).encode()).hexdigest(),
                  [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_a_plain_tree(spark, fan_out):
    sizes = {None: 1, "de": 5, "en": 13, "": 2, "fr": 8}
    rows = [(i * 7 % 101, lang, None if i % 5 == 0 else f"text é {i}", "x", 1, "y")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += [rows[-1]] * 3  # repeated rows are leaves of their own
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    leaves = documents.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    got = manifest(leaves, "lang", "doc_id", "leaf", fan_out)
    assert {"place", "row"} <= set(got.columns)
    got = got.select("doc_id", "lang", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof"),
                     fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    want, subroots = [], []
    for lang in sorted(sizes, key=lambda lang: (lang is not None, lang or "")):
        of_lang = sorted((r[0], digest(*r[:3])) for r in rows if r[1] == lang)
        subroot, proofs = plain_tree([leaf for _, leaf in of_lang], fan_out)
        subroots.append(subroot)
        want += [(doc_id, lang, leaf, subroot, len(subroots) - 1, proof)
                 for (doc_id, leaf), proof in zip(of_lang, proofs, strict=True)]
    root, tops = plain_tree(subroots, fan_out)
    want = [(doc_id, lang, leaf, subroot, root, sha256("".join(proof + tops[top]).encode()).hexdigest(), root)
            for doc_id, lang, leaf, subroot, top, proof in want]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_a_changed_document_leads_elsewhere(spark):
    documents = spark.createDataFrame([(i, "en", f"text {i}") for i in range(6)], "doc_id long, lang string, text string")
    listed = manifest(documents.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"))), "lang", "doc_id", "leaf")
    seen = F.when(F.col("doc_id") == 4, leaf_digest(F.col("doc_id"), F.lit("other"))).otherwise(F.col("leaf"))
    found = listed.where(fold(seen, F.col("proof")) != F.col("root")).select("doc_id").collect()
    assert [row.doc_id for row in found] == [4]


def test_one_leaf_is_the_root_and_none_gives_nothing(spark):
    one = spark.createDataFrame([(None, None, "a")], "doc_id long, lang string, leaf string")
    row = manifest(one, "lang", "doc_id", "leaf").first()
    assert (row.subroot, row.root, row.proof) == ("a", "a", [])
    assert manifest(one.limit(0), "lang", "doc_id", "leaf").count() == 0
