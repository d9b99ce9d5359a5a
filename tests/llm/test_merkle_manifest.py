"""The manifest against a tree built in plain Python."""

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from mercalake.llm.merkle_manifest import FIELDS, folded, proven_documents, row_digest, with_proofs
from mercalake.session import StoredTables
from tests.llm.conftest import SCHEMA


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values)


def fold(nodes):
    """The top of a tree, and for each node the siblings up to it, per level left and right."""
    paths = [[] for _ in nodes]
    under = [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(start, min(start + 16, len(nodes))) for start in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for at in under[node]:
                    paths[at].append(("".join(nodes[run.start:node]), "".join(nodes[node + 1:run.stop])))
        nodes, under = ([digest(nodes[run.start:run.stop]) for run in runs],
                        [[at for node in run for at in under[node]] for run in runs])
    return nodes[0], paths


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, root after lower-casing some texts) of (doc_id, source, lang, n_chars, text)."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: fold([entry[2] for entry in sorted(by_source[name], key=lambda entry: entry[:3])]) for name in names}
    root, above = fold([trees[name][0] for name in names])
    for place, name in enumerate(names):
        subroot, paths = trees[name]
        for (_, _, own, row), path in zip(sorted(by_source[name], key=lambda entry: entry[:3]), paths):
            path = path + above[place]
            node = own
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4]:
                node = leaf([*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])])
            for left, right in path:
                node = digest([left, node, right])
            yield row[0], own, subroot, root, digest(side for step in path for side in step), node


def columns(rows):
    return {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in rows}


def test_documents_have_the_proofs_of_a_plain_tree(spark, odd_rows, tmp_path):
    # One source of 300 rows, 20 of one row, and rows without a source.
    made = [(at, f"Text {at}", "de", "big", at, *odd_rows[0][5:]) for at in range(1000, 1300)]
    made += [(at, "A b", None, f"só {at}", None, *odd_rows[0][5:]) for at in range(2000, 2020)]
    made += [(at, "", "en", None, 0, *odd_rows[0][5:]) for at in range(3000, 3003)]
    folder = tmp_path / "documents.parquet"
    spark.createDataFrame(odd_rows + made, SCHEMA).repartition(5).write.parquet(str(folder))
    plain = [(row[0], row[3], row[2], row[4], row[1]) for row in odd_rows + made]
    got = proven_documents(spark, str(tmp_path))
    assert got.count() == len(plain)
    assert columns(got.collect()) == {(*row, row[5] == row[3]) for row in expected(plain)}


def test_a_lone_row_is_the_root_and_no_rows_have_none(spark, no_docs):
    prove = lambda docs: with_proofs(docs.select("doc_id", "source", row_digest([F.col(name) for name in FIELDS]).alias("leaf")),
                                     StoredTables(spark, "manifest-test")).withColumn("top", folded(F.col("leaf"), F.col("path")))
    row, = prove(spark.createDataFrame([(7, "a", None, "host", 1, 0.0, "", "", "", "", "")], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == row.top and row.path == []
    assert prove(no_docs).count() == 0
