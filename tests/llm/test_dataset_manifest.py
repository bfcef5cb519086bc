"""The manifest's digests against a tree built step by step."""

import hashlib

import pytest

from matchframe.llm import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def prove(nodes, fanout):
    """Root of a tree, and for each leaf the digests before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            first = place - place % fanout
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
        places = [place // fanout for place in places]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((row[0], leaf(row)) for row in rows if row[1] == s) for s in sources]
    trees = [prove([node for _, node in group], fanout) for group in members]
    root, over = prove([subroot for subroot, _ in trees], fanout)
    return {doc_id: (node, subroot, root, digest(*[x for pair in path + top for x in pair]))
            for group, (subroot, paths), top in zip(members, trees, over)
            for (doc_id, node), path in zip(group, paths)}


@pytest.mark.parametrize("fanout, block_levels, sizes", [
    (16, 3, [1, 17, 40]), (2, 1, [1, 2, 23, 9, 16]), (3, 2, [100, 1, 10, 28])])
def test_proofs_equal_a_tree_built_step_by_step(spark, monkeypatch, fanout, block_levels, sizes):
    monkeypatch.setattr(dataset_manifest, "FANOUT", fanout)
    monkeypatch.setattr(dataset_manifest, "BLOCK_LEVELS", block_levels)
    names = [None, "", "b", "é", "Z"]
    rows = [(1000 * s + i, names[s], None if i % 7 == 3 else "en", i, None if i % 5 == 4 else f"Text {i} é")
            for s, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    changed = spark.createDataFrame([(*row[:4], "other" if row[0] % 10 == 1 else row[4]) for row in rows], SCHEMA)
    checked = dataset_manifest.check_documents(dataset_manifest.build_manifest(docs), changed).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in checked} == expected(rows, fanout)
    assert {r.doc_id for r in checked if not r.verified} == {row[0] for row in rows if row[0] % 10 == 1}


def test_missing_repeated_and_no_documents(spark):
    rows = [(1, "a", "en", 1, "x"), (2, "a", "en", 1, "y"), (2, "a", "en", 1, "y"), (None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = dataset_manifest.build_manifest(docs)
    checked = dataset_manifest.check_documents(manifest, docs.where("doc_id = 2 or doc_id is null")).collect()
    assert sorted((str(r.doc_id), r.verified, r.folded_root is None) for r in checked) == [
        ("1", False, True), ("2", True, False), ("2", True, False), ("None", True, False)]
    assert dataset_manifest.build_manifest(docs.where("false")).count() == 0
