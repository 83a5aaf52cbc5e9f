import hashlib

import pytest
from pyspark.sql import functions as F

from foldwise.llm.manifest import record_digest, verify


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of a list of digests, and for each its path: (stands right, sibling or None) per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for p, i in enumerate(at):
            paths[p].append((i % 2, nodes[i ^ 1] if i ^ 1 < len(nodes) else None))
            at[p] = i // 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def manifest(rows, change):
    """Every row's proof, built level by level; `change` gives the text that a row claims now."""
    groups = {}
    for r in rows:
        groups.setdefault(r.source, []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = []
    for g in order:
        members = sorted(groups[g], key=lambda r: (r.doc_id is not None, r.doc_id or 0, digest(r.doc_id, r.text)))
        built.append((members, *tree([digest(r.doc_id, r.text) for r in members])))
    root, ways = tree([top for _, top, _ in built])
    out = []
    for (members, top, paths), way in zip(built, ways):
        for r, path in zip(members, paths):
            folded = digest(r.doc_id, change(r))
            for right, sibling in path + way:
                folded = sha(folded if sibling is None else sibling + folded if right else folded + sibling)
            proof = sha("".join(s for _, s in path + way if s))
            out.append((r.doc_id, digest(r.doc_id, r.text), top, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("stride,share", [(8, 12), (2, 3), (1, 2)])
def test_every_proof_equals_one_built_level_by_level(odd_documents, stride, share):
    columns = [F.col("doc_id"), F.col("text")]
    claimed = F.expr("doc_id % 5 = 0 AND text IS NOT NULL")
    changed = F.when(claimed, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = verify(odd_documents, "doc_id", "source", columns, record_digest([columns[0], changed]), stride, share)
    tampered = lambda r: r.text + "!" if r.doc_id is not None and r.doc_id % 5 == 0 and r.text is not None else r.text
    want = manifest(odd_documents.collect(), tampered)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert {w[6] for w in want} == {True, False}


def test_small_tables(spark, odd_documents, no_documents):
    columns = [F.col("doc_id"), F.col("text")]
    assert verify(no_documents, "doc_id", "source", columns).count() == 0
    one = odd_documents.where("doc_id = 4")
    row = verify(one, "doc_id", "source", columns).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest(4, "One.") and row.proof_sha256 == sha("")
