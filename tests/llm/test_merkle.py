"""Merkle proofs against a tree built in one piece, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The top node, and for every node its siblings on the way up."""
    proofs, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, at in enumerate(places):
            run = at - at % 3
            proofs[i] += [n for k, n in enumerate(level[run:run + 3], run) if k != at]
            places[i] = at // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        leaves = [plain_leaf(r) for r in sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))]
        trees.append((leaves, *plain_tree(leaves)))
    root, above = plain_tree([t[1] for t in trees])
    return sorted((leaf, subroot, root, "".join(own + outer)) for (leaves, subroot, proofs), outer in zip(trees, above)
                  for leaf, own in zip(leaves, proofs))


# Invented rows: a large group, groups of one, a group without a name, repeated rows and odd texts.
ROWS = ([(i * 3, "big", f"text {i}\nline") for i in range(100)] + [(1000 + i, f"s{i}", "x") for i in range(1, 12)]
        + [(500 + i, None, None) for i in range(4)] + [(701, "é", ""), (701, "é", ""), (None, "é", "a\nb"), (802, "z", "ß" * 70000)])


@pytest.mark.parametrize("levels, rows", [(7, ROWS), (1, ROWS), (2, ROWS), (2, ROWS[:1]), (1, ROWS[100:103]), (1, ROWS[:27])])
def test_proofs_match_a_tree_in_one_piece(spark, levels, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("root", F.lit(1)).repartition(3)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.proofs(df, FIELDS, received={"text": changed}, levels=levels).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof.translate({42: None, 47: None})) for r in got) == plain_proofs(rows)
    text = {r[0]: r[2] for r in rows}
    for r in got:
        same = r.id is None or r.id % 2 or "\n" not in (text[r.id] or "")
        assert (r.folded_root == r.root) == bool(same)


def test_empty_table(spark):
    assert merkle.proofs(spark.createDataFrame([], "doc_id bigint, source string, text string"), FIELDS).isEmpty()
