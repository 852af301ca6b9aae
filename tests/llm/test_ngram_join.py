"""The exact shingle join against all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from sluice.llm import ngram_join


def made_up_texts():
    """Invented words: near copies at every distance, a shared passage, short and odd texts."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(3000)]

    def text(n):
        return [rng.choice(words) for _ in range(n)]

    texts, passage = [], text(40)
    for n in (5, 6, 7, 8, 9, 10, 12, 14, 17, 20, 30, 60, 150, 400):
        base = text(n)
        for changes in range(0, 8):
            copy = base[:]
            for _ in range(changes):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [rng.choice(words)], [copy[at], rng.choice(words)]])
                copy = copy or base[:1]
            texts.append(" ".join(copy))
    texts += [" ".join(text(rng.randint(5, 60)) + passage + text(rng.randint(5, 60))) for _ in range(60)]
    texts += [None, "", " \n ", "one", "One", "two words", "a a a a a a a a", "x" * 70000, texts[3].upper(), texts[3]]
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_reachable(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return sets, group


@pytest.mark.parametrize("block, common", [(512, 20), (7, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, block, common):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "COMMON", common)
    texts = made_up_texts()
    sets, group = smallest_reachable(texts)
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id bigint, text string, node string")
    got = {r.doc_id: r for r in ngram_join.similar_documents(df.repartition(3)).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(group))


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    common = np.sort(rng.integers(0, 1 << 63, 10).astype(np.uint64))
    for _ in range(2000):
        n = int(rng.integers(1, 120))
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        union = len(a) * 5 // 4 - len(a)
        gone = int(rng.integers(0, len(a) // 5 + 1))
        more = rng.integers(0, 1 << 63, int(rng.integers(0, union + 1))).astype(np.uint64)
        b = np.unique(np.concatenate([rng.permutation(a)[gone:], more]))
        same = len(np.intersect1d(a, b))
        if 100 * same >= 80 * (len(a) + len(b) - same) and len(a) + len(b) > 2 * same:
            assert len(np.intersect1d(ngram_join.signatures(a, 80, common), ngram_join.signatures(b, 80, common)))


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "some seven words that repeat right here"
    rows = [(None, text), (4, text), (4, text), (2, text + " again"), (9, None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id int, text string"), size=2).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got if r.doc_id) == [
        (2, 7, 2), (4, 6, 2), (4, 6, 2), (9, 0, 9)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id int, text string")).isEmpty()
