"""Periodic runs against a search through all periods, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from sluice.llm import periodic_runs


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    """(start, length, period) of every run, by comparing each word with the one a period later."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(6, 4 * q) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Invented words with loops of many periods, loops inside loops, and odd cases."""
    rng = random.Random(4)
    texts = []
    for i in range(120):
        alphabet = [f"w{k}" for k in range(rng.choice([2, 3, 50]))]
        words = [rng.choice(alphabet) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            loop = [rng.choice(alphabet) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40]))]
            if rng.random() < 0.3:
                loop += [loop[0]] * 7
            words += loop * rng.randint(2, 9) + loop[:rng.randrange(len(loop) + 1)]
            words += [rng.choice(alphabet) for _ in range(rng.randint(0, 9))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + [None, "", " \t", "a", "a " * 5, "a " * 6, "a " * 700, "x" * 70000, " lead  lead lead\tlead lead lead end ", texts[5]]


@pytest.mark.parametrize("tile", [8, 64, 1 << 15])
def test_runs_match_a_search_through_all_periods(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    texts = made_up_texts()
    for t in texts:  # tiles are cut in this process; Spark's own workers use the length set in the module
        found = periodic_runs.fragments(periodic_runs.hashed_words((t or "").encode())[0])
        want = plain_runs(words_of(t))
        for start, length, period in want:
            own = sorted((s, e) for p, s, e in found.tolist() if p == period and start <= s and e <= start + length)
            reach = own[0][1]
            for s, e in own:
                assert s + period <= reach
                reach = max(reach, e)
            assert (own[0][0], reach) == (start, start + length)


def test_collapsed_texts_keep_one_period(spark):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, _found bigint").withColumnRenamed("_found", "n")
    got = periodic_runs.collapse_runs(df.repartition(3))
    assert got.columns == ["doc_id", "text", "n", "runs"]
    got = {r.n: r for r in got.collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words, runs = words_of(t), plain_runs(words_of(t))
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert words_of(got[i].text) == [w for k, w in enumerate(words) if k not in gone]
        assert runs or got[i].text == t


def test_long_periods_across_tiles(monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE", 256)
    rng = np.random.default_rng(1)
    loop = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
    words = np.concatenate([rng.integers(0, 1 << 63, 333).astype(np.uint64), np.tile(loop, 5)[:4500], loop[:7]])
    found = periodic_runs.fragments(words)
    assert found[:, 1].min() == 333 and found[:, 2].max() == 4833 and set(found[:, 0]) == {1000}


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "text string, runs int")).isEmpty()
