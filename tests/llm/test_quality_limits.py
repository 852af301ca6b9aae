"""Verdicts of the adaptive limits against exact quartiles, on measures made up for the test."""

import math
import random
from collections import defaultdict

from sluice.llm import quality_rules

SCHEMA = ("doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, n_symbols bigint, "
          "n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, base_failed boolean")


def made_up_measures():
    rng = random.Random(8)
    rows = []
    for i in range(400):
        lang, source = [("en", "news"), ("en", None), (None, "news"), ("de", "forum")][min(i % 7, 3)]
        n, lines = rng.randint(30, 300), rng.randint(5, 20)
        odd = rng.random() < 0.15
        rows.append((i, lang, source, n, int(n * rng.uniform(*((9, 14) if odd and i % 2 else (4, 6)))),
                     int(n * rng.uniform(0, 0.9 if odd else 0.02)), int(lines * rng.uniform(0, 1 if odd else 0.1)),
                     int(n * rng.uniform(0, 0.05)), lines, rng.random() < 0.1))
    return rows


def quartile(values, q):
    return sorted(values)[max(math.ceil(q * len(values)) - 1, 0)]


def test_verdicts_follow_exact_quartiles(spark):
    rows = made_up_measures()
    values = {r[0]: (r[5] / r[3], r[4] / r[3], r[7] / r[3], r[6] / r[8]) for r in rows}
    groups = defaultdict(list)
    for r in rows:
        if not r[9]:
            for key in ((), (r[1],), (r[1], r[2])):
                groups[key].append(values[r[0]])

    def limit(row, rule, q):
        wide = quartile([v[rule] for v in groups[()]], q)
        for key in ((row[1],), (row[1], row[2])):
            n = len(groups[key])
            wide = (n * quartile([v[rule] for v in groups[key]], q) + 200 * wide) / (n + 200)
        return wide

    def passes(row):
        for rule, least in enumerate((0.05, 0.5, 0.1, 0.1)):
            low, high = limit(row, rule, 0.25), limit(row, rule, 0.75)
            slack = 4 * max(high - low, least)
            if values[row[0]][rule] > high + slack or (rule == 1 and values[row[0]][rule] < low - slack):
                return False
        return True

    got = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {r[0]: not r[9] and passes(r) for r in rows}
    assert got == want
    assert 20 < sum(not want[r[0]] for r in rows if not r[9]) < 100
