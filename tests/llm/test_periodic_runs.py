"""Periodic runs against a search through all periods."""

import random

from herdlens.llm import periodic_runs

SCHEMA = "doc_id long, text string, id string, runs int"


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def random_words(r):
    kinds = r.choice([1, 2, 3, 5, 40])
    words = []
    while len(words) < r.choice([3, 20, 80, 400]):
        block = [b"w%d" % r.randrange(kinds) for _ in range(r.choice([1, 2, 3, 7, 9, 30]))]
        words += (block * r.choice([1, 1, 2, 4, 5, 9]))[:r.randint(1, 300)]
    return words


def test_runs_equal_a_search_through_all_periods():
    r = random.Random(1)
    for _ in range(1500):
        words = random_words(r)
        runs = periodic_runs.runs_of(words)
        assert runs == brute_force(words), words
        assert periodic_runs.kept_words(words, runs) == collapsed(words, runs)


def test_long_texts():
    r = random.Random(2)
    words = [b"%d" % r.randrange(5_000) for _ in range(60_000)]
    periodic = words[:100] + words[100:7_000] * 7 + [b"end"]
    assert periodic_runs.runs_of(words) == []
    assert periodic_runs.runs_of(periodic) == [(100, 48_300, 6_900)]
    assert periodic_runs.runs_of([b"a"] * 100_000) == [(0, 100_000, 1)]


def test_whole_texts_white_space_and_odd_rows(spark):
    texts = ["x  a b\ta b\na b a b end", None, "", " \n", "a" * 30_000, "no no no no no no", "no no no no no no", "é\u00a0é " * 6, "a b a b a b"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "go " * 7, "x", 1)]
    got = {r.id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: ([(1, 8, 2)], "x a b end"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a" * 30_000), 5: ([(0, 6, 1)], "no"),
                   6: ([(0, 6, 1)], "no"), 7: ([(0, 6, 1)], "é\u00a0é"), 8: ([], "a b a b a b"), None: ([(0, 7, 1)], "go")}
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
