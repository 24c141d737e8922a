"""Rule votes and periodic runs against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from gainboard.llm import periodic, queries, voting

SCHEMA = "doc_id long, text string, words string, n long, runs string, quality int"
BLANKS = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    """Texts made of phrases that repeat, with blanks, other scripts, repeated rows and extra columns that clash."""
    rng = random.Random(4)
    texts = [None, "", " \t\v ", "one", "a a a a a", "a a a a a a", "x y " * 8, "\n\nb\n b\nb\n", "é\U0001f600 " * 9]
    for _ in range(150):
        phrases = [[rng.choice("abcd") * rng.randint(1, 2) for _ in range(rng.randint(1, 6))] for _ in range(rng.randint(1, 6))]
        words = [word for phrase in phrases for word in (phrase * 9)[:rng.randint(1, 9 * len(phrase))]]
        texts.append("".join(word + rng.choice(" \n\t  ") for word in words))
    texts.append(" ".join(rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(30_000)))
    rows = [(i, text, "w", 1, "r", 0) for i, text in enumerate(texts)]
    return rows + rows[20:23] + [(None, "a b " * 8, "w", 1, "r", 0)]


def all_runs(words):
    """Every longest stretch with words equal at a distance, by trying all distances."""
    found = {}
    for period in range(1, min(len(words) // 4, 60) + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(periodic, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(periodic, "SLICE", 50)
    got = periodic.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    expected, total = [], 0
    for doc, text, *_ in rows:
        words = re.findall(BLANKS, text or "")
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
        total += len(runs)
    key = repr
    assert sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got), key=key) == sorted(expected, key=key)
    assert total > 200


def test_grammar_symbols_stand_for_equal_stretches():
    rng = random.Random(2)
    symbols = np.array([0] + [rng.choice([2, 2, 2, 3, 4]) for _ in range(400)] + [1])
    levels = periodic.build_grammar(symbols, 2)
    spelled = [(int(s),) for s in symbols]
    for below, starts in levels[1:]:
        spelled = [sum(spelled[a:b], ()) for a, b in zip(starts, starts[1:])]
        assert len(set(zip(below.tolist(), spelled))) == len(set(below.tolist()))
    assert sum(spelled, ()) == tuple(symbols) and len(spelled) < 20


def test_strongest_run_and_digests(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b y y y y y y y"), (2, "plain"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in queries.periodic_passages(docs).collect()}
    assert got[1][1:6] == (2, 9, 7, 1, 7000)
    assert got[2][1:6] == got[3][1:6] == (0, None, None, None, None)
    assert got[1].runs_sha256 == sha256(b"1,8,2\n9,7,1\n").hexdigest() and got[1].collapsed_sha256 == sha256(b"x a b y").hexdigest()
    assert got[3].collapsed_sha256 == sha256(b"").hexdigest()


def test_counts_match_brute_force(spark, rows):
    got = voting.measure_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = []
    for doc, text, *_ in rows:
        words = re.findall(BLANKS, text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {window for window, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(BLANKS, line)]
        expected.append((doc, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)))
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got), key=repr) == sorted(expected, key=repr)


def test_accuracies_match_plain_expectation_maximisation(spark):
    """Made-up votes of three rules, of which the last is often wrong."""
    rng = random.Random(8)
    votes = []
    for _ in range(3000):
        truth = 1 if rng.random() < 0.7 else -1
        votes.append(tuple(0 if rng.random() < 0.2 else truth * (1 if rng.random() < right else -1) for right in (0.95, 0.9, 0.6)))
    share, accuracy = voting.estimate_accuracies(spark.createDataFrame(votes, "a int, b int, c int"), ["a", "b", "c"], 1e-6)
    good, right = 0.8, [0.8] * 3
    for _ in range(500):
        chance = [1 / (1 + (1 - good) / good * math.prod(((1 - p) / p) ** v for v, p in zip(row, right))) for row in votes]
        right = [(8 + sum(c if row[i] > 0 else 1 - c for c, row in zip(chance, votes) if row[i])) / (10 + sum(row[i] != 0 for row in votes))
                 for i in range(3)]
        good = (8 + sum(chance)) / (10 + len(votes))
    assert share == pytest.approx(good, abs=1e-3) and list(accuracy.values()) == pytest.approx(right, abs=1e-3)
    assert right[0] > 0.9 > 0.7 > right[2]


def test_verdicts_on_unseen_kinds_of_text(spark):
    """Prose is kept; texts full of signs or of repetition are not, and too short ones fail outright."""
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(60)]
    signs = [text.replace(" ", " *** ### ") for text in prose[:8]]
    texts = [*prose, *signs, "same words again " * 40, "short text", None, ""]
    got = {r.doc_id: r for r in voting.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(len(texts))] == [True] * 60 + [False] * 12
    assert [got[i].base_failed for i in range(60, len(texts))] == [False] * 8 + [True] * 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert voting.judge_quality(none).count() == periodic.collapse_runs(none).count() == 0
