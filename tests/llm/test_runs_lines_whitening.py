"""Whitening, line de-duplication and periodic runs against plain restatements, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm.line_dedup import drop_repeated_lines
from eventide.llm.periodic_runs import find_runs, run_digests
from eventide.llm.whitening import cross_products, fit_whitening, whiten

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end + period - at >= least:
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repeating_texts(seed: int) -> list[str]:
    rnd = random.Random(seed)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    words = [fibonacci[-1], "".join("ab"[i.bit_count() & 1] for i in range(300)), ("ab" * 40 + "a") * 3, "ab" * 50 + "a" + "ab" * 60,
             "a" * 90 + "b" + "a" * 70 + "b" + "a" * 90, "".join(rnd.choices("ab", k=300)), "".join(rnd.choices("abc", k=300))]
    for size in (1, 5, 23, 24, 47, 48, 100, 150):
        unit = "".join(rnd.choices("abcdefgh", k=size))
        words.append("xy" + unit * 3 + unit[:size // 2] + "zz" + unit)
    return [" ".join(w) for w in words]


def test_runs_match_a_comparison_at_every_distance(spark):
    texts = [*repeating_texts(1), *repeating_texts(2), None, "", " \t", "one", "É é " * 9, "\n\nSame  line here\n" * 7 + " end ", "ab " * 30000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, runs string, key int")
    found = find_runs(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = WORDS.findall(texts[row["doc_id"]] or "")
        runs = plain_runs(words) if len(words) < 10000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row["runs"]] == runs, row["doc_id"]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    digest = {r["doc_id"]: r for r in run_digests(find_runs(docs)).collect()}
    runs = plain_runs(WORDS.findall(texts[3]))
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
    assert tuple(digest[3])[1:6] == (len(runs), start, length, period, 1000 * length // period)
    assert digest[3]["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    empty = digest[texts.index("")]
    assert tuple(empty)[1:6] == (0, None, None, None, None)
    assert empty["runs_sha256"] == empty["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert run_digests(find_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("least", [2, 3])
def test_shared_lines_stay_in_one_document(spark, least):
    rnd = random.Random(5)
    shared = ["Terms of use apply ", "\tTERMS OF USE APPLY", "Éclair café menu", "éclair café menu", "short", "x" * 10, "", "   ", "ten letter"]
    texts = ["\n".join(rnd.choices([*shared, f"own line {i} of this", f"own line {i % 5} shared"], k=rnd.randrange(1, 30))) for i in range(40)]
    texts += [None, "", "\n", "\n\n", "one line\r\ntwo of them\r\n", "one line\ntwo of them", "long shared line\n" * 5000, "long shared line\nend"]

    def key_of(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    lines = [(t or "").split("\n") for t in texts]
    holders: dict[str, list[int]] = {}
    for i, own in enumerate(lines):
        for k in {key_of(x) for x in own}:
            holders.setdefault(k, []).append(i)
    expected = {}
    for i, own in enumerate(lines):
        kept = [x for x in own if len(k := key_of(x)) < 10 or len(holders[k]) < least or holders[k][0] == i]
        expected[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame([(i, t, 0, "z") for i, t in enumerate(texts)], "doc_id long, text string, at int, line string")
    assert {r[0]: tuple(r)[1:] for r in drop_repeated_lines(docs, least).collect()} == expected
    assert drop_repeated_lines(docs.limit(0), least).count() == 0
    twice = drop_repeated_lines(docs.union(docs).where("doc_id = 0"), least).collect()
    assert [tuple(r)[1:] for r in twice] == [(len(lines[0]), 0, texts[0])] * 2


@pytest.mark.parametrize("size", [3, 900, 1 << 39])
def test_cross_products_are_exact(size):
    steps = np.random.default_rng(size).integers(-size, size, (130, 5))
    plain = steps.astype(object)
    assert (cross_products(steps) == plain.T @ plain).all()


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).round(3).tolist()
    vectors += vectors[:40] + [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x", 5) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, component string, n int")
    got = whiten(rows, fit_whitening(rows, components=4)).collect()
    assert Counter(r["vec_id"] for r in got) == dict.fromkeys(range(340), 4)
    steps = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors[:340]]
    fit = np.array(sorted({tuple(x) for x in steps}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    values = np.linalg.eigvalsh(np.cov(fit.astype(float).T, bias=True))[::-1]
    for r in got:
        assert (r["n"], int(r["deviation"])) == (n, sum((n * x - s) ** 2 for x, s in zip(steps[r["vec_id"]], sums, strict=True)))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    table = {}
    for r in got:
        table.setdefault(tuple(steps[r["vec_id"]]), {})[r["component"]] = r["whitened"]
    whitened = np.array([[row[c] for c in range(1, 5)] for row in table.values()])
    assert np.allclose(whitened.T @ whitened / n, np.eye(4), atol=1e-9)


def test_whitening_without_spread_or_rows_is_empty(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    for table in (rows, rows.limit(0)):
        assert whiten(table, fit_whitening(table)).count() == 0
