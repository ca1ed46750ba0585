"""Quality rules, spelling variants and whitening against plain versions.

All texts and vectors here are made up for the tests.
"""

from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import quality_rules, spelling_variants, whitening
from marquee.llm.bidiagonal import bidiagonalise, squared_singular_values, twisted_vectors

SPACE = " \t\n\v\f\r"


def prose(seed: int, n: int, per_line: int = 12) -> str:
    rng = np.random.default_rng(seed)
    words = [f"w{a}" for a in rng.integers(0, 10**6, n)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n, per_line))


def text_counts(text):
    """The counts of the rules on one text, from their definitions."""
    words = "".join(" " if c in SPACE else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for w in words for c in w),
        sum(line in lines[:k] for k, line in enumerate(lines)),
        len(repeated),
    )


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\v ", "one", "a a a a", "a b c a b c d", "x\ny\nx\n\n x\nx", "é ü #1 $$ <b> z", "a b\na b\na b\nA b", prose(1, 300)]
    rows = [(i, t, "h", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, `a.b` int")
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert {i: tuple(r[c] for c in quality_rules.COUNTS) for i, r in got.items()} == {i: text_counts(t) for i, t, *_ in rows}
    assert [i for i, r in got.items() if r.kept] == [9]
    assert quality_rules.judged(docs.where("false")).collect() == []


def test_lines_of_many_documents_of_a_host_go_and_depleted_documents_with_them(spark):
    menu = "Home Contact Imprint All rights reserved by the makers of this page"
    rows = [(i, prose(i, 120) + "\n" + ("  " + menu.upper() if i % 2 else menu), "shop") for i in range(20)]
    rows += [(i, prose(i, 120) + "\n" + menu, None if i % 2 else "other") for i in range(20, 36)]
    rows += [(100, prose(100, 45) + "\n" + menu, "shop"), (101, prose(101, 45) + "\n" + menu, "other")]
    # Forty copies of one text are one document: their lines stay.
    rows += [(200 + i, prose(200, 120), "shop") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert all(got[i].lost_lines == [10] and got[i].lost_words == 12 and got[i].kept for i in range(20))
    assert all(not got[i].lost_lines and got[i].kept for i in [*range(20, 36), 101, *range(200, 240)])
    assert not got[100].base_failed and not got[100].kept
    texts = {r.doc_id: r.text for r in quality_rules.cleaned(docs).collect()}
    assert texts[0] == prose(0, 120) and texts[20] == rows[20][1] and 100 not in texts


def plain_variants(words):
    near = defaultdict(set)
    shapes = defaultdict(set)
    for w in words:
        for k in range(len(w)):
            shapes[k, w[:k] + w[k + 1 :]].add(w)  # one letter replaced
            if w[:k] + w[k + 1 :] in words:  # one letter deleted
                near[w].add(w[:k] + w[k + 1 :])
                near[w[:k] + w[k + 1 :]].add(w)
    for group in shapes.values():
        for w in group:
            near[w] |= group - {w}
    form = {}
    for w, n in words.items():
        best = min(((-words[x], x) for x in near[w]), default=None)
        form[w] = best[1] if best and -best[0] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("part_words", [20_000, 7])
def test_spelling_variants_equal_a_plain_search(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abeté"), rng.integers(5, 9))): int(rng.integers(3, 400)) for _ in range(1500)}
    words |= {"x" * 3000: 9, "x" * 3001: 30, "harbour": 90, "harbor": 40, "harbr": 10, "single": 3}
    got = spelling_variants.variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == plain_variants(words)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 10)
    texts = [None, "", "Straße straße STRAßE", "Élan élans ÉLANS élans3élans", prose(3, 200), "letters " * 3, "rare words"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = dict(map(tuple, spelling_variants.word_counts(docs).collect()))
    assert got == {"straße": 3, "élans": 3, "letters": 3}
    assert spelling_variants.variants(spelling_variants.word_counts(docs.where("false"))).collect() == []


def matrices():
    rng = np.random.default_rng(7)

    def turned(values):
        left, right = (np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in "ab")
        return left @ np.diag(values) @ right

    yield "random", rng.normal(size=(30, 30))
    yield "graded", rng.normal(size=(30, 30)) * np.logspace(0, -9, 30)
    yield "constant columns", np.hstack([np.zeros((12, 3)), rng.normal(size=(12, 9))])
    yield "equal values", turned(np.repeat([5.0, 3.0, 1.0], 4))
    yield "nearly equal values", turned(np.repeat([5.0, 3.0, 1.0], 4) + np.arange(12) * 1e-9)
    yield "one column", np.array([[3.0]])
    yield "rank one", np.outer(rng.normal(size=9), rng.normal(size=9))


@pytest.mark.parametrize(("name", "a"), list(matrices()))
def test_singular_values_and_vectors(name, a):
    diagonal, above, right = bidiagonalise(a)
    squares = squared_singular_values(diagonal, above)
    want = np.linalg.svd(a, compute_uv=False) ** 2
    np.testing.assert_allclose(squares, want, rtol=1e-10, atol=1e-13 * want[0])
    squares = squares[squares > 1e-12 * squares[0]]
    vectors = right @ twisted_vectors(diagonal, above, squares)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-8)
    np.testing.assert_allclose(a.T @ (a @ vectors), vectors * squares, atol=1e-11 * want[0])


@pytest.mark.parametrize("block_values", [1 << 22, 40])
def test_whitening_equals_an_eigendecomposition(spark, monkeypatch, block_values):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(11)
    good = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.2).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(good)] + [(0, [float(x) for x in good[0]])]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7)
    got = whitening.whitened(vectors).collect()
    x = np.floor(np.vstack([good, good[:1]]).astype(float) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert Counter((r.vec_id, r.deviation) for r in got if r.component == 3) == Counter(
        zip([*range(300), 0], [int(d) for d in ((n * x - total) ** 2).sum(axis=1)], strict=True)
    )
    assert len(got) == 8 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    for k in range(1, 9):
        mine = {r.vec_id: r.whitened for r in got if r.component == k}
        want = (x - total / n) @ axes[:, -k] / values[-k] ** 0.5
        sign = np.sign(mine[1] * want[1])
        np.testing.assert_allclose([sign * mine[i] for i in range(300)], want[:300], atol=1e-9)
        assert {round(r.explained / (values[-k] / values.sum()), 9) for r in got if r.component == k} == {1.0}


def test_vectors_that_hardly_vary(spark):
    rows = [(None, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.component) for r in whitening.whitened(vectors).collect()} == {(None, 1), (1, 1), (2, 1)}
    assert whitening.whitened(vectors.limit(0)).collect() == []
    assert whitening.whitened(vectors.where("embedding[0] = 1")).collect() == []
