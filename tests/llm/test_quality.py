"""Quality rules and the line classifier on small made-up texts."""

import random
import re

import numpy as np
import pytest

from roadwatch.llm import quality_rules as quality_rules_module
from roadwatch.llm.common import Scratch
from roadwatch.llm.quality_crf import LineModel, good_shares, keep_predicted_good, line_evidence, quality_scores
from roadwatch.llm.quality_rules import keep_good, quality_rules


def prose(i, n=40):
    rng = random.Random(i)
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 8))) for _ in range(n))


def symbols(i):
    return " ".join(w + "###" for w in prose(i).split())


def test_rule_counts(spark, corpus):
    rows = [(1, None), (2, ""), (3, "a b c d e x a b c d e\n\na b c\n a b c\na b c"), (4, "é* |x <y> $"), (5, "the " * 30), (6, prose(6))]
    got = {r.doc_id: r for r in quality_rules(spark, corpus(rows)).collect()}
    assert [got[1].n_words, got[2].n_words, got[1].kept] == [0, 0, False]
    assert (got[3].n_words, got[3].word_chars, got[3].n_dup_lines, got[3].n_repeat_words) == (20, 20, 1, 19)
    assert (got[4].word_chars, got[4].n_symbols) == (8, 5)
    assert got[5].n_repeat_words == 30 and got[5].base_failed
    assert got[6].kept and not got[6].base_failed


def test_rules_reject_outliers_and_keep_the_rest(spark, corpus):
    rows = [(i, prose(i)) for i in range(200)] + [(i, symbols(i)) for i in range(200, 215)] + [(500, prose(1)), (500, prose(1))]
    kept = sorted(r.doc_id for r in keep_good(spark, corpus(rows)).collect())
    assert kept == [*range(200), 500, 500]


def test_rules_reject_junk_that_is_a_large_part_of_a_group(spark, corpus):
    rows = [(i, prose(i)) for i in range(120)] + [(i, symbols(i)) for i in range(120, 200)]
    assert sorted(r.doc_id for r in keep_good(spark, corpus(rows)).collect()) == [*range(120)]


def test_estimates_rest_on_the_half_with_the_smallest_determinant(spark, corpus):
    # Half as many wide-spread texts again lie around the median, the tight majority to one side.
    rng = np.random.default_rng(4)
    tight = rng.normal(0, 0.3, (220, 4))
    loose = rng.normal(0, 9, (180, 4)) + 6
    rows = [("en", "web", *map(float, v)) for v in np.concatenate((tight, loose))]
    vectors = spark.createDataFrame(rows, ["lang", "source", *quality_rules_module.FEATURES])
    scratch = Scratch(spark)
    (best,) = quality_rules_module.robust_estimates(scratch, vectors).collect()

    def determinant(core):
        return np.linalg.det(np.cov(core.T, bias=True) * quality_rules_module.CORE_SPREAD + np.diag([f ** 2 for _, f in quality_rules_module.FEATURES.values()]))

    points = np.array([r[2:] for r in rows])
    found = np.prod([best[f"l{i}{i}"] for i in range(4)]) ** 2
    tries = []
    for start in rng.permutation(400)[:60]:  # plain concentration from many single points
        centre, spread = points[start], np.eye(4)
        for _ in range(20):
            core = points[np.argsort(np.einsum("ij,jk,ik->i", points - centre, np.linalg.inv(spread), points - centre))[:200]]
            centre, spread = core.mean(0), np.cov(core.T, bias=True) + 1e-6 * np.eye(4)
        tries.append(determinant(core))
    assert found < 2 * min(tries)
    assert all(abs(best[f"m{i}"]) < 0.2 for i in range(4))
    scratch.close()


def test_rule_counts_equal_plain_python(spark, corpus):
    rng = random.Random(12)
    texts = ["".join(rng.choices(["a", "b", "c#", "é", "|", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b"], k=rng.choice([0, 5, 60, 300]))) for _ in range(150)]
    got = {r.doc_id: r for r in quality_rules(spark, corpus(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_rules_take_null_groups_and_empty_tables(spark, corpus):
    assert all(r.kept for r in quality_rules(spark, corpus([(i, prose(i)) for i in range(20)], None, None)).collect())
    assert quality_rules(spark, corpus([])).count() == 0


def enumerate_marginals(u, model):
    odds = np.zeros((len(u), 2))
    for bits in np.ndindex(*[2] * len(u)):
        s = sum(x for x, b in zip(u, bits, strict=True) if b)
        s += sum(model.both_good if a and b else model.both_bad if a == b else 0 for a, b in zip(bits, bits[1:], strict=False))
        for t, b in enumerate(bits):
            odds[t, b] += np.exp(s)
    return odds[:, 1] / odds.sum(1)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    shares, lengths, first = rng.random((7, 8)), np.arange(7), np.array([0, 4, 5, 7])
    model = LineModel(rng.normal(size=25), 0.7, -0.3)
    from roadwatch.llm.quality_crf import with_neighbours
    u = with_neighbours(shares, first) @ model.weights
    want = [np.average(enumerate_marginals(u[a:b], model), weights=lengths[a:b] + 1.0) for a, b in zip(first, first[1:], strict=False)]
    assert good_shares(shares, lengths, first, model) == pytest.approx(want)


def test_lines_of_empty_and_broken_texts():
    texts = ["", "a\nb", "", "\n", "x\n", ""]
    offsets = np.cumsum([0, *map(len, texts)])
    _, lengths, first = line_evidence(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    assert np.diff(first).tolist() == [1, 2, 1, 1, 1, 1] and lengths.sum() == offsets[-1]


def test_classifier_on_held_out_texts(spark, corpus):
    rows = [(i, symbols(i) if i % 3 == 0 else prose(i)) for i in range(300)] + [(1000, None), (1001, ""), (None, prose(9))]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(7, None)], "doc_id long, quality int")
    got = quality_scores(corpus(rows), labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == 303 and len(held) > 30
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in got)
    kept = keep_predicted_good(corpus(rows[:300]), labels)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(300) if i % 3]


def test_classifier_without_labels(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_scores(corpus([(1, "a b"), (2, None)]), labels).collect()] == [0.5, 0.5]
