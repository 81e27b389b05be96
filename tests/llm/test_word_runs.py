import random

import numpy as np
import pytest

from eventlake.llm.word_runs import find_runs, find_word_runs


def runs_by_comparison(words, min_length=12):
    """Every period tried on every stretch; a stretch keeps the least of its periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at - start >= period and at - start + period >= min_length:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def repetitive_words(chance):
    """Made-up words: random stretches, repeats of what came before, and long rows of short blocks."""
    letters, words = chance.choice([1, 2, 2, 3, 50]), []
    while len(words) < chance.choice([20, 150, 500]):
        block = [chance.randrange(letters) for _ in range(chance.randint(1, 5))]
        if words and chance.random() < 0.5:
            block = words[-chance.randint(1, chance.choice([5, 20, 80])) :]
        words += (block * 60)[: chance.choice([len(block), chance.randint(1, 200)])]
    return words


@pytest.mark.parametrize("seed", range(200))
def test_runs_are_those_of_comparing_everything(seed):
    words = repetitive_words(random.Random(seed))
    found = [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()]
    assert found == sorted(runs_by_comparison(words), key=lambda run: (run[0], run[2]))


def test_texts_keep_one_period_of_each_run(documents):
    texts = [None, "", " a\tb ", "x " + "a b c " * 5 + "a y", "so " * 30, "so " * 30, "a b " * 12, "go " * 11]
    rows = sorted(find_word_runs(documents(*texts)).collect())
    assert [(r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in rows] == [
        (0, [], ""),
        (0, [], ""),
        (2, [], "a b"),
        (18, [(1, 16, 3)], "x a b c y"),
        (30, [(0, 30, 1)], "so"),
        (30, [(0, 30, 1)], "so"),
        (12, [(0, 12, 1)], "a b"),
        (11, [], " ".join(["go"] * 11)),
    ]


def test_no_documents_give_no_rows(documents):
    assert find_word_runs(documents("a").where("false")).collect() == []
