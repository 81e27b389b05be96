import random

import pytest

from eventlake.llm.spelling_variants import count_words, spelling_variants


def is_near(one, other):
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def form_by_comparison(word, counts, dominance=2):
    near = [other for other in counts if is_near(word, other)]
    best = min(near, key=lambda other: (-counts[other], other), default=None)
    form = best if best and counts[best] >= dominance * counts[word] else None
    return form, counts[word], len(near), form and counts[form]


def variants_by_comparison(counts):
    rows = {word: form_by_comparison(word, counts) for word in counts}
    for word in counts:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        yield (word, rows[word][0], root, *rows[word][1:])


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_comparing_every_pair(spark, seed):
    chance = random.Random(seed)
    # Made-up words over few letters, so that most have near ones, also by doubled letters.
    counts = {"".join(chance.choices("abé", k=chance.randint(3, 8))): int(chance.paretovariate(0.5)) for _ in range(400)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), min_letters=5, min_count=3)
    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert sorted(map(tuple, found.collect())) == sorted(variants_by_comparison(kept))


def test_words_are_counted_over_whole_texts(documents):
    texts = ["\u00c4rger \u00e4rger \u00c4RGER", None, "", "it's 3x2 Āx", "long" * 5000 + " x " * 3]
    found = {r["word"]: r["n"] for r in count_words(documents(*texts)).collect()}
    # Only A to Z are lower-cased; letters beyond U+00FF part words.
    assert found == {"\u00c4rger": 2, "\u00e4rger": 1, "it": 1, "s": 1, "x": 5, "long" * 5000: 1}


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
