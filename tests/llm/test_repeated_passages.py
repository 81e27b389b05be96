import random
from collections import Counter

from eventlake.llm.repeated_passages import cut_repeated_passages


def cut_by_counting(texts, length):
    split = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(words[i : i + length]) for words in split for i in range(len(words) - length + 1))
    for words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        yield len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def shared_texts(chance, n=150):
    """Made-up texts that share passages of 30 to 80 words, some cut at the edges, some copied whole."""
    passages = [[f"w{chance.randrange(40)}" for _ in range(chance.randint(30, 80))] for _ in range(12)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(chance.randint(0, 5)):
            passage = chance.choice(passages)
            words += passage[chance.randint(0, 10) : chance.choice([None, -3, -8])]
            words += [f"v{chance.randrange(3000)}" for _ in range(chance.randint(0, 40))]
        texts.append(" ".join(words))
    return texts + texts[:7]


def test_cuts_match_counting_every_window(documents):
    texts = shared_texts(random.Random(4))
    texts += [None, "", " \n", "one two", "a " * 34, "b " * 36, "é  c \r\n" * 80, " ".join(f"u{i}" for i in range(9000))]
    for length in (35, 8):
        rows = sorted(cut_repeated_passages(documents(*texts), length).collect())
        assert [tuple(row)[1:] for row in rows] == list(cut_by_counting(texts, length))


def test_repeated_rows_are_copies_and_null_ids_stay(documents):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = cut_repeated_passages(documents((1, passage), (1, passage), (None, f"{passage} end"), (2, "w1 w2"))).collect()
    assert sorted((r["n_removed"], r["kept"]) for r in rows) == [(0, "w1 w2"), (40, ""), (40, ""), (40, "end")]


def test_no_documents_give_no_rows(documents):
    assert cut_repeated_passages(documents("a").where("false")).collect() == []
