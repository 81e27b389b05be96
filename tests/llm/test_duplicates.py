import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from eventlake.llm import jaccard_join, line_dedup
from eventlake.llm.components import connected_groups
from eventlake.llm.jaccard_join import child_paths, first_buckets, keep_one_of_each, near_duplicates, needed_runs
from eventlake.llm.line_dedup import drop_repeated_lines

WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("lem", "son", "dar", "pif", "gu") for c in ("a", "et", "um", "ix")]


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def test_connected_groups_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(1, k) for k in range(2, 30)] + [(50, 50)]
    found = {r["node"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 1 for k in range(1, 30)} | {50: 50}


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        base = prose(rng, 120)
        texts.append(" ".join(base))
        for edits in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(edits * 2):
                copy[rng.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
    texts += [None, "", "only three words", "Only Three  words", texts[0]]
    rng.shuffle(texts)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    linked = defaultdict(set)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                linked[a].add(b), linked[b].add(a)
    root = {}
    for a in range(len(sets)):
        if a not in root:
            todo = [a]
            while todo:
                if (b := todo.pop()) not in root:
                    root[b] = a
                    todo += linked[b]
    rows = near_duplicates(documents(*texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {k: (root[k], len(linked[k])) for k in range(len(texts))}
    kept = keep_one_of_each(documents(*texts))
    assert kept.columns == ["doc_id", "text", "n_words"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_near_duplicates_of_nothing_and_of_null_ids(documents):
    assert near_duplicates(documents()).collect() == []
    rows = near_duplicates(documents((None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"))).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"], r["n_links"]) for r in rows) == [(0, 7, 2), (7, 7, 2), (7, 7, 2)]


def test_more_runs_for_more_recall():
    assert needed_runs(0.8, 0.9, 2) < needed_runs(0.8, 0.999, 2) < needed_runs(0.8, 0.999, 6)


def test_runs_suffice_where_buckets_stay_crowded():
    rng, met = np.random.default_rng(8), 0
    for run in range(1000):
        tokens = rng.integers(0, 2**32, 100, np.uint64)
        one, other = tokens[:90], tokens[10:]  # 80 of 100 shared
        paths = {run}
        for _ in range(7):  # once before the first look, twice before each of three more
            paths = {p for path in paths for p in set(child_paths(path, one)) & set(child_paths(path, other))}
        met += bool(paths)
    assert (1 - met / 1000) ** needed_runs(0.8, 0.999, 4) < 0.002


def test_repeated_lines_leave_all_but_the_first_document(documents):
    rng = random.Random(5)
    line, other = " ".join(prose(rng, 40)), " ".join(prose(rng, 40))
    table = documents(
        (2, f"{other}\nshort one\n{line.upper()}!"), (1, f"{line}\nshort one\n{line}"), (3, None), (4, ""), (5, f"{line}\n\n{line}"), (None, line)
    )
    cleaned = drop_repeated_lines(table)
    assert cleaned.columns == table.columns
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts == {1: f"{line}\nshort one", 2: other, 3: None, 4: "", 5: "", None: ""}


def test_nearly_equal_lines_are_repeats(documents):
    rng = random.Random(9)
    lines = [" ".join(prose(rng, 60)) for _ in range(40)]
    near = [line + " ha" for line in lines]
    changed = [r["text"] for r in drop_repeated_lines(documents(*lines, *near)).where("doc_id >= 40").collect()]
    assert sum(text == "" for text in changed) >= 30  # hashing finds most of them, and what stays is whole
    assert set(changed) - {""} <= set(near)


def test_lines_with_two_of_twenty_words_changed_are_repeats(documents):
    lines = []
    for seed in (10, 43, 44, 68, 129, 149):
        one = prose(random.Random(seed), 20)
        lines += [" ".join(one), " ".join([*one[:5], "changed", *one[6:14], "words", *one[15:]])]
    texts = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(*lines)).collect()}
    assert texts == {k: "" if k % 2 else line for k, line in enumerate(lines)}


def test_short_lines_repeat_only_where_they_are_equal(documents):
    texts = ["Read more\n---", "read more!\n---", "read mores", "की", "का", "第一章", "第二章", "第一章"]
    cleaned = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(*texts)).collect()}
    assert cleaned == dict(enumerate(texts)) | {1: "---", 7: ""}


def test_lines_without_spaces_meet_their_near_copies(documents):
    line = "我们昨天在河边的小镇上看见了一座很老的石桥"
    texts = [line, line.replace("昨", "今"), "他们明年要去山里种一大片新的苹果树"]
    assert [r["text"] for r in drop_repeated_lines(documents(*texts)).orderBy("doc_id").collect()] == [line, "", texts[2]]


def test_lines_of_any_length_meet_their_near_copies(documents):
    rng, lines = random.Random(12), []
    for length, changes in ((5, 1), (10, 1), (10, 2), (20, 2), (20, 4), (30, 6)):
        for _ in range(40):
            line = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for _ in range(length)]
            copy = list(line)
            for at in rng.sample(range(length), changes):
                copy[at] = "".join(rng.choices("qrstuvwxyz", k=len(copy[at])))
            lines += [" ".join(line), " ".join(copy)]
    texts = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(*lines)).collect()}
    assert all(texts[k] == lines[k] for k in range(0, len(lines), 2))
    for first in range(1, len(lines), 80):
        assert sum(texts[k] == "" for k in range(first, first + 80, 2)) >= 36


def test_near_copies_meet_in_crowded_buckets(documents):
    rng = random.Random(13)
    lines = [" ".join(["internationalisation", "telecommunications", *prose(rng, 20)]) for _ in range(150)]
    near = [line + " ha" for line in lines]
    texts = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(*lines, *near)).collect()}
    assert [texts[k] for k in range(150)] == lines
    assert sum(texts[k] == "" for k in range(150, 300)) >= 145


def test_only_lines_that_may_be_alike_are_compared(documents, monkeypatch):
    rng, compared, compare = random.Random(14), [], line_dedup._alike
    common = ["internationalisation", "telecommunications"]
    lines = [" ".join([*common, *prose(rng, n)]) for n in range(20, 400, 20)]

    def counted(pairs, *others):
        compared.append(pairs.distinct().count())
        return compare(pairs, *others)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    texts = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(*lines, *(line + " ha" for line in lines))).collect()}
    assert texts == dict(enumerate(lines)) | {k: "" for k in range(len(lines), 2 * len(lines))}
    assert sum(compared) < 350  # of 703 pairs


def variants(rng, length, edits, copies):
    """A made-up text in copies with a few words changed each, so that most of them, but not all, are alike."""
    base, texts = [f"{word}{k}" for k, word in enumerate(prose(rng, length))], []
    for _ in range(copies):
        changed = set(rng.sample(range(length), rng.choice(edits)))
        texts.append(" ".join(f"new{rng.random()}"[:9] if k in changed else word for k, word in enumerate(base)))
    return texts


@pytest.mark.parametrize("module, compare, length, edits", [(jaccard_join, "_similar", 200, (1, 1, 2, 3)), (line_dedup, "_alike", 60, (1, 1, 3, 11))])
def test_a_large_group_of_variants_is_not_compared_pair_by_pair(documents, monkeypatch, module, compare, length, edits):
    compared, links_of = [], getattr(module, compare)

    def counted(pairs, *others):
        compared.append(pairs.distinct().count())
        return links_of(pairs, *others)

    monkeypatch.setattr(module, compare, counted)
    texts = documents(*variants(random.Random(15), length, edits, 150))
    if module is line_dedup:
        left = drop_repeated_lines(texts).where("text != ''").count()
    else:
        left = near_duplicates(texts).select("class_id").distinct().count()
    assert left == 1
    assert sum(compared) < 10 * 150, compared


def test_one_of_many_exact_copies_passes_line_dedup(spark, documents):
    text = "the first line of a copied text\n\nand its second line after a gap"
    cut = corpus_pipeline.cut_repeated_lines(spark, documents(text, text, "", None, text), "")
    assert cut.columns == ["doc_id", "text", "n_words"]
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: text, 2: "", 3: None}


def test_buckets_of_many_sets_are_those_of_each_alone():
    rng = np.random.default_rng(6)
    sets = [rng.integers(0, 2**32, n, np.uint32) for n in (3, 0, 1, 400, 0)]
    alone = [[p for run in range(9) for p in child_paths(run, s.astype(np.uint64))] if len(s) else [] for s in sets]
    assert [buckets.tolist() for buckets in first_buckets(sets, 9)] == alone
    assert first_buckets([], 9) == []
