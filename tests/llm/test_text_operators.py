import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from eventlake.llm import decontamination, language_id, quality_rules, secret_scan, sentencepiece_codec, token_files, toxic_spans, warc_records

ODD_TEXTS = [None, "", " ", "  two  spaces ", "▁marked ▁ text", "ﬁ Å\ttab\nline,  end.", "naïve Ünïcode 漢字 don't 12.5!", "a " * 3000, "same", "same"]


def test_sentencepiece_ids_are_the_library_s(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sorted(sentencepiece_codec.encode_documents(documents(*ODD_TEXTS), path).collect())
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = library.encode(text or "")
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids)), text


def test_token_files_hold_the_library_s_ids_in_order(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    shards = token_files.write_token_files(documents(*ODD_TEXTS), path, end_id=2, shard_ids=500)
    start = 0
    for row, text in zip(sorted(token_files.read_token_files(shards).collect()), ODD_TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == ids, text
        start += len(ids)


def test_strings_of_special_tokens_get_the_library_s_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made up for the test.
    texts = ["end <|endoftext|> next", "End<|endoftext|>Next, <|startoftext|>.", "<|EndOfText|> <|ENDOFTEXT|>so.", "<|endoftext|>\n<|endoftext|>", "İ, Aİ. ß, ŉ."]
    for text, ids in zip(texts, token_files.WordTokenizer(path).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_wavelet_matrix_counts_and_finds():
    ids = np.random.default_rng(2).integers(0, 40, 3000)
    matrix = token_files.WaveletMatrix.build(ids, 6)
    assert (matrix.all_ids() == ids).all() and (matrix.access(np.arange(3000)) == ids).all()
    for token in (0, 17, 39, 50):
        assert matrix.rank(token, 1234) == np.count_nonzero(ids[:1234] == token)
        assert [matrix.select(token, k) for k in range(matrix.rank(token, 3000))] == np.flatnonzero(ids == token).tolist()


def test_secrets_by_pattern_and_checksum(documents):
    # All credentials here are made up for the test.
    body = "aB3dE6gH9jK2mN5pQ8sT1vW4xY7zA0bC"[:30]
    checked = f"ghp_{body}{secret_scan.base62_checksum(body)}"
    text = f"İ Password = 'hunter22' token:abc AKIA{'Z9' * 8} {'0a' * 12} {checked} ghp_{'x' * 36} password=token=abcdef"
    rows = secret_scan.scan_documents(documents(text, None, "")).collect()
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["secrets"]] for r in rows}
    assert found == {0: [("assign", "Password = 'hunter22"), ("access", f"AKIA{'Z9' * 8}"), ("hex", "0a" * 12), ("checked", checked), ("assign", "password=token=abcdef")], 1: [], 2: []}


def test_benchmark_passages_word_by_word(spark, documents):
    passage = [f"w{k}" for k in range(12)]
    benchmark = spark.createDataFrame([("a", " ".join(passage)), ("b", "Tiny Item"), ("c", None), ("d", "...")], "item_id string, text string")
    table = documents("X " + "-".join(passage).upper() + " y", "a tiny, item; tiny item", "w0 w1 w2", None, "", "tiny item", "tiny item")
    rows = sorted(decontamination.find_passages(table, benchmark).collect())
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [
        (14, 12, ["a"]), (5, 4, ["b"]), (3, 0, []), (0, 0, []), (0, 0, []), (2, 2, ["b"]), (2, 2, ["b"]),
    ]
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(table, benchmark).collect()) == [2, 3, 4]
    assert [r["n_hit"] for r in decontamination.find_passages(table, benchmark, broadcast_windows=0).orderBy("doc_id").collect()] == [12, 4, 0, 0, 0, 2, 2]


def test_quality_counts_and_learned_rules(spark, documents):
    assert quality_rules.count_text("a b c a b c\nx x x x\na b c a b c\n \n")[:5] == (16, 16, 0, 1, 16)
    rng = random.Random(1)
    good = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit"]) + str(rng.random())[2:6] for _ in range(80)) for _ in range(60)]
    bad = [text.replace(" ", " # | ") for text in good]
    table = documents(*good, *bad, None, "")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rules = quality_rules.learn_from_labels(table, labels)
    assert rules and all(rule.precision >= 0.9 for rule in rules)
    kept = quality_rules.keep_good_documents(table, rules)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(60))


def test_languages_from_few_texts(spark, documents):
    rows = [("the house and the garden of the people", "en"), ("das Haus und der Garten der Leute", "de"), (None, "en"), ("x", None)] * 5
    model = language_id.learn_filter(spark.createDataFrame(rows, "text string, lang string"))
    found = language_id.identify_languages(documents("The people and the garden", "der Garten und das Haus", None, "12 34!", "q"), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()][:4] == ["en", "de", "und", "und"]


def test_toxic_words_are_tagged_and_scored(documents):
    # Made-up insults stand for toxic words.
    rng = random.Random(4)
    clean = [" ".join(rng.choice("red green blue cyan pink".split()) for _ in range(30)) for _ in range(80)]
    toxic = [text.replace("red", "grobble", 1) + " you snark" for text in clean[:40]]
    model = toxic_spans.train(clean + toxic, np.array([False] * 80 + [True] * 40))
    rows = toxic_spans.score_toxicity(documents("green blue pink", "blue you\nsnark pink", None, ""), model).orderBy("doc_id").collect()
    assert rows[1]["score"] > 0.5 > max(rows[k]["score"] for k in (0, 2, 3))
    assert (9, 14) in [tuple(span) for span in rows[1]["offending"]]


def test_warc_round_trip_in_chunks(spark):
    pages = [(3, "http://a", "same é"), (1, "http://b", "same é"), (2, None, None), (5, "http://c", ""), (4, "http://d", "x" * 5000), (None, "http://e", "own")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    paths = warc_records.write_archives(warc_records.mark_revisits(table), warc_records.run_dir(spark, "test-warc"))
    chunks = warc_records.read_archives(warc_records.stored(paths, "test-paths"), chunk_bytes=1000).collect()
    last = {r["page_id"]: (r["record_type"], r["refers_to"], r["bytes_so_far"]) for r in chunks if r["is_last"]}
    assert last == {1: ("response", None, 7), 3: ("revisit", 1, 7), 2: ("response", None, 0), 5: ("revisit", 2, 0), 4: ("response", None, 5000), None: ("response", None, 3)}
    parts = sorted((r["chunk_no"], bytes(r["data"])) for r in chunks if r["page_id"] == 4)
    assert len(parts) == 5 and b"".join(data for _, data in parts) == b"x" * 5000


def test_more_languages_than_one_mask_holds(spark, documents):
    # Made-up languages, each with words of its own.
    texts = {f"l{k:02}": " ".join(f"{chr(97 + k % 26) * 3}{chr(97 + k // 26) * 3}{end}" for end in ("um", "or", "et", "is")) for k in range(70)}
    model = language_id.learn_filter(spark.createDataFrame(list(texts.items()), "lang string, text string"))
    found = language_id.identify_languages(documents(*texts.values()), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == list(texts)


def test_passages_of_items_without_an_id_count_as_hits(spark, documents):
    passage = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(None, passage), ("a", "ten eleven")], "item_id string, text string")
    for limit in (0, 1000):
        rows = decontamination.find_passages(documents(f"so {passage} eleven"), benchmark, broadcast_windows=limit).collect()
        assert [(r["n_hit"], r["items"]) for r in rows] == [(11, ["a"])]
