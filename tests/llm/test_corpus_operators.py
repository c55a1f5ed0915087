"""Corpus operators against brute-force versions and exact round trips.

All texts here are made up for the tests. Every operator also gets odd rows: NULL and empty texts, repeated rows, a very
long text, further columns with names the operators use themselves, and an empty table.
"""

from collections import Counter
from itertools import combinations
import math
import os
from pathlib import Path
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import (decontamination, fingerprints, jaccard_join, language_id, lattice, lattice_lm, license_scan, line_dedup, packing,
                            prefix_tokens, sharding)
from ledgerline.llm.components import connected_components
from ledgerline.llm.decontamination import with_test_items

SCHEMA = "doc_id long, text string, score string, hash string"


def vocabulary(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def some_words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()) + str(draw.randint(0, 30))
            for _ in range(n)]


LONG = " ".join(some_words(1, 30_000))
ODD = [None, "", " \n ", "one", "Zwei Wörter", LONG, LONG, "a<|endoftext|>b", "漢字 🙂▁x\x85y"]


def test_every_prefix_has_the_encoder_s_count():
    counter = prefix_tokens.PrefixCounter(vocabulary())
    count = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    draw = random.Random(3)
    parts = [*"abc '\n\tsltrevdm1.é漢<|>", "<|endoftext|>", "ing", "the "]
    texts = ["it's we'll they'rehere", "a  b\n\n  c", *("".join(draw.choices(parts, k=25)) for _ in range(100))]
    for text in texts:
        expected = [count(text[:i]) for i in range(len(text) + 1)]
        assert counter.table(text).tolist() == expected
        for limit in (0, 1, 5):
            reach = max(i for i, n in enumerate(expected) if n <= limit)
            assert counter.total_and_reach(text, limit) == (expected[-1], reach)


def test_token_totals_and_stored_tables(spark):
    docs = table(spark, ODD)
    encoder = Tokenizer.from_file(vocabulary())
    for row in prefix_tokens.token_totals(docs, vocabulary(), 10).collect():
        assert row.n_tokens == len(encoder.encode(row.text or "", add_special_tokens=False).ids)
    stored = table(spark, ["the cat sat"]).select(prefix_tokens.prefix_counts(F.col("text"), vocabulary()).alias("t"))
    row = stored.select(prefix_tokens.tokens_before(F.col("t"), 3).alias("n"),
                        prefix_tokens.chars_within(F.col("t"), 2).alias("c")).first()
    assert (row.n, row.c) == (1, 7)


def test_languages_of_held_out_texts_and_mixed_ones(spark):
    draw = random.Random(5)
    syllables = {"aa": "lo mi ra tu ne".split(), "bb": "sch ung keit ver zu".split()}
    text = lambda lang, n=30: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    learned = [(text(lang), lang) for lang in syllables for _ in range(60)]
    field = language_id.learn_languages(spark.createDataFrame(learned + [(None, "aa"), ("x", None)], "text string, lang string"))
    tests = [text("aa"), text("bb"), None, "", "12 34", text("bb", 9000), "½ ② Ⅷ"]
    found = table(spark, tests)
    found = found.select("doc_id", language_id.language(found, field).alias("r")).orderBy("doc_id").collect()
    assert [r.r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und", "bb", "und"]
    words, chances = field.label_words([text("aa", 12) + " " + text("bb", 12)])[0]
    labels = [field.labels[i] for i in chances.argmax(1)]
    assert labels == ["aa"] * 12 + ["bb"] * 12


def test_every_language_is_learned_from_distinct_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language_id, "fit_field", learned.extend)
    rows = [(f"kopie {i}", "copied") for i in range(5) for _ in range(600)]
    rows += [("12 " + "langer text " * 3000 + str(i), "long") for i in range(3)] + [(f"text {i}", "many") for i in range(3000)]
    language_id.learn_languages(spark.createDataFrame(rows + [("12", "digits")], "text string, lang string"))
    assert Counter(label for _, label in learned) == {"copied": 5, "long": 3, "many": language_id.SAMPLE_TEXTS}
    assert len({text for text, label in learned if label != "long"}) == 5 + language_id.SAMPLE_TEXTS
    assert {len(text) for text, label in learned if label == "long"} == {language_id.SAMPLE_CHARS}


def test_language_stage_keeps_unlabelled_documents_and_drops_mixed_ones(spark):
    kept = lambda rows: {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()}
    assert kept([(1, "some words", None), (2, "12 34", None), (3, None, None)]) == {1: None}
    words = {"aa": "lomira tunelo", "bb": "schung keitver", "cc": "qixwy pyxqi"}
    rows = [(i, f"{text} " * 10, lang) for i, (lang, text) in enumerate(words.items())]
    mixed = " ".join(f"{text} " * 10 for text in words.values())
    assert kept(rows + [(7, words["bb"], None), (8, mixed, None), (9, mixed, "aa")]) == {
        0: "aa", 1: "bb", 2: "cc", 7: "bb", 9: "aa"}


def test_the_language_stage_predicts_each_text_once(spark, capsys):
    docs = spark.createDataFrame([(1, "lomira tunelo", "aa"), (2, "schung keitver", "bb")], "doc_id long, text string, lang string")
    corpus_pipeline.keep_known_languages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_blocks_do_not_change_forward_backward(monkeypatch):
    draw = np.random.default_rng(1)
    potentials, moves = draw.random((900, 3)), draw.random((3, 3)) + 0.1
    both = []
    for block in (64, 1000):
        monkeypatch.setattr(language_id, "BLOCK", block)
        forward, backward = language_id.forward_backward(potentials, np.array([0, 5]), np.array([5, 895]), moves)
        both.append(forward * backward / (forward * backward).sum(1, keepdims=True))
    assert np.allclose(*both)


def brute_force_links(texts):
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    linked = {i: {i} for i in range(len(sets))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                linked[i].add(j)
                linked[j].add(i)
    groups = {i: min(own) for i, own in linked.items()}
    for _ in sets:
        groups = {i: min(groups[j] for j in own) for i, own in linked.items()}
    return {i: (groups[i], len(own) - 1) for i, own in linked.items()}


def test_similar_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)  # so that groups are compared in blocks
    draw, texts = random.Random(2), list(ODD)
    for seed in range(4):
        base = some_words(seed, 200)
        for _ in range(15):
            changed = list(base)
            for _ in range(draw.randint(0, 6)):
                changed[draw.randrange(len(changed))] = "new" + str(draw.random())
            texts.append(" ".join(changed))
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(table(spark, texts), "doc_id").collect()}
    assert found == brute_force_links(texts)
    kept = jaccard_join.first_of_each_group(table(spark, texts), "doc_id")
    assert kept.count() == len({group for group, _ in found.values()}) and kept.columns == ["doc_id", "text", "score", "hash"]


def test_members_of_a_core_are_counted_and_not_compared(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    base, texts = some_words(9, 400), []
    for n in range(120):  # each differs from the base in one word, and a few in many
        changed = list(base)
        for place in ([3 * n] if n % 30 else range(n % 7, 400, 45)):
            changed[place] = f"new{n}"
        texts.append(" ".join(changed))
    compared = spark.sparkContext.accumulator(0)
    real = jaccard_join.meetings

    def counted(placed):
        compared.add(real(placed).count())
        return real(placed)

    monkeypatch.setattr(jaccard_join, "meetings", counted)
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(table(spark, texts), "doc_id").collect()}
    assert found == brute_force_links(texts)
    in_bands = 24 * len(texts)
    assert compared.value < 3 * in_bands  # every two blocks of all members would take eight rows for each


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = dict(connected_components(edges, "a", "b").collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_lattice_sums_all_segmentations():
    scores = {"▁a": -1.0, "▁": -3.0, "a": -2.0, "b": -1.5, "ab": -2.5, "▁ab": -4.0} | {f"<0x{b:02X}>": -9.0 for b in range(256)}
    sums = lattice.Lattice(scores)
    whole = [(-4.0,), (-1.0, -1.5), (-3.0, -2.5), (-3.0, -2.0, -1.5)]
    # The words around "ab" have letters outside the vocabulary, the start mark among them, and must not change it.
    words = ["é▁", "ab", "x" * 30]
    found = sums.log_probabilities(words)
    assert math.isclose(found[1], math.log(sum(math.exp(sum(s)) for s in whole)))
    assert math.isclose(found[0], -3.0 - 2 * 9.0 - 3 * 9.0) and math.isclose(found[2], -3.0 - 30 * 9.0)
    assert math.isclose(sums.expected_pieces(words)["<0x78>"], 30)
    counts = sums.expected_pieces(["ab"])
    weight = [math.exp(sum(s)) for s in whole]
    assert math.isclose(counts["▁ab"], weight[0] / sum(weight)) and math.isclose(counts["ab"], weight[2] / sum(weight))


def test_a_document_s_score_sums_all_its_segmentations(spark, monkeypatch):
    share = {"▁": 0.2, "▁a": 0.1, "a": 0.15, "b": 0.1, "ab": 0.05, "▁ab": 0.1} | {f"<0x{i:02X}>": 0.0005 for i in range(256)}
    end = 0.02
    monkeypatch.setattr(lattice_lm, "learn_pieces", lambda *_: ({p: math.log(s) for p, s in share.items()}, math.log(end)))
    monkeypatch.setattr(lattice_lm, "BLOCK_DOCS", 2)

    def ways(marked):
        return 1.0 if not marked else sum(s * ways(marked[len(p):]) for p, s in share.items() if marked.startswith(p))

    texts = ["ab a", "AB\n\tabab  b", "", "bab " * 50]
    rows = lattice_lm.score_documents(table(spark, texts), vocabulary("piece_bpe_32k.model"), "doc_id", F.lit(True)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = sum(math.log10(ways("▁" + w)) for w in texts[row.doc_id].lower().split()) + math.log10(end)
        assert math.isclose(row.score, expected, rel_tol=1e-9)


def test_pieces_are_learned_from_every_occurrence(spark):
    counts = spark.createDataFrame([(b"ab", 300), (b"cd", 1)], "word binary, trained long")
    scores, end = lattice_lm.learn_pieces(counts, vocabulary("piece_bpe_32k.model"), 50)
    assert math.isclose(sum(map(math.exp, scores.values())) + math.exp(end), 1)
    words = lattice.Lattice(scores).log_probabilities(["ab", "cd"])
    assert words[0] > words[1] + 3


def test_document_scores_and_their_baseline(spark):
    texts = ["The cat sat", "the CAT ran", None, "", "unseen words", "the the\tthe", LONG, ODD[-1]]
    docs = table(spark, texts).repartition(3)
    learned = F.col("doc_id") < 4
    rows = lattice_lm.score_documents(docs, vocabulary("piece_bpe_32k.model"), "doc_id", learned).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    counts = Counter(w for t in texts[:4] for w in split(t))
    total, distinct = sum(counts.values()) + 4, len(counts) + 1
    base = lambda n: math.log10((n + 1) / (total + distinct + 1))
    for row in rows:
        words = split(texts[row.doc_id])
        assert (row.n_tokens, row.train_tokens) == (len(words) + 1, total)
        assert row.n_known == sum(w in counts for w in words) + 1
        assert math.isclose(row.base_score, sum(base(counts[w]) for w in words) + base(4), rel_tol=1e-9)
        assert -math.inf < row.score < 0 and -math.inf < row.remembered_score < 0
    assert len(rows) == len(texts)


def test_fingerprints_add_up_and_tell_likeness(spark):
    row = spark.createDataFrame([("One here. Two there.\nThree.", "Three.\nTwo there. One here.", "One here.", "Two there. Three.",
                                  "One here. Two there. Four.", None)], "a string, b string, c string, d string, e string, n string")
    prints = row.select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in row.columns])
    near = lambda x, y: fingerprints.likeness(F.col(x), F.col(y))
    found = prints.select(F.expr("a = b").alias("order"), (fingerprints.add(F.col("c"), F.col("d")) == F.col("a")).alias("sum"),
                          (fingerprints.remove(F.col("a"), F.col("c")) == F.col("d")).alias("rest"),
                          near("a", "b").alias("same"), near("a", "e").alias("close"), near("c", "d").alias("far"),
                          near("n", "n").alias("none")).first()
    assert found.order and found.sum and found.rest and found.same == found.none == 1.0
    assert found.far < 0.3 < found.close < 0.8


@pytest.mark.parametrize("ids", [[5], [3, 1, 2], list(range(0, 500, 7))])
def test_next_document_wraps_round(spark, ids):
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(3)
    order = sorted(ids, reverse=True)
    found = {r.doc_id: int(r.following) for r in fingerprints.with_next(docs, "doc_id", "text", "following").collect()}
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_packed_pieces_give_back_every_token_within_the_limits(spark):
    limits = packing.Limits(tokens=64, segments=5, loss_tokens=40)
    texts = ODD[:5] + [" ".join(some_words(s, 1 + s * 3)) for s in range(40)] + ODD[7:]
    docs = table(spark, texts).withColumn("prompt", F.lit("Say it: ")).repartition(2)
    rows = packing.pack_examples(docs, vocabulary(), "doc_id", prompt="prompt", limits=limits).collect()
    encoder, ids, places = Tokenizer.from_file(vocabulary()), {}, {}
    prompt = encoder.encode("Say it: ", add_special_tokens=False).ids
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        assert ids[i] == prompt + encoder.encode(text or "", add_special_tokens=False).ids + [1]
    for own in places.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) <= 64 and len(own) <= 5 and sum(r.loss_tokens for r in own) <= 40


def test_test_items_are_found_with_replaced_words_only_where_they_are(spark):
    item, short = some_words(50, 30), "seven red apples fell down"
    changed = list(item)
    changed[9], changed[20] = "other", "words"
    around = " ".join(some_words(60, 50))
    docs = table(spark, [f"{around} {' '.join(item)}", f"{' '.join(changed).upper()} {around}", around, " ".join(item[:8]), f"So {short}!", *ODD])
    items = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, "the")], "item_id long, text string")
    found = {r.doc_id: [(x.item_id, x.start_word, x.n_equal) for x in r.test_items] for r in with_test_items(docs, items).collect()}
    assert {k: v for k, v in found.items() if v} == {0: [(1, 50, 30)], 1: [(1, 0, 28)], 4: [(2, 1, 5)]}


@pytest.mark.parametrize("length", [5, 9, 10, 15, 16, 20])
def test_test_items_are_found_whichever_fifth_is_replaced(length):
    item = [f"word{i}" for i in range(length)]
    searched = decontamination.TestItems([(1, " ".join(item))])
    places = [p for n in range(1, length // 5 + 1) for p in combinations(range(length), n)]
    texts = ["so " + " ".join("other" if i in p else w for i, w in enumerate(item)) + " it is" for p in places]
    found = searched.find(pd.Series(texts))
    assert [[(x[0], x[3]) for x in rows] for rows in found] == [[(1, length - len(p))] for p in places]


def apart(a, b):
    """0 or 1 edits between two lines, or 2 for more."""
    if a == b:
        return 0
    i = len(os.path.commonprefix([a, b]))
    return 1 if a[i + 1:] in (b[i + 1:], b[i:]) or a[i:] == b[i + 1:] else 2


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(5)
    bases = ["".join(draw.choices("abcdé 12", k=n)) for n in (10, 11, 40, 128, 129, 257, 700)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(3):
            line, at = draw.choice(bases), draw.randrange(10)
            lines.append(draw.choice([line, line[:at] + line[at + 1:], line[:at] + "x" + line[at:], line[:at] + "y" + line[at + 1:]]))
        texts.append("\n".join(lines))
    texts += ODD[:5] + ["short\n\nshort"]
    lines = [(d, i, x.strip(" ").lower()) for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n")) if len(x.strip(" ")) >= 10]
    expected = {}
    for d, i, line in lines:
        earlier = [(a, b, apart(line, x)) for a, b, x in lines if (a, b) < (d, i) and apart(line, x) < 2]
        if earlier:
            expected[d, i] = min(earlier)
    found = {(r.doc_id, r.line): (r.kept_key, r.kept_line, r.distance) for r in line_dedup.repeated_lines(table(spark, texts), "doc_id").collect()}
    assert found == expected
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table(spark, texts), "doc_id").collect()}
    for d, text in enumerate(texts):
        rest = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (d, i) not in expected)
        assert left.get(d, "") == rest or (d not in left and not rest.strip())


def test_variants_grow_with_the_lines_that_differ_in_one_stretch(spark, monkeypatch):
    sizes = {}
    real = line_dedup.written
    monkeypatch.setattr(line_dedup, "written", lambda df, name: sizes.setdefault(name, []).append(real(df, name)) or sizes[name][-1])
    text = "".join(random.Random(2).choices("abcdef ", k=1000))
    for n in (100, 200):
        found = line_dedup.repeated_lines(table(spark, [f"{text[:500]}{i:05}{text[505:]}" for i in range(n)]), "doc_id")
        # A counter differs in one digit from that of an earlier line unless it is the first of all.
        assert found.count() == n - 1
    few, many = (df.count() for df in sizes["shared-variants"])
    assert many < 2.2 * few


def test_licences_of_notices_and_directories(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "print(1)"), ("a/b/c/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/d/y.py", None), ("z.py", "All rights reserved."), ("q/w.py", "the license of the poet and the version of the work"), (None, "x"),
    ], "path string, text string")
    found = {r.path: (r.license, r.license_from) for r in license_scan.scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "file"), "a/b/x.py": ("MIT", "a"), "a/b/c/COPYING.txt": ("Apache-2.0", "file"),
                     "a/b/c/d/y.py": ("Apache-2.0", "a/b/c"), "z.py": ("all-rights-reserved", "file"), "q/w.py": (None, None), None: (None, None)}


def test_full_licence_texts_headers_and_tags(spark):
    text = lambda name: (Path(license_scan.__file__).parent / "licenses" / f"{name}.txt").read_text()
    holder = "Copyright (c) 2021, Some Author. All rights reserved.\n\n"  # made up for the test
    apache = license_scan.HEADERS["Apache-2.0"][0]
    files = {
        "m/LICENSE": ("MIT License\n\n" + holder + text("MIT"), "MIT"), "m/x.py": ("print(1)", "MIT"),
        "a/LICENSE": (text("Apache-2.0").split("APPENDIX")[0], "Apache-2.0"), "b/LICENSE": (holder + text("BSD-3-Clause"), "BSD-3-Clause"),
        "b2/COPYING": (holder + text("BSD-2-Clause"), "BSD-2-Clause"), "i/LICENSE": (holder + text("ISC"), "ISC"), "g/COPYING": (text("GPL-2.0"), "GPL-2.0"),
        "s.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), "t.c": ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "GPL-2.0 OR MIT"),
        "h.py": ("# " + apache.replace("\n", "\n# ") + "\n\nimport os", "Apache-2.0"), "h.c": ("/*\n" + holder + text("MIT") + "*/\nint x;", "MIT"),
        "one.txt": ("MIT", None), "r.txt": (holder, "all-rights-reserved"),
    }
    rows = spark.createDataFrame([(k, v[0]) for k, v in files.items()], "path string, text string")
    assert {r.path: r.license for r in license_scan.scan_licenses(rows).collect()} == {k: v[1] for k, v in files.items()}


def test_shards_keep_groups_and_balance(spark):
    draw = random.Random(9)
    rows = [(i, draw.randint(0, 300), draw.randint(1, 1000)) for i in range(3000)] + [(5000 + i, 999, 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, copies long, size long")
    placed = sharding.assign_shards(docs, F.col("copies"), F.col("size"), "doc_id", 4).collect()
    shards = [[r for r in placed if r.shard == s] for s in range(4)]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards) and len(placed) == len(rows)
    assert len({(r.copies, r.shard) for r in placed}) == len({r.copies for r in placed})
    loads = [sum(r.size for r in own) for own in shards]
    assert max(loads) - min(loads) < 0.01 * sum(loads)


def test_empty_tables(spark):
    docs = table(spark, [])
    assert prefix_tokens.token_totals(docs, vocabulary(), 5).count() == 0
    assert docs.select(language_id.language(docs, language_id.learn_languages(docs.withColumn("lang", F.lit("x"))))).count() == 0
    assert jaccard_join.similar_documents(docs, "doc_id").count() == 0
    assert lattice_lm.score_documents(docs, vocabulary("piece_bpe_32k.model"), "doc_id", F.lit(True)).count() == 0
    assert fingerprints.with_next(docs, "doc_id", "text", "following").count() == 0
    assert packing.pack_examples(docs, vocabulary(), "doc_id").count() == 0
    assert with_test_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert line_dedup.repeated_lines(docs, "doc_id").count() == 0
    assert license_scan.scan_licenses(docs.withColumnRenamed("hash", "path")).count() == 0
    assert sharding.assign_shards(docs, F.col("text"), F.length("text"), "doc_id").count() == 0
