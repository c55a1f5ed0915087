"""Phrase mining, ranked search and byte-level encoding against brute-force versions and the public tokenizer library.

All texts here are made up for the tests.
"""

from collections import Counter
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
import tiktoken

from ledgerline.llm import byte_bpe, collocations, lexical_search, reports

from .test_corpus_operators import LONG, ODD, SCHEMA, some_words, table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file()), special_tokens={})


def test_words_are_merged_as_the_library_does(library):
    ranks, draw = byte_bpe.read_ranks(rank_file()), random.Random(1)
    words = ["".join(draw.choices("abcdeéhinrst漢🙂", k=draw.randint(1, 30))) for _ in range(2000)] + ["a" * 5000, "\x00\x7f"]
    for word in words:
        assert byte_bpe.encode_word(word.encode(), ranks) == library._encode_single_piece(word), word


def test_texts_are_encoded_whole_and_decoded(spark, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 300)  # so that there are many blocks
    texts = [*ODD, "it's we'll 12  x\n\n y ", "same", "same", *(" ".join(some_words(s, 40)) for s in range(30))]
    docs = table(spark, texts).repartition(3)
    rows = byte_bpe.decode(byte_bpe.encode(docs, rank_file(), "doc_id"), rank_file()).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text) and r.n_tokens == len(ids) and bytes(r.decoded) == text.encode()


def folder(spark, path, docs, items=()):
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_document_tokens_give_digests(spark, library, tmp_path):
    found = reports.document_tokens(spark, folder(spark, tmp_path, table(spark, ["Zwei Wörter", None])))
    digest = lambda b: hashlib.sha256(b).hexdigest()
    ids = library.encode_ordinary("Zwei Wörter")
    assert {tuple(r) for r in found.collect()} == {
        (0, len(ids), digest(np.array(ids, "<u4").tobytes()), digest("Zwei Wörter".encode())), (1, 0, digest(b""), digest(b""))}


def ranked_by_scoring_all(texts, items, limit):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in d for d in docs) + 1)))
    result = []
    for item, text in items:
        weights = [(w, weight(w)) for w in terms(text)]
        scores = [(-sum(v * (10 ** 9 * d[w] // (1000 * d[w] + 12 * (75 + 25 * sum(d.values()) * n // total))) for w, v in weights if d[w]), i)
                  for i, d in enumerate(docs)]
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:limit], 1) if s < 0]
    return result


@pytest.mark.parametrize("in_blocks", [False, True])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, in_blocks):
    if in_blocks:
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 60)
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    draw = random.Random(8)
    texts = ODD + [" ".join(some_words(s % 90, 5 + s % 40)) for s in range(200)] + ["hazel1 HAZEL1-hazel1", "Été été"]
    items = [(i, " ".join(some_words(i, draw.randint(1, 25)))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "hazel1 hazel1 été"), (53, "...")]
    queries = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = lexical_search.best_documents(table(spark, texts).repartition(3), queries, "doc_id", "item_id", limit=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranked_by_scoring_all(texts, items, 7))


def test_balls_skip_documents_but_lose_none():
    draw = np.random.default_rng(3)
    # Documents of forty topics with ten terms of their own each.
    terms = [np.unique(np.concatenate([topic * 10 + draw.integers(0, 10, 6), draw.integers(400, 420, 4)])) for topic in range(40) for _ in range(50)]
    edges = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
    rows = lexical_search.Vectors(edges, np.concatenate(terms), draw.integers(1, 1000, edges[-1]))
    tree, best, dense = lexical_search.BallTree(rows, 420), [], np.zeros(420, np.int64)
    query = np.array([31, 33, 37, 405])
    dense[query] = 1
    scored = tree.search(query, np.ones(4, np.int64), dense, list(range(len(terms))), best, 10)
    scores = rows.dot(dense)
    assert sorted(s for s, _ in best) == np.sort(scores)[-10:].tolist() and scored < len(terms) / 4


def mined_by_counting(rows, least, best):
    """Every phrase counted with its own loop over all texts, and the rules applied one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = lambda short, long: any(long[i:i + len(short)] == short for i in range(len(long) - len(short) + 1))
    found = []
    for (lang, phrase), a in candidates.items():
        if any(l == lang and len(p) > len(phrase) and inside(phrase, p) and 100 * b >= 80 * a for (l, p), b in candidates.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found.append((lang, " ".join(phrase), a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for r in found:
        ranks[r[0]] += 1
        if ranks[r[0]] <= best:
            yield (r[0], ranks[r[0]], *r[1:])


@pytest.mark.parametrize("shard_words", [40, 1_500_000])
def test_phrases_match_counting_them_all(spark, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    draw = random.Random(6)
    words = "ab cd ef gh in of the The a\x00b é x.y \x1c".split(" ")
    rows = [(draw.choice(["aa", "bb", None]), "".join(w + draw.choice(["  ", " ", "\t", " ", " ", ", ", "\n"]) for w in draw.choices(words, k=12)))
            for _ in range(150)]
    rows += [("aa", "one and only place")] * 8 + [("aa", None), ("aa", ""), ("cc", "..."), ("bb", LONG[:3000])]
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string").repartition(3)
    found = collocations.collocations(docs, least=5, best=60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(mined_by_counting(rows, 5, 60))


def test_empty_tables(spark):
    docs, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, rank_file(), "doc_id"), rank_file()).count() == 0
    assert lexical_search.best_documents(docs, items, "doc_id", "item_id").count() == 0
    assert lexical_search.best_documents(table(spark, ["x"]), items, "doc_id", "item_id").count() == 0
    assert lexical_search.best_documents(docs, spark.createDataFrame([(1, "x")], items.schema), "doc_id", "item_id").count() == 0
    assert collocations.collocations(docs.withColumn("lang", F.lit("x"))).count() == 0
