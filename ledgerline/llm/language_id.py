"""Language of every word, and so of every document, by a linear-chain conditional random field.

A word's features are its prefixes and suffixes, its character triples, and itself if it is in the lexicon of
frequent training words. The chain's transition weights say how readily the language changes from one word to the
next, so a word that several languages share takes the language of its neighbours, and code-switched text gets its own
label for each stretch. Forward-backward gives each word's probability of each language.

The field is fitted to a bounded sample of labelled texts: of each language's distinct texts the ``SAMPLE_TEXTS`` with
the smallest hashes, or all if there are fewer, and of long ones a stretch. As their labels are for whole texts, code-switched training sequences are joined from stretches of texts
of different languages. Texts are read whole when predicted.

Rows: words are runs of letters and their marks in lower case; a text that is NULL or has none is ``und`` with score 0. If no text has a
label to learn from, every text with words is ``mis``, the code for languages without one. Neither code is learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
import regex

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
UNLABELLED = "mis"

SAMPLE_TEXTS = 400
SAMPLE_CHARS = 20_000  # of longer texts, so many characters are learned from
SEQUENCES, SEQUENCE_WORDS = 3000, 40
STEPS = 60
LEXICON_COUNT = 3

BLOCK = 256  # words that forward-backward takes as one block
WORDS_AT_ONCE = 1_000_000
MAX_WORDS = 250_000


def word_features(word: str, lexicon: set[str]) -> list[str]:
    edged = f"^{word}$"
    found = [edged[:2], edged[:3], edged[:4], edged[-2:], edged[-3:], edged[-4:]]
    found += [word[i:i + 3] for i in range(len(word) - 2)]
    if word in lexicon:
        found.append(edged)
    return found


def forward_backward(potentials: np.ndarray, begins: np.ndarray, lengths: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights of every word, each scaled to sum to 1.

    ``potentials`` has a row for every word of all texts end to end. Long texts are cut into blocks whose product of
    moves is computed first; with it the weights at every block's edge are exact, and all blocks run side by side.
    """
    labels = potentials.shape[1]
    per_text = -(-lengths // BLOCK)
    text = np.repeat(np.arange(len(lengths)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = begins[text] + nth * BLOCK
    size = np.minimum(BLOCK, lengths[text] - nth * BLOCK)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(BLOCK), "left")  # blocks longer than each position
    scaled = lambda x: x / np.maximum(x.sum(-1, keepdims=True), 1e-30)

    entering = np.full((len(text), labels), 1 / labels, potentials.dtype)
    leaving = entering.copy()
    if (per_text > 1).any():
        products = np.tile(np.eye(labels, dtype=potentials.dtype), (len(text), 1, 1))
        for t in range(BLOCK):
            now = order[:active[t]]
            step = (products[now] @ moves) * potentials[begin[now] + t][:, None, :]
            products[now] = step / np.maximum(step.max((1, 2), keepdims=True), 1e-30)
        for n in range(1, int(per_text.max())):
            now = np.flatnonzero(nth == n)
            entering[now] = scaled(np.einsum("bi,bij->bj", entering[now - 1], products[now - 1]))
        for n in range(int(per_text.max()) - 1, 0, -1):
            now = np.flatnonzero(nth == n)
            leaving[now - 1] = scaled(np.einsum("bij,bj->bi", products[now], leaving[now]))

    forward, backward = np.empty_like(potentials), np.empty_like(potentials)
    state = entering[order]
    for t in range(BLOCK):
        n = active[t]
        at = begin[order[:n]] + t
        state[:n] = scaled((state[:n] @ moves) * potentials[at])
        forward[at] = state[:n]
    state = leaving[order]
    for t in range(BLOCK - 1, -1, -1):
        n = active[t]
        at = begin[order[:n]] + t
        backward[at] = state[:n]
        state[:n] = scaled((state[:n] * potentials[at]) @ moves.T)
    return forward, backward


class LanguageField:
    """A fitted field: labels, feature weights and transition weights."""

    def __init__(self, labels: list[str], lexicon: set[str]):
        self.labels, self.lexicon = labels, lexicon
        self.features: dict[str, int] = {}
        self.weights = np.zeros((1, len(labels)), np.float32)
        self.moves = np.ones((len(labels), len(labels)), np.float32)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.emitted = np.zeros((0, len(self.labels)), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "emitted")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.forget()

    def flat_features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all words end to end, and where each word's begin. Number 0 has no weight."""
        number, flat, begins = self.features.get, [], []
        for word in words:
            begins.append(len(flat))
            flat += [number(f, 0) for f in word_features(word, self.lexicon)]
        return np.array(flat, np.int64), np.array(begins, np.int64)

    def potentials(self, words: list[str]) -> np.ndarray:
        """Each word's positive weight for each label."""
        if len(self.known) > MAX_WORDS:
            self.forget()
        known = self.known
        new = list(dict.fromkeys(w for w in words if w not in known))
        if new:
            flat, begins = self.flat_features(new)
            scores = np.add.reduceat(self.weights[flat], begins)
            known.update(zip(new, range(len(self.emitted), len(self.emitted) + len(new))))
            scores = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float32)
            self.emitted = np.concatenate([self.emitted, np.maximum(scores, 1e-12)])
        return self.emitted[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def label_words(self, texts: list[str | None]) -> list[tuple[list[str], np.ndarray]]:
        """Words of each text with their label probabilities."""
        split = [WORD.findall(t.lower()) if t else [] for t in texts]
        lengths = np.array([len(w) for w in split], np.int64)
        ends = np.cumsum(lengths)
        words = [w for own in split for w in own]
        if not words:
            return [([], np.zeros((0, len(self.labels))))] * len(texts)
        some = np.flatnonzero(lengths)
        forward, backward = forward_backward(self.potentials(words), (ends - lengths)[some], lengths[some], self.moves)
        both = forward * backward
        both /= np.maximum(both.sum(1, keepdims=True), 1e-30)
        return [(own, both[end - len(own):end]) for own, end in zip(split, ends)]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language with the most expected words in each text, and its share of them."""
        for words, chances in self.label_words(texts):
            if words:
                shares = chances.mean(0)
                yield self.labels[int(shares.argmax())], float(min(1.0, shares.max()))
            else:
                yield UNDETERMINED, 0.0


def fit_field(samples: list[tuple[str, str]], seed: int = 7) -> LanguageField:
    """Fit a field to (text, language) pairs by gradient steps on the sequences' likelihood."""
    draw = random.Random(seed)
    texts: dict[str, list[list[str]]] = {}
    for text, label in sorted(samples):
        if words := WORD.findall(text.lower()):
            texts.setdefault(label, []).append(words)
    labels = sorted(texts)
    counts = Counter(w for own in texts.values() for words in own for w in words)
    field = LanguageField(labels, {w for w, n in counts.items() if n >= LEXICON_COUNT})
    if len(labels) < 2:
        return field
    words, gold = [], []
    for _ in range(SEQUENCES):
        mixed, at = draw.random() < 0.5, draw.randrange(len(labels))
        length = 0
        while length < SEQUENCE_WORDS:
            source = draw.choice(texts[labels[at]])
            start = draw.randrange(len(source))
            stretch = source[start:start + min(draw.randint(5, 20), SEQUENCE_WORDS - length)]
            words += stretch
            gold += [at] * len(stretch)
            length += len(stretch)
            at = draw.randrange(len(labels)) if mixed else at
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    field.features = {f: i for i, f in enumerate(
        dict.fromkeys(f for w in distinct for f in word_features(w, field.lexicon)), start=1)}
    flat, begins = field.flat_features(list(distinct))
    spans = np.diff([*begins, len(flat)])
    ids, gold = np.array([distinct[w] for w in words]), np.eye(len(labels))[gold]
    weights, moves = np.zeros((len(field.features) + 1, len(labels))), np.zeros((len(labels),) * 2)
    starts = np.arange(SEQUENCES) * SEQUENCE_WORDS
    inner = np.arange(len(ids)) % SEQUENCE_WORDS > 0
    gold_moves = gold[:-1][inner[1:]].T @ gold[1:][inner[1:]]
    speed = [np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)]
    for _ in range(STEPS):
        scores = np.add.reduceat(weights[flat], begins)
        potentials = np.exp(scores - scores.max(1, keepdims=True))[ids]
        forward, backward = forward_backward(potentials, starts, np.full(SEQUENCES, SEQUENCE_WORDS), np.exp(moves))
        both = forward * backward
        both /= both.sum(1, keepdims=True)
        pairs = forward[:-1][inner[1:], :, None] * np.exp(moves) * (potentials * backward)[1:][inner[1:], None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        wrong = gold - both
        by_word = np.stack([np.bincount(ids, wrong[:, k], len(distinct)) for k in range(len(labels))], 1)
        spread = np.repeat(by_word, spans, 0)
        slope = np.stack([np.bincount(flat, spread[:, k], len(weights)) for k in range(len(labels))], 1)
        for value, up, past in ((weights, slope - 0.1 * weights, speed[0]),
                                (moves, gold_moves - pairs.sum(0) - 0.1 * moves, speed[1])):
            past += up ** 2
            value += 0.3 * up / np.sqrt(past)
    weights[0] = 0
    field.weights, field.moves = weights.astype(np.float32), np.exp(moves).astype(np.float32)
    return field


def learn_languages(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageField:
    """Fit a field to ``SAMPLE_TEXTS`` distinct texts of each language; rows without a label or a letter are left out."""
    order = F.shiftrightunsigned(F.xxhash64("text"), 1)
    usable = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        ~F.col("label").isin(UNDETERMINED, UNLABELLED) & F.col("text").rlike(r"\p{L}")).withColumn("order", order)
    # Counts by size of hash tell how far to read for enough texts, so no language has to be sorted in one place.
    level = F.floor(8 * F.log2(F.col("order") + 1.0))
    counts = (usable.select("label", "order").distinct().groupBy("label", level.alias("level")).count()
              .orderBy("label", "level").collect())
    reach, passed = {}, Counter()
    for name, size, n in counts:
        if passed[name] < SAMPLE_TEXTS:
            reach[name] = size
        passed[name] += n
    if not reach:
        return LanguageField([UNLABELLED], set())
    last = F.create_map(*[F.lit(x) for pair in reach.items() for x in pair])
    stretch = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, SAMPLE_CHARS)
    drawn = (usable.where(level <= last[F.col("label")]).groupBy("label", "order").agg(F.min(stretch).alias("text"))
             .collect())
    samples, taken = [], Counter()
    for row in sorted(drawn, key=lambda r: r.order):
        if taken[row.label] < SAMPLE_TEXTS:
            samples.append((row.text, row.label))
            taken[row.label] += 1
    return fit_field(samples)


def language(docs: DataFrame, field: LanguageField, text: str = "text") -> Column:
    """Column with each text's language and score: ``struct<lang_pred: string, score: double>``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, group, chars = [], [], 0
            for t in texts:
                group.append(t)
                chars += len(t or "")
                if chars > 6 * WORDS_AT_ONCE:
                    rows += shared.value.predict(group)
                    group, chars = [], 0
            rows += shared.value.predict(group)
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Otherwise a filter on the prediction would predict every text twice.
    return predict.asNondeterministic()(F.col(text))


def word_languages(docs: DataFrame, field: LanguageField, text: str = "text") -> Column:
    """Column with every word's own language: ``array<struct<word: string, lang: string, score: double>>``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<word: string, lang: string, score: double>>")
    def label(texts: pd.Series) -> pd.Series:
        names = shared.value.labels
        return pd.Series([[{"word": w, "lang": names[int(p.argmax())], "score": float(p.max())}
                           for w, p in zip(words, chances)]
                          for words, chances in shared.value.label_words(list(texts))], dtype=object)

    return label(F.col(text))
