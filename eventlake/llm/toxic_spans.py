"""Toxicity of texts, by a linear-chain conditional random field over their words.

The field has two states, clean and offending, and takes each line as a chain of
words. It is trained on labelled tokens: in a text labelled toxic, the words that
toxic texts hold far more often than clean ones are offending; every other word
is clean. Forward-backward gives each word's probability of being offending.
The words' odds add up to the text's evidence, which a logistic curve fitted to
the labels turns into a score; the likely words are returned as offsets.

With two states a message along the chain is one number, the log-odds of the
offending state, so all lines of a batch advance together, one word at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chunk_table import in_slices

_WORD = re.compile(r"[^\W\d_]+")
_CEILING = 30.0  # of log-odds


class Chains:
    """Lines laid end to end: where each starts, and which are still going at each step."""

    def __init__(self, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = starts[order], lengths[order]
        self.going = np.searchsorted(-self.lengths, -np.arange(1, (self.lengths[0] if len(lengths) else 0) + 1), side="right")

    def messages(self, emission: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of the offending state from a word and all before it, and from all after it."""
        forward, backward = emission.copy(), np.zeros_like(emission)
        for step in range(1, len(self.going)):
            at = self.starts[: self.going[step]] + step
            before = forward[at - 1]
            forward[at] += np.logaddexp(before + links[1, 1], links[0, 1]) - np.logaddexp(before + links[1, 0], links[0, 0])
        for step in range(len(self.going) - 1, 0, -1):
            at = self.starts[: self.going[step]] + step
            after = emission[at] + backward[at]
            backward[at - 1] = np.logaddexp(after + links[1, 1], links[1, 0]) - np.logaddexp(after + links[0, 1], links[0, 0])
        return forward, backward


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -_CEILING, _CEILING)))


def _lines(text: str) -> list[list[str]]:
    return [words for line in text.split("\n") if (words := _WORD.findall(line))]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words and of all others, of the links between states, and of the score's curve."""

    words: dict[str, float]
    other: float
    links: np.ndarray
    slope: float
    offset: float

    def marginals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's log-odds of being offending, and the number of words in each text."""
        lines = [_lines(text) for text in texts]
        lengths = np.array([len(words) for text in lines for words in text], np.int64)
        weight, other = self.words.get, self.other
        emission = np.array([weight(word.lower(), other) for text in lines for words in text for word in words])
        forward, backward = Chains(lengths).messages(emission, self.links)
        return forward + backward, np.array([sum(map(len, text)) for text in lines], np.int64)

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Each text's score, and the offsets of its words that are more likely offending than not."""
        odds, counts = self.marginals(texts)
        spans, at = [], 0
        for text, count in zip(texts, counts):
            likely = np.flatnonzero(odds[at : at + count] > 0)
            at += count
            if len(likely):
                places = [match.span() for match in _WORD.finditer(text)]
                spans.append([places[k] for k in likely])
            else:
                spans.append([])
        return _probability(self.slope * evidence(odds, counts) + self.offset), spans


def evidence(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the log of its words' summed odds; the floor where it has none."""
    total = np.zeros(len(counts))
    full = counts > 0
    if full.any():
        total[full] = np.add.reduceat(np.exp(np.clip(odds, -_CEILING, _CEILING)), (np.cumsum(counts) - counts)[full])
    return np.log(np.maximum(total, 1e-6))


def _offending_words(texts: list[set[str]], toxic: np.ndarray, min_texts: int = 3, min_ratio: float = 8.0) -> set[str]:
    """Words that toxic texts hold at least ``min_ratio`` times as often as clean ones."""
    inside = Counter(w for words, label in zip(texts, toxic) if label for w in words)
    outside = Counter(w for words, label in zip(texts, toxic) if not label for w in words)
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    return {w for w, n in inside.items() if n >= min_texts and n / n_toxic >= min_ratio * (outside[w] + 1) / (n_clean + 1)}


def train(texts: list[str], toxic: np.ndarray, rounds: int = 40, penalty: float = 0.01) -> ToxicityModel:
    """Fit the field to texts and their labels by gradient ascent on the likelihood of the token labels."""
    lines = [[[word.lower() for word in words] for words in _lines(text)] for text in texts]
    sets = [{word for words in text for word in words} for text in lines]
    offending = _offending_words(sets, toxic)
    if not offending:
        share = float(np.clip(toxic.mean() if len(toxic) else 0, 1e-3, 1 - 1e-3))
        return ToxicityModel({}, -_CEILING, np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    common = Counter(word for words in sets for word in words)
    known = {word: k + 1 for k, word in enumerate(w for w, n in common.items() if n >= 3)}  # 0: any other word
    token = np.array([known.get(word, 0) for text in lines for words in text for word in words])
    label = np.array([flag and word in offending for text, flag in zip(lines, toxic) for words in text for word in words], float)
    lengths = np.array([len(words) for text in lines for words in text], np.int64)
    chains = Chains(lengths)
    later = np.ones(len(token), bool)  # words with one before them in their line
    later[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(later)
    seen_links = np.array([[np.sum((label[later - 1] == i) & (label[later] == j)) for j in (0, 1)] for i in (0, 1)], float)

    weights, links = np.full(len(known) + 1, -3.0), np.zeros((2, 2))
    weight_sums, link_sums = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        emission = weights[token]
        forward, backward = chains.messages(emission, links)
        slope = np.bincount(token, label - _probability(forward + backward), len(weights)) - penalty * weights
        before, after = forward[later - 1], emission[later] + backward[later]
        pairs = np.stack([i * before + links[i, j] + j * after for i in (0, 1) for j in (0, 1)])
        pairs = np.exp(pairs - pairs.max(axis=0))
        link_slope = seen_links - (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2) - penalty * links
        weight_sums += slope**2
        link_sums += link_slope**2
        weights += slope / np.sqrt(weight_sums)
        links += 0.3 * link_slope / np.sqrt(link_sums)

    field = ToxicityModel({w: float(weights[k]) for w, k in known.items()}, float(weights[0]), links, 1.0, 0.0)
    odds, counts = field.marginals(texts)
    return ToxicityModel(field.words, field.other, links, *_fit_curve(evidence(odds, counts), toxic))


def _fit_curve(x: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on the slope."""
    design, theta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    ridge = np.diag([penalty, 1e-3])
    for _ in range(30):
        p = _probability(design @ theta)
        slope = design.T @ (toxic - p) - ridge @ theta
        theta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, slope)
    return float(theta[0]), float(theta[1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> ToxicityModel:
    """Train on the texts of at most ``sample_rows`` labelled ids, those with the smallest hash.

    Ids that are null or labelled both ways are left out.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most"))
        .where("toxic = _most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .select("doc_id", "toxic")
    )
    # The sample has at most sample_rows pairs of numbers.
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    return train(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1) and ``offending``, an array of (start, end) in code points.

    A null text counts as empty; a text without words has no evidence and scores low.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start: int, end: int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores, offending = [], []
            for part in in_slices(texts.tolist()):
                found, spans = shared.value.score(part)
                scores.extend(found)
                offending.extend([{"start": a, "end": b} for a, b in places] for places in spans)
            yield pd.DataFrame({"score": scores, "offending": offending})

    scored = score(F.coalesce(documents["text"], F.lit(""))).alias("_toxicity")
    return documents.select("doc_id", scored).select("doc_id", "_toxicity.score", "_toxicity.offending")
