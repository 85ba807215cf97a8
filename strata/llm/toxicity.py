"""Toxic passages by a linear-chain conditional random field over words.

Documents are labelled, words are not.  Words that occur significantly more often
in toxic documents label the words of the training documents; the field learns from
these how strongly each word, and a toxic neighbour, speak for a toxic passage.
Marginals of the forward-backward algorithm give the passages, and summed up over a
document its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.samples import is_held_out, labelled_sample
from strata.llm.texts import LOWER, WORD_BYTES, find_words, slices, text_bytes, word_hashes
from strata.workspace import read_table

#: Weights that words share by their hash.
_BUCKETS = 1 << 18

#: Log-odds to be toxic of a word that doesn't tell toxic documents from clean ones, or that training hasn't seen.
OTHER_WORD = -9.0

#: Words of one chain; the words of a longer text make several chains.
CHAIN_WORDS = 64


@dataclass
class ToxicityModel:
    """``words``: log-odds of each word bucket; ``moves``: scores of staying and changing between clean (0) and toxic (1);
    ``document``: bias and weights of a document's features."""

    words: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def marginals(self, buckets: np.ndarray) -> np.ndarray:
        """The chance of each word to be toxic; a row of ``buckets`` is a chain, filled up with -1."""
        return _forward_backward(np.where(buckets < 0, -30, self.words[buckets]), self.moves)[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document[0] + features @ self.document[1:], -30, 30)))


def _forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of toxic words, and the expected moves from state to state (2 x 2) of all chains.

    Every message is kept as the odds of toxic to clean, so nothing can overflow.
    """
    odds, m = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    before, after = np.empty_like(odds), np.ones_like(odds)
    before[:, 0] = odds[:, 0]
    for t in range(1, odds.shape[1]):
        before[:, t] = odds[:, t] * (m[0, 1] + before[:, t - 1] * m[1, 1]) / (m[0, 0] + before[:, t - 1] * m[1, 0])
    for t in range(odds.shape[1] - 2, -1, -1):
        ahead = odds[:, t + 1] * after[:, t + 1]
        after[:, t] = (m[1, 0] + m[1, 1] * ahead) / (m[0, 0] + m[0, 1] * ahead)
    both = before * after
    pair = np.stack([np.ones_like(odds[:, 1:]) * m[0, 0], m[0, 1] * odds[:, 1:] * after[:, 1:],
                     before[:, :-1] * m[1, 0], before[:, :-1] * m[1, 1] * odds[:, 1:] * after[:, 1:]])
    return both / (1 + both), (pair / pair.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


def _word_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, start and end of every word, and the number of words before each text."""
    data = LOWER[data]
    starts, ends, first = find_words(data, bounds, WORD_BYTES)
    return (word_hashes(data, starts, ends) >> np.uint64(46)).astype(np.int64), starts, ends, first


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The chain of every word and its place there, and the number of chains."""
    counts = np.diff(first)
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    chains = -(-counts // CHAIN_WORDS)
    base = np.concatenate([[0], np.cumsum(chains)])
    return np.repeat(base[:-1], counts) + within // CHAIN_WORDS, within % CHAIN_WORDS, int(base[-1])


def _features(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each document: expected toxic words (as a logarithm), the highest marginal and the expected share."""
    counts = np.diff(first)
    total = np.diff(np.concatenate([[0], np.cumsum(toxic)])[first])
    highest = np.zeros(len(counts))
    if len(toxic):
        highest[counts > 0] = np.maximum.reduceat(toxic, first[:-1][counts > 0])
    return np.stack([np.log1p(total), highest, 10 * total / np.maximum(counts, 20)], axis=1)


def _adam(weights: list[np.ndarray], gradients, steps: int, rate: float) -> None:
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        for weight, gradient, mean, square in zip(weights, gradients(step), means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def _toxic_buckets(buckets: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets found in many more toxic documents than chance allows (a likelihood ratio, for as many words as there are)."""
    pairs = np.unique(document * _BUCKETS + buckets)
    own = toxic[pairs // _BUCKETS]
    a = np.bincount(pairs[own] % _BUCKETS, minlength=_BUCKETS).astype(float)
    both = np.bincount(pairs % _BUCKETS, minlength=_BUCKETS).astype(float)
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(a > 0, a * np.log(a / both / share), 0)
                     + np.where(both > a, (both - a) * np.log((both - a) / both / (1 - share)), 0))
    return (ratio > 2 * np.log((both > 0).sum()) + 4) & (a * (1 - share) > 5 * (both - a) * share)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", documents: int = 1500, longest: int = 20_000) -> ToxicityModel:
    """Learn from about ``documents`` labelled texts of each label that aren't held out.

    Training uses only texts of at most ``longest`` bytes, which bounds what the driver
    gets.  Rows without a label or text are left out.  Without both labels every score is below 0.3.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where(
        ~is_held_out("id") & F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    model = ToxicityModel(np.full(_BUCKETS, OTHER_WORD), np.zeros((2, 2)), np.array([-3.0, 0, 0, 0]))
    if len(counts) < 2:
        return model
    # The sample of labels is small by its parameter, so it goes to the texts and not they to it.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.octet_length("text") <= longest)
    sample = texts.join(F.broadcast(labelled_sample(known, "label", "id", documents)), "id").orderBy("id", "text").toPandas()
    toxic = sample["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return model
    buckets, _, _, first = _word_buckets(*text_bytes(pa.array(sample["text"])))
    document = np.repeat(np.arange(len(sample)), np.diff(first))
    telling = _toxic_buckets(buckets, document, toxic)  # all other words share one weight, as unseen words do
    labels = telling[buckets] & toxic[document]

    chain, place, n_chains = _chains(first)
    table, truth = np.full((n_chains, CHAIN_WORDS), -1), np.zeros((n_chains, CHAIN_WORDS))
    table[chain, place], truth[chain, place] = buckets, labels
    rng = np.random.default_rng(5)
    with_toxic, clean = np.flatnonzero(truth.any(axis=1)), np.flatnonzero(~truth.any(axis=1))

    def field_gradients(step: int) -> list[np.ndarray]:
        some = np.concatenate([rng.choice(x, min(len(x), 256), replace=False) for x in (with_toxic, clean)])
        own, real, full = table[some], truth[some].astype(int), table[some] >= 0
        found, moves = _forward_backward(np.where(full, model.words[own], -30), model.moves)
        wrong = np.bincount(own[full], weights=(found - real)[full], minlength=_BUCKETS)
        seen = np.bincount((2 * real[:, :-1] + real[:, 1:]).ravel(), minlength=4).reshape(2, 2)
        return [wrong * telling / len(some), (moves - seen) / len(some) + 1e-3 * model.moves]

    _adam([model.words, model.moves], field_gradients, 150, 0.15)

    features = _features(model.marginals(table)[chain, place], first)
    weight = np.where(toxic, counts[1] / toxic.sum(), counts[0] / (~toxic).sum())
    weight /= weight.sum()

    def document_gradients(step: int) -> list[np.ndarray]:
        wrong = weight * (model.score(features) - toxic)
        return [np.concatenate([[wrong.sum()], wrong @ features]) + 1e-4 * model.document]

    _adam([model.document], document_gradients, 800, 0.05)
    return model


def _scorer(model: ToxicityModel):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            scores, spans = [], []
            for i, j in slices(bounds):
                part, own = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
                buckets, starts, ends, first = _word_buckets(part, own)
                chain, place, n_chains = _chains(first)
                table = np.full((n_chains, CHAIN_WORDS), -1)
                table[chain, place] = buckets
                toxic = model.marginals(table)[chain, place] if n_chains else np.zeros(0)
                scores.append(model.score(_features(toxic, first)))
                marked = toxic >= 0.5
                for k in range(j - i):
                    a, b = first[k], first[k + 1]
                    if not marked[a:b].any():
                        spans.append([])
                        continue
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked[a:b].astype(np.int8), [0]]))).reshape(-1, 2)
                    characters = np.concatenate([[0], np.cumsum(part[own[k]:own[k + 1]] & 0xC0 != 0x80)])
                    spans.append([{"start": int(characters[starts[a + x] - own[k]]), "end": int(characters[ends[a + y - 1] - own[k]])}
                                  for x, y in edges])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(spans, spans_type)],
                names=["id", "score", "spans"])

    return score


def toxic_passages(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A ``score`` from 0 to 1 for each whole text, and its toxic ``spans`` (``start`` and ``end`` in characters), beside the id.

    Null and empty texts have no spans and the score of a text without toxic words.  Repeated rows are scored alike.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scorer(model), f"id {kind}, score double, spans array<struct<start: bigint, end: bigint>>").withColumnRenamed(
        "id", id_column)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, as learned from labelled documents that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxic_passages(docs, fit_toxicity(docs, labels)).select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))
