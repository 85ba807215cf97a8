"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every position a
distribution over the languages.  A document pools the positions of all its words.
A word always gets the same distributions, so each distinct word is read once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from strata.llm.samples import is_held_out, labelled_sample
from strata.workspace import read_table

UNDETERMINED = "und"

#: Bytes that are read as one sequence; longer words are read in parts.
SEQUENCE_BYTES = 32

#: Distinct words whose distributions a task remembers.
_REMEMBERED = 200_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, longest first, and how many rows reach each position."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths[0])
    table = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return table, np.searchsorted(-lengths, -np.arange(width), "left")


@dataclass
class ByteNetwork:
    """Weights of both directions (first axis), and of the layer that labels positions."""

    languages: list[str]
    inputs: np.ndarray     # 2 x 256 x 3H: update gate, reset gate, candidate
    recurrent: np.ndarray  # 2 x H x 3H
    output: np.ndarray     # 2H x languages
    bias: np.ndarray

    @classmethod
    def create(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> "ByteNetwork":
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(languages, draw(2, 256, 3 * hidden, scale=0.3), draw(2, hidden, 3 * hidden, scale=hidden ** -0.5),
                   draw(2 * hidden, len(languages), scale=0.1), np.zeros(len(languages), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def _read(self, table: np.ndarray, reach: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States at every position: rows x positions x 2H.  ``trace`` gets what training needs of each step."""
        rows, width = table.shape
        hidden = self.recurrent.shape[1]
        states = np.zeros((rows, width, 2 * hidden), np.float32)
        for way in (0, 1):
            state = np.zeros((rows, hidden), np.float32)
            for t in range(width) if way == 0 else reversed(range(width)):
                n = reach[t]
                x, before = self.inputs[way][table[:n, t]], state[:n].copy()
                g = before @ self.recurrent[way]
                gates = _sigmoid(x[:, :2 * hidden] + g[:, :2 * hidden])
                update, reset = gates[:, :hidden], gates[:, hidden:]
                candidate = np.tanh(x[:, 2 * hidden:] + reset * g[:, 2 * hidden:])
                state[:n] = candidate + update * (before - candidate)
                states[:n, t, way * hidden:(way + 1) * hidden] = state[:n]
                if trace is not None:
                    trace.append((way, t, n, before, g[:, 2 * hidden:], update, reset, candidate))
        return states

    def _log_probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.output + self.bias
        logits -= logits.max(axis=-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Log-probabilities of the languages, summed over each word's positions.

        The words must be sorted, longest first.
        """
        table, reach = _padded(words)
        found = self._log_probabilities(self._read(table, reach))
        return np.where((np.arange(len(words))[:, None] < reach)[..., None], found, 0).sum(axis=1)

    def gradients(self, words: list[bytes], labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        table, reach = _padded(words)
        hidden, trace = self.recurrent.shape[1], []
        states = self._read(table, reach, trace)
        found = self._log_probabilities(states)
        mask = (np.arange(len(words))[:, None] < reach).astype(np.float32) / reach.sum()
        target = np.eye(len(self.languages), dtype=np.float32)[labels][:, None]
        loss = -float((found * target * mask[..., None]).sum())
        d_logits = (np.exp(found) - target) * mask[..., None]
        flat = d_logits.reshape(-1, len(self.languages))
        d_states = d_logits @ self.output.T
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        carried = np.zeros((2, len(words), hidden), np.float32)
        for way, t, n, before, g, update, reset, candidate in reversed(trace):
            d = carried[way, :n] + d_states[:n, t, way * hidden:(way + 1) * hidden]
            d_candidate = d * (1 - update) * (1 - candidate ** 2)
            d_update = d * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * g * reset * (1 - reset)
            d_g = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            np.add.at(d_inputs[way], table[:n, t], np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_recurrent[way] += before.T @ d_g
            carried[way, :n] = d * update + d_g @ self.recurrent[way].T
        return loss, [d_inputs, d_recurrent, states.reshape(-1, 2 * hidden).T @ flat, flat.sum(axis=0)]


def train_network(examples: dict[str, list[bytes]], *, hidden: int = 16, steps: int = 300, batch: int = 256,
                  rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Fit a network to words of each language (Adam, as many words of each in every step)."""
    rng = np.random.default_rng(seed)
    languages = sorted(k for k, words in examples.items() if words)
    network = ByteNetwork.create(languages, hidden, rng)
    means, squares = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        drawn = [(examples[languages[k]][rng.integers(len(examples[languages[k]]))][:SEQUENCE_BYTES], k)
                 for k in rng.integers(len(languages), size=batch)]
        drawn.sort(key=lambda pair: -len(pair[0]))
        _, gradients = network.gradients([w for w, _ in drawn], np.array([k for _, k in drawn]))
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for weight, gradient, mean, square in zip(network.weights, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return network


def fit_languages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  documents: int = 300, words: int = 200) -> ByteNetwork:
    """Learn the values of ``lang_column`` from about ``documents`` of each that aren't held out.

    At most ``words`` distinct words of each are used, picked by their hash, so the
    sample that the driver gets is bounded.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        ~is_held_out("id") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    drawn = F.transform(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+")), lambda w: F.struct(F.xxhash64(w), w.alias("word")))
    sample = labelled_sample(known, "lang", "id", documents).select("lang", F.slice(F.sort_array(drawn), 1, words)["word"].alias("words"))
    examples: dict[str, list[bytes]] = {}
    for lang, found in sample.orderBy("lang", "words").collect():
        # A long word, such as a sentence in a script without spaces, is learned part by part, as it is read later.
        examples.setdefault(lang, []).extend(b[k:k + SEQUENCE_BYTES] for b in map(str.encode, found) for k in range(0, len(b), SEQUENCE_BYTES))
    return train_network(examples)


def _predictor(network: ByteNetwork, evidence_words: int, text_at: int):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = regex.compile(r"\p{L}")
        known: dict[bytes, int] = {}
        evidence = np.zeros((0, len(network.languages) + 1), np.float32)

        def learn(words: list[bytes]) -> np.ndarray:
            """Evidence and length of new words, which are read in parts of bounded length."""
            parts = sorted(((w[k:k + SEQUENCE_BYTES], i) for i, w in enumerate(words) for k in range(0, len(w), SEQUENCE_BYTES)),
                           key=lambda part: -len(part[0]))
            found = np.zeros((len(words), len(network.languages) + 1), np.float32)
            found[:, -1] = [len(w) for w in words]
            for k in range(0, len(parts), 4096):
                some = parts[k:k + 4096]
                np.add.at(found[:, :-1], [i for _, i in some], network.evidence([w for w, _ in some]))
            return found

        for batch in batches:
            texts, languages, scores = batch.column(text_at), [], []
            for first in range(0, len(texts), 256):
                counts = [Counter((text.as_py() or "").encode().split()) for text in texts[first:first + 256]]
                if len(known) > _REMEMBERED:
                    known, evidence = {}, evidence[:0]
                new = list({w for c in counts for w in c if w not in known}) if network.languages else []
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    evidence = np.concatenate([evidence, learn(new)])
                for text, count in zip(texts[first:first + 256], counts):
                    if not network.languages or not count or not letter.search(text.as_py()):
                        languages.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    times = np.fromiter(count.values(), np.float64, len(count))
                    total = times @ evidence[[known[w] for w in count]]
                    pooled = total[:-1] / total[-1] * min(times.sum(), evidence_words)
                    shares = np.exp(pooled - pooled.max())
                    languages.append(network.languages[int(shares.argmax())])
                    scores.append(float(shares.max() / shares.sum()))
            found = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, network: ByteNetwork, *, text_column: str = "text", evidence_words: int = 30) -> DataFrame:
    """Add ``lang_pred``, the language of each whole text, and its ``score``.

    A document's distribution is the mean over all positions of its words, sharpened as
    if by ``evidence_words`` independent words (or as many as the text has).  A text that is
    null or has no letter is ``und`` with score 0; so is every text if the
    network knows no language.  Of equally likely languages, the first in the alphabet is taken.  Repeated rows get the same
    answer.  Columns that have the new names already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(_predictor(network, evidence_words, docs.columns.index(text_column)), schema)


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, as learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs)).drop("text")
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
