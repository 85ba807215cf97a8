"""Corpus operators and pipeline stages on inputs that are rare but real: no labels, endless blanks, repeated rows, empty tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer
from strata.llm.language import  train_network
from strata.llm.packing import pack_documents
from strata.llm.quality import quality_verdicts
from strata.workspace import Lakehouse
from .test_corpus import SCHEMA, documents, sentence


def test_a_million_blanks_in_a_row(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b"
    pieces = pack_documents(documents(spark, [text]), os.path.join(folder, "byte_bpe_50k.tiktoken")).where("doc_id = 0").orderBy("start").collect()
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids + [1]
    assert np.array_equal(np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4"), ids)


def test_language_gradients_equal_differences(spark):
    """Backpropagation through time against the loss at slightly changed weights."""
    network = train_network({"x": [b"ab", b"abc"], "y": [b"ba", b"z"]}, hidden=3, steps=2)
    words, labels = [b"abca", b"ba", b"z"], np.array([0, 1, 1])
    _, gradients = network.gradients(words, labels)
    for weight, gradient in zip(network.weights, gradients):
        for at in list(np.ndindex(weight.shape))[::7]:
            old, losses = weight[at], []
            for step in (1e-3, -1e-3):
                weight[at] = old + step
                losses.append(float(network.gradients(words, labels)[0]))
            weight[at] = old
            assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-3)


def test_repeated_rows_don_t_change_verdicts(spark):
    """Five of forty pages share a menu, more than a twentieth, also if most other pages are listed twice."""
    rng = random.Random(6)
    menu = sentence(rng, 10)
    pages = [(i, (f"{menu}\n" if i < 5 else "") + sentence(rng, 80), None, "host", "x") for i in range(40)]
    once = quality_verdicts(spark.createDataFrame(pages, SCHEMA)).collect()
    twice = quality_verdicts(spark.createDataFrame(pages + 4 * pages[5:], SCHEMA)).distinct().collect()
    assert {r["doc_id"] for r in once if r["boilerplate_lines"]} == set(range(5)) and sorted(once) == sorted(twice)
