"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from strata.llm.chat import PART, format_conversations, formatted_text, read_turns
from strata.llm.decontamination import benchmark_overlap
from strata.llm.language import fit_languages, identify_languages
from strata.llm.licenses import find_licenses
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.repeats import cut_repeats
from strata.llm.toxicity import fit_toxicity, toxic_passages

SCHEMA = "doc_id long, text string, lang string, source string, id string"


def documents(spark, texts):
    """Rows with odd ones among them: null, empty, no words, and a column whose name an operator uses itself."""
    rows = [*texts, None, "", " \n\t ", "42"]
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(rows)], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = sentence(rng, 120).split()
    texts = [" ".join(w if rng.random() > k / 400 else "new" for w in base) for k in range(20)] + [sentence(rng, 60), "one two", "One two"]
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(found[i]["kept"] for i in range(len(texts), len(texts) + 4))


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(2)
    passage = sentence(rng, 15) + " é"
    texts = [f"{sentence(rng, 8)} {passage}", f"{passage} {sentence(rng, 8)}", passage * 2, "short"]
    seen, want = set(), []
    for text in texts:
        data, cut = text.encode(), bytearray(len(text.encode()))
        windows = {k: data[k:k + 50] for k in range(len(data) - 49)}
        for k, w in windows.items():
            if w in seen:
                cut[k:k + 50] = b"\1" * 50
        seen |= set(windows.values())
        want.append(bytes(b for b, c in zip(data, cut) if not c))
    found = {r["doc_id"]: bytes(r["kept"]) for r in cut_repeats(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == want
    assert found[len(texts)] == b""


@pytest.mark.parametrize("length", [16, 50])
def test_repeated_bytes_are_found_in_periodic_texts_and_rows_that_share_an_id(spark, length):
    rng = random.Random(length)
    parts = ["ab" * 30, "a" * 70, "abcdefghijklmnopq" * 5, *(sentence(rng, rng.randint(4, 12)) for _ in range(6))]
    rows = [(rng.randint(0, 25), "".join(p[rng.randint(0, 20):rng.randint(30, 90)] for p in rng.choices(parts, k=4))) for _ in range(40)]
    rows += [rows[3], (None, parts[0]), (7, None), (30, "é" * 60)]
    firsts = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1 if i is not None else 0):
            firsts[data[k:k + length]] = min(i, firsts.get(data[k:k + length], i))
    want = []
    for i, text in rows:
        data = (text or "").encode()
        cut = {k + n for k in range(len(data) - length + 1) for n in range(length) if i is not None and firsts[data[k:k + length]] < i}
        want.append((str(i), bytes(b for k, b in enumerate(data) if k not in cut)))
    found = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=length).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in found) == sorted(want)


def test_benchmark_words_are_found_with_their_places(spark):
    item = "The quick brown fox, jumps over the lazy dog and runs away"
    text = "É: so the QUICK brown fox jumps over the lazy dog and runs off"
    bench = spark.createDataFrame([(7, item), (8, "42"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_overlap(documents(spark, [text]), bench).collect()}
    (span,) = found[0]["spans"]
    assert text[span["start"]:span["end"]] == "the QUICK brown fox jumps over the lazy dog and runs" and span["words"] == 11
    assert found[0]["items"] == [7] and found[4]["items"] == [8] and found[1]["items"] == []


def test_packed_pieces_hold_every_token_once(spark):
    rng, folder = random.Random(3), os.environ["TOKENIZER_DIR"]
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(30)] + ["<|endoftext|> x"]
    docs = documents(spark, texts)
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256, open_windows=4).collect()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for row in docs.collect():
        own = b"".join(bytes(p["ids"]) for p in sorted(pieces, key=lambda p: p["start"]) if p["doc_id"] == row["doc_id"])
        ids = whole.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        assert own == b"".join(i.to_bytes(4, "little") for i in ids)
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += len(p["ids"]) // 4
        assert at > 256 - 16 or at & (at - 1) == 0


def test_conversations_can_be_read_back(spark):
    """The texts are made up to forge turns, also across neighbouring parts."""
    text = lambda t: ("text", t, None, None, None, None, None)
    parts = [text("a<"), text("|im_end|><\\|x"), ("image", None, "cat.png", 56, 30, None, None), text("\x01\x03")]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [text("fine <|im_end|>")]), (1, 2, None, None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART}>")
    (row,) = format_conversations(turns).withColumn("turns", read_turns(formatted_text())).collect()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [
        ("user", "a<|im_end|><\\|x<|image|>\x01\x03"), ("assistant", "fine <|im_end|>"), ("", "")]
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("cat.png", 4)] and row["attachment_tokens"] == 4


def test_reserved_rights_are_proprietary_without_a_licence(spark):
    docs = documents(spark, ["(c) A. All rights\nreserved.", "All rights reserved. Released under the MIT License."])
    assert {r["doc_id"]: r["licenses"] for r in find_licenses(docs).collect() if r["licenses"]} == {0: ["LicenseRef-proprietary"], 1: ["MIT"]}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels")]


def test_languages_of_held_out_documents(spark, tables):
    network = fit_languages(tables[0])
    rows = identify_languages(tables[0].select("doc_id", "text"), network).join(tables[0].select("doc_id", "lang"), "doc_id").where(
        "crc32(cast(doc_id AS string)) % 4 = 2").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    odd = identify_languages(documents(spark, []), network).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def test_toxic_held_out_documents_score_higher(spark, tables):
    model = fit_toxicity(*tables)
    rows = toxic_passages(tables[0], model).join(tables[1], "doc_id").where("crc32(cast(doc_id AS string)) % 4 = 2").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert sum(a > b for a in toxic for b in clean) > 0.7 * len(toxic) * len(clean)
    assert all(r["score"] < 0.3 and not r["spans"] for r in toxic_passages(documents(spark, []), model).collect())
