"""Packed pieces against an exact rebuild of every document's tokens."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scrubline.llm.packing import pack_documents
from scrubline.llm.word_tokens import WordEncoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_encoder_gives_the_tokenizers_ids(vocabulary):
    plain, fast = Tokenizer.from_file(vocabulary), WordEncoder(vocabulary)
    texts = [
        "", " ", "It's we'll they'd 'S o'clock ''s", "x² 1234 ½ _a_b_ __ a-b", "ÀÉÖß ªº µ ÿ Ǆ ʰ", "a\x1cb\x1fc \x85d\xa0e",
        "é İstanbul ΑΣ ΣΑΣ", "中文 text \U0001f600!", "<|endoftext|> a<|b", "A" * 5000, "\x00\x01 \x7f \xad soft\xadhyphen",
    ]
    texts += ["".join(map(chr, range(i, i + 64))) for i in range(0, 0x300, 16)]
    for text in texts * 2:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_pieces_rebuild_documents_and_fill_sequences(spark, vocabulary):
    texts = ["one two three", None, "", "word " * 300, "Ärger, 12 times", "one two three"] * 3
    ids = [1, 2, None, 4, 5, 1] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id bigint, text string, start int")
    pieces = pack_documents(docs.repartition(5), vocabulary, length=64).collect()
    sequences, lengths = defaultdict(list), []
    for p in pieces:
        assert len(p["token_ids"]) == 4 * p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p))
        if p["start"] == 0:
            lengths.append(p["doc_tokens"])
    line = []
    for number in range(len(sequences)):
        at = 0
        for offset, length, p in sorted(sequences[number], key=lambda x: x[0]):
            assert offset == at
            at += length
            line.append(p)
        assert at == 64 or number == len(sequences) - 1
    plain, documents, ids_so_far = Tokenizer.from_file(vocabulary), [], b""
    for p in line:
        assert p["start"] * 4 == len(ids_so_far)
        ids_so_far += p["token_ids"]
        assert p["continues"] == (len(ids_so_far) < 4 * p["doc_tokens"])
        if not p["continues"]:
            documents.append((p["id"], np.frombuffer(ids_so_far, "<u4").tolist()))
            ids_so_far = b""
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in zip(ids, texts)]
    assert sorted(documents, key=str) == sorted(want, key=str)
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
