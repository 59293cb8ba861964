"""Sampled segmentations: lossless, reproducible, and as frequent as their weights say."""

import math
import os
from collections import Counter

import pytest

from scrubline.llm.sampled_pieces import PieceSampler, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_samples_follow_the_weights_of_all_segmentations(model):
    sampler = PieceSampler(model, sharpness=0.5)

    def cuts(word):
        if not word:
            yield (), 0.0
        for end in range(1, len(word) + 1):
            if word[:end] in sampler.weights:
                piece, weight = sampler.weights[word[:end]]
                for rest, total in cuts(word[end:]):
                    yield (piece, *rest), total + math.log(weight)

    weights = {ids: math.exp(total) for ids, total in cuts(" the")}
    drawn = Counter(tuple(sampler.encode("the", key)) for key in range(20_000))
    for ids, weight in weights.items():
        assert abs(drawn[ids] / 20_000 - weight / sum(weights.values())) < 0.02


def test_round_trip_and_reproducibility(spark, model):
    texts = ["two  spaces, tabs\t\n\n and ▁ marks", " é\U0001f600中 ", None, "", "a" * 3000, "same text", "same text", "\x00 \r"]
    ids = [1, 2, 3, 4, 5, 6, 6, None]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").selectExpr("*", "1 AS pieces")
    first, again = (encode_pieces(docs.repartition(n), model).collect() for n in (1, 3))
    assert all(row["restored"] for row in first)
    assert sorted(map(str, first)) == sorted(map(str, again))
    decoded = decode_pieces(encode_pieces(docs, model), model).collect()
    assert Counter((r["id"], r["text"]) for r in decoded) == Counter((i, t or "") for i, t in zip(ids, texts))
