"""Training from raw posts, with an encoder that works and with ones that fail."""

from __future__ import annotations

import json

import numpy as np
import pytest

from votecast.operators import embeddings as EM


class FailsOnEmptyTexts(EM.HashingEncoder):
    def __call__(self, texts):
        if "" in texts:
            raise ValueError("empty text")
        return super().__call__(texts)


class UnevenEncoder:
    def __call__(self, texts):
        return np.ones((len(texts), 1 + len(texts[0]) % 2))


def test_encoder_problems_are_reported(spark):
    texts = spark.createDataFrame([("a", "some text"), ("b", None), ("c", "even")], "id string, body string").repartition(1)
    encoded = EM.encode_every_text(texts, EM.HashingEncoder, batch_size=2).orderBy("id").collect()
    assert [len(r["embedding"]) for r in encoded] == [EM.DIM] * 3 and encoded[1]["body"] is None
    assert not any(encoded[1]["embedding"]) and any(encoded[0]["embedding"])
    with pytest.raises(EM.EncoderUnavailable, match="ValueError: empty text"):
        EM.encode_every_text(texts, FailsOnEmptyTexts)
    with pytest.raises(EM.EncoderUnavailable, match="1 to 2 values"):
        EM.encode_every_text(texts, UnevenEncoder, batch_size=1)
    with pytest.raises(EM.EncoderUnavailable, match="not finite"):
        EM.encode_every_text(texts, lambda: lambda batch: np.full((len(batch), 2), np.nan))
