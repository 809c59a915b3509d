"""The stages from raw documents to token ids, each on made-up documents."""

import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tarnflow.llm.jobs import tokenizer_file
from tarnflow.llm.token_counts import count_tokens

# The last columns share names with columns that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gone string, spans string, node long, size string"


def _documents(spark, rows):
    return spark.createDataFrame([(k, text, lang, source, len(text or ""), "g", "s", 1, "x") for k, text, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(8)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(3000)]


def test_token_counts_equal_the_library(spark, words):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [" ".join(words[:70]), None, "", "</s> a  b\n", "é" * 40, *words[:40]]
    docs = _documents(spark, [(k, t, "en", "s") for k, t in enumerate(texts)])
    for sample_rows in (5, 5_000):
        got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, 50, sample_rows).collect()}
        tokens = [len(model.encode(t or "")) for t in texts]
        assert got == {k: (len((t or "").encode()), n, n > 50) for k, (t, n) in enumerate(zip(texts, tokens, strict=True))}
    assert count_tokens(docs.limit(0), path).count() == 0
