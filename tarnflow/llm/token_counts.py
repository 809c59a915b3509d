"""Token counts under a sentencepiece model, without moving words between tasks.

No token of such a model goes on from other characters into a space, so a text's
count is the sum over its space-led words. Lengths come from two tiers: a broadcast
table of words that are frequent in a sample of the corpus, and each worker's own memory
of words that it has encoded itself. Which words the table holds changes no count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices, texts_of

_WORD = re.compile(" *[^ ]+| +")
#: The model writes a space as this character, so both are the same to it.
SPACE_MARK = "▁"
#: Words in the broadcast table.
FREQUENT = 50_000
#: Words that a worker remembers, or counts, before it drops them or the rare ones.
REMEMBERED = 300_000


def words_of(text: str) -> list[str]:
    """A text as space-led words. The model puts one space before every text."""
    return _WORD.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


@lru_cache(maxsize=2)
def load_model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=data)


def word_lengths(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> dict[str, int]:
    """Tokens of each space-led word. The model adds the first space itself; a
    lone space would leave it nothing to encode and is one token."""
    encoded = model.encode([w[1:] for w in words], num_threads=1)
    return {w: len(ids) if w != " " else 1 for w, ids in zip(words, encoded, strict=True)}


@lru_cache(maxsize=2)
def remembered_lengths(data: bytes) -> dict[str, int]:
    """The lengths that this worker knows under a model, kept from task to task."""
    return {}


def frequent_words(documents: DataFrame, sample_rows: int) -> list[str]:
    """The most frequent words of about ``sample_rows`` documents from everywhere in the table."""
    share = min(1.0, sample_rows / max(1, documents.count()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in texts_of(batch):
                counts.update(words_of(text))
            if len(counts) > REMEMBERED:
                counts = Counter(dict(counts.most_common(REMEMBERED // 2)))
        top = counts.most_common(FREQUENT)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    proposed = map_batches(documents.select("text").sample(share, seed=1), task, "word string, n long")
    top = proposed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT)
    return [r.word for r in top.collect()]


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096, sample_rows: int = 5_000) -> DataFrame:
    """``documents`` without ``text``, with ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens) added, replacing columns of those
    names. Null texts count as empty: 0 tokens. Strings of special tokens inside a
    text are encoded as plain text, as the model's library does. Texts of any length are
    counted whole, and an empty table gives an empty result. ``sample_rows`` documents
    choose the words whose lengths are sent to all workers at the start.
    """
    with open(model_path, "rb") as file:
        data = file.read()
    context = documents.sparkSession.sparkContext
    frequent = context.broadcast(word_lengths(load_model(data), frequent_words(documents, sample_rows)))
    data = context.broadcast(data)
    documents = documents.drop("n_bytes", "n_tokens", "over_limit")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.drop("text").schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lengths = load_model(data.value), remembered_lengths(data.value)
        lengths.update(frequent.value)
        for batch in slices(batches):
            texts = texts_of(batch)
            words = [words_of(t) for t in texts]
            if len(lengths) > REMEMBERED:
                lengths.clear()
                lengths.update(frequent.value)
            lengths.update(word_lengths(model, [w for w in set().union(*words) if w not in lengths]))
            tokens = [sum(map(lengths.__getitem__, w)) for w in words]
            rest = batch.drop_columns(["text"])
            new = [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])]
            yield pa.RecordBatch.from_arrays([*rest.columns, *new], names=[*rest.schema.names, "n_bytes", "n_tokens", "over_limit"])

    return map_batches(documents, task, ", ".join([*fields, "n_bytes long", "n_tokens long", "over_limit boolean"]))
