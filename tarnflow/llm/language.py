"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a training text.
A document is read greedily as phrases, each the longest match that the automaton
has at that place. Text of the same language needs few, long phrases. The number
of phrases times the cost of naming one (the logarithm of the training length),
per character, estimates the cross-entropy, and the lowest estimate wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices, texts_of

UNDETERMINED = "und"
#: Symbols: 0 parts words, 1 begins a letter outside the training alphabet. Three more
#: symbols follow it, the digits of the letter's code point.
SEPARATOR, OTHER_LETTER, FIRST_LETTER = 0, 1, 2
#: A text is parsed in pieces of this many symbols, many pieces side by side.
PIECE = 512
#: No letter has a higher code point. Three digits hold it from 64 letters on.
LAST_LETTER = 0x3FFFF


@dataclass
class LanguageModel:
    """``moves[state, symbol]`` is the next state, or -1 where the match ends.
    The languages' automata lie one after another; ``roots`` has their starts."""

    languages: list[str]
    symbols: np.ndarray
    moves: np.ndarray
    roots: np.ndarray
    phrase_bits: np.ndarray


def suffix_automaton(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts all substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if length[target] > length[at] + 1:
            # The target also ends longer strings; give the short ones a state of their own.
            short = len(moves)
            moves.append(dict(moves[target]))
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = short
            while at >= 0 and moves[at].get(symbol) == target:
                moves[at][symbol] = short
                at = link[at]
            target = short
        link[state] = target
    table = np.full((len(moves), n_symbols), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


def to_symbols(text: str, symbols: np.ndarray, letters: int) -> np.ndarray:
    """Lower-cased letters as symbols, with one separator for all between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    out = symbols[np.minimum(codes, len(symbols) - 1)]
    gap = out == SEPARATOR
    kept = ~(gap & np.concatenate([[True], gap[:-1]]))
    out, codes = out[kept], codes[kept]
    other = out == OTHER_LETTER
    if not other.any():
        return out
    length = np.where(other, 4, 1)
    at, codes = (np.cumsum(length) - length)[other], codes[other]
    out = np.repeat(out, length)
    for place, unit in enumerate((letters**2, letters, 1), 1):
        out[at + place] = FIRST_LETTER + codes // unit % letters
    return out


def even_shares(sizes: list[int], total: int) -> list[int]:
    """``total`` shared evenly; what small ones cannot use goes to the others."""
    shares = [0] * len(sizes)
    for done, k in enumerate(sorted(range(len(sizes)), key=sizes.__getitem__)):
        shares[k] = min(sizes[k], total // (len(sizes) - done))
        total -= shares[k]
    return shares


def train(texts: dict[str, list[str]], letters: int = 94, sample_symbols: int = 20_000) -> LanguageModel:
    """Fit the automata. Every language gets the same amount of training text,
    as far as it has that much, so that phrase counts compare."""
    counts = Counter(c for group in texts.values() for t in group for c in t.lower() if c.isalpha())
    symbols = np.array([OTHER_LETTER if chr(c).isalpha() else SEPARATOR for c in range(LAST_LETTER + 1)] + [SEPARATOR], np.uint8)
    for k, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:letters]):
        symbols[ord(c)] = FIRST_LETTER + k
    languages, tables, roots, bits, start = [], [], [], [], 0
    for language in sorted(texts):
        parts = [to_symbols(t, symbols, letters) for t in texts[language]]
        shares = even_shares([len(p) for p in parts], sample_symbols)
        sample = np.concatenate([np.zeros(0, np.uint8), *[p[:n] for p, n in zip(parts, shares, strict=True)]])
        if not (sample != SEPARATOR).any():
            continue
        table = suffix_automaton(sample, FIRST_LETTER + letters)
        tables.append(np.where(table >= 0, table + start, -1).astype(np.int32))
        languages.append(language)
        roots.append(start)
        bits.append(np.log2(len(sample) + 1))
        start += len(table)
    moves = np.concatenate(tables) if tables else np.zeros((0, FIRST_LETTER + letters), np.int32)
    return LanguageModel(languages, symbols, moves, np.array(roots, np.int32), np.array(bits))


def phrase_counts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text: phrases needed by each language, and the symbols parsed."""
    coded = [to_symbols(t, model.symbols, model.moves.shape[1] - FIRST_LETTER) for t in texts]
    pieces = [(row, c[k : k + PIECE]) for row, c in enumerate(coded) for k in range(0, len(c), PIECE)]
    pieces.sort(key=lambda p: -len(p[1]))
    phrases = np.zeros((len(model.roots), len(texts)))
    if pieces:
        lengths = np.array([len(p) for _, p in pieces])
        block = np.zeros((lengths[0], len(pieces)), np.uint8)
        for k, (_, p) in enumerate(pieces):
            block[: len(p), k] = p
        width = block.shape[1] - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1))
        moves, n = model.moves.ravel(), model.moves.shape[1]
        roots = model.roots[:, None]
        state = np.repeat(roots, len(pieces), axis=1)
        found = np.ones((len(roots), len(pieces)), np.int32)
        for row, w in zip(block, width, strict=True):
            symbol = row[:w]
            now = moves[state[:, :w] * n + symbol]
            ended = now < 0
            # A new phrase begins with the symbol that broke the match. A symbol
            # that the language never has is a phrase by itself.
            fresh = np.maximum(moves[roots * n + symbol], roots)
            state[:, :w] = np.where(ended, fresh, now)
            found[:, :w] += ended
        np.add.at(phrases.T, [row for row, _ in pieces], found.T)
    return phrases.T, np.array([len(c) for c in coded])


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """The language of each text, and by how much of its cost the second best
    loses to it, as a confidence from 0 to 1. Ties go to the first language by
    name. A text without letters is UNDETERMINED with confidence 0."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    phrases, _ = phrase_counts(model, texts)
    cost = phrases * model.phrase_bits
    order = np.sort(cost, axis=1)
    lead = 1 - order[:, 0] / np.maximum(order[:, 1], 1) if cost.shape[1] > 1 else np.ones(len(cost))
    best = cost.argmin(axis=1)
    known = [any(map(str.isalpha, t)) for t in texts]
    return (
        [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)],
        [float(s) if k else 0.0 for s, k in zip(np.clip(lead, 0, 1), known, strict=True)],
    )


def training_texts(labelled: DataFrame, per_language: int = 40) -> dict[str, list[str]]:
    """Whole texts of at most ``per_language`` documents for each language, chosen
    by a hash of their ids. Only the ids of all rows are read for the choice."""
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_language)
    )
    ids = [r.doc_id for r in chosen.collect()]
    texts: dict[str, list[str]] = {}
    rows = labelled.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    for r in sorted(rows.select("doc_id", "lang", "text").collect(), key=lambda r: (r.lang, r.doc_id, r.text)):
        texts.setdefault(r.lang, []).append(r.text)
    return texts


def identify_languages(documents: DataFrame, labelled: DataFrame, per_language: int = 40, sample_symbols: int = 20_000) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added (replacing columns of
    those names), learned from the texts and ``lang`` of ``labelled``.

    The training sample is bounded: ``sample_symbols`` symbols for each language, shared
    evenly over the beginnings of ``per_language`` documents. Null texts and texts
    without a letter get ``und`` and score 0, and so does everything when no row
    is labelled. Repeated rows stay.
    """
    documents = documents.drop("lang_pred", "score")
    model = documents.sparkSession.sparkContext.broadcast(train(training_texts(labelled, per_language), sample_symbols=sample_symbols))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages, scores = predict(model.value, texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return map_batches(documents, task, ", ".join([*fields, "lang_pred string", "score double"]))
