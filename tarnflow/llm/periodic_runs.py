"""Stretches of text that repeat themselves: the same words over and over.

A run is a maximal stretch in which words a fixed period apart are identical. Every
run contains a Lyndon word as long as its period that is the longest one starting at
its place, under one of the two orders of the alphabet. So two candidates for each
word are enough to find all runs: the candidate is extended in both directions, with
suffix trees of the sequence and of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices
from tarnflow.llm.suffix_tree import SuffixTree
from tarnflow.llm.word_codes import encode_words
from tarnflow.llm.words import Words, split_words

#: A run has its period at least this many times.
LEAST_REPEATS = 3
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the last, the start of the next one that sorts before it."""
    rank = rank.tolist()
    after = [0] * len(rank)
    for at in range(len(rank) - 2, -1, -1):
        other, own = at + 1, rank[at]
        while rank[other] > own:
            other = after[other]
        after[at] = other
    return np.array(after[:-1], np.int64)


def runs_of(codes: np.ndarray, least_words: int) -> np.ndarray:
    """All runs of a sequence as rows of start, length and smallest period, in this order."""
    n = len(codes)
    codes = (np.unique(codes, return_inverse=True)[1] + 1).tolist()
    ahead, behind = SuffixTree(codes), SuffixTree(codes[::-1])
    at = np.tile(np.arange(n), 2)
    period = np.concatenate([_next_smaller(ahead.rank), _next_smaller(ahead.turned_rank())]) - at
    before = behind.common(n - at, n - at - period)
    length = before + period + ahead.common(at, at + period)
    runs = np.stack([at - before, length, period], axis=1)
    runs = np.unique(runs[length >= np.maximum(least_words, LEAST_REPEATS * period)], axis=0)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _stretches(codes: np.ndarray, doc: np.ndarray, least_words: int) -> list[np.ndarray]:
    """The parts of texts that could hold runs, as arrays of word positions.

    Each word of a run occurs at least LEAST_REPEATS times in it. So a word that is
    rarer than that in its stretch ends the stretch, until no such word is left.
    """
    at, stretch = np.arange(len(codes)), doc.astype(np.int64)
    while len(at):
        _, word, times = np.unique(stretch * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        often = times[word] >= LEAST_REPEATS
        kept, old = at[often], stretch[often]
        begins = np.ones(len(kept), bool)
        begins[1:] = (np.diff(kept) > 1) | (np.diff(old) != 0)
        new = np.cumsum(begins) - 1
        long = np.bincount(new, minlength=1)[new] >= least_words
        if len(kept) == len(at) and long.all():
            return np.split(at, np.flatnonzero(begins)[1:])
        at, stretch = kept[long], new[long]
    return []


def _without(words: Words, dropped: np.ndarray) -> list[bytes]:
    """The words of each text that are not dropped, joined by single spaces. A
    text's first word must stay."""
    data, edges = words.data.copy(), np.zeros(len(words.data) + 1, np.int8)
    starts, ends = words.starts[~dropped], words.ends[~dropped]
    later = np.ones(len(dropped), bool)
    later[words.first[:-1][words.counts > 0]] = False
    # The byte before any later word is white space of the same text.
    spaces = words.starts[later & ~dropped] - 1
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    kept[spaces] = True
    data[spaces] = 0x20
    cuts = np.concatenate([[0], np.cumsum(kept)])[words.rows]
    data = data[kept].tobytes()
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def collapse_runs(texts: pa.Array, least_words: int) -> tuple[list[list[tuple]], list[bytes]]:
    """Each text's runs, and the text with every run cut down to its first period."""
    words = split_words(texts)
    codes, _ = encode_words(words.data, words.starts, words.ends)
    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    change = np.zeros(len(codes) + 1, np.int64)
    for part in _stretches(codes, words.doc, least_words):
        doc = words.doc[part[0]]
        runs = runs_of(codes[part], least_words)
        runs[:, 0] += part[0]
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        runs[:, 0] -= words.first[doc]
        found[doc].extend(map(tuple, runs.tolist()))
    return found, _without(words, np.cumsum(change[:-1]) > 0)


def find_runs(documents: DataFrame, least_words: int = 24) -> DataFrame:
    """``documents`` without ``text``, with two columns added, which replace columns
    of those names: ``runs`` (an array of start, length and period in words, by start
    and period) and ``collapsed``, the words of the text joined by single spaces, where
    only the first period of each run is left.

    A run has at least ``least_words`` words and its period three times. Words are
    separated by ASCII white space. Null and empty texts, and texts of white space,
    have no runs and an empty ``collapsed``. Texts are taken whole, however long; memory
    grows with the longest text. Rows are independent: repeated rows and ids give equal results,
    and an empty table gives an empty one.
    """
    documents = documents.drop("runs", "collapsed")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.drop("text").schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, collapsed = collapse_runs(batch.column("text"), least_words)
            rest = batch.drop_columns(["text"])
            new = [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*rest.columns, *new], names=[*rest.schema.names, "runs", "collapsed"])

    run = "array<struct<start: long, length: long, period: long>>"
    return map_batches(documents, task, ", ".join([*fields, f"runs {run}", "collapsed string"]))


def describe_runs(found: DataFrame) -> DataFrame:
    """One row per row of ``find_runs``: ``doc_id``, the number of runs, the run with
    the most repeats (ties: the first; no run: nulls) and digests to compare results by."""
    runs = F.col("runs")
    more = "(best, run) -> if(best IS NULL OR run.length * best.period > best.length * run.period, run, best)"
    lines = F.transform(runs, lambda run: F.concat_ws(",", *(run[k].cast("string") for k in ("start", "length", "period"))))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        F.expr(f"reduce(runs, if(size(runs) > 0, runs[0], NULL), {more})").alias("best"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
