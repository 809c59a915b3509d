"""Counts that describe a text, for a whole batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tarnflow.llm.words import _BASE, mix, range_hashes, shingle_hashes, split_words

SYMBOLS = b"#*$%&|<>"
#: Columns of ``count_stats``, in order.
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_chars", "n_upper", "n_digits", "n_marks", "n_lines", "n_distinct_words", "n_long_words",
]
_UPPER, _DIGIT, _MARK, _SYMBOL = (np.isin(np.arange(256), list(s)) for s in (
    range(65, 91), range(48, 58), b"!?\"'()-/:;=@[\\]^_`{}~+", SYMBOLS))


def sums_by_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's stretch; ``rows`` has the row starts and the end."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[rows[1:]] - total[rows[:-1]]


def repeats(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether the same hash came earlier in its row, and
    whether the row has it more than once."""
    if not len(hashes):
        return np.zeros(0, bool), np.zeros(0, bool)
    keys = mix(hashes + doc.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, many = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return earlier, many


def count_stats(column: pa.Array) -> np.ndarray:
    """The COUNTS of each text (null: the empty text), one row each."""
    words = split_words(column)
    data, rows, n = words.data, words.rows, len(column)
    character = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(character, dtype=np.int64)])
    lengths = chars[words.ends] - chars[words.starts]
    hashes = words.hashes()
    by_row = lambda weights: np.bincount(words.doc, weights, n).astype(np.int64)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([rows[:-1], breaks + 1]))
    line_doc = np.sort(np.concatenate([np.arange(n), np.searchsorted(rows, breaks, side="right") - 1]))
    # An empty row's only line starts where the next row does; order by row keeps them apart.
    line_ends = np.concatenate([line_starts[1:], [len(data)]])
    last = np.concatenate([line_doc[1:] != line_doc[:-1], [True]])[: len(line_starts)]
    line_ends = np.where(last, rows[line_doc + 1], line_ends - 1)
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_doc_of = line_doc[with_word]
    dup_line, _ = repeats(range_hashes(data, line_starts[with_word], line_ends[with_word]), line_doc_of)

    # Windows of three words; a row with fewer words has none.
    runs, begin = shingle_hashes(hashes, words.first, 3)
    run_doc = np.repeat(np.arange(n), np.diff(begin))
    full = words.counts[run_doc] >= 3
    _, many = repeats(runs[full], run_doc[full])
    at = (np.arange(len(runs)) - begin[run_doc] + words.first[run_doc])[full][many]
    covered = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        covered[at + k] = True
    seen, _ = repeats(hashes, words.doc)
    return np.stack([
        words.counts, by_row(lengths), sums_by_row(_SYMBOL[data], rows), np.bincount(line_doc_of, dup_line, n).astype(np.int64),
        by_row(covered[: len(hashes)]), sums_by_row(character, rows), sums_by_row(_UPPER[data], rows), sums_by_row(_DIGIT[data], rows),
        sums_by_row(_MARK[data], rows), np.bincount(line_doc_of, minlength=n), by_row(~seen), by_row(lengths > 12),
    ], axis=1)


def shares(counts: np.ndarray) -> np.ndarray:
    """The counts as features that do not depend on a text's length, and the
    length itself as a logarithm. An empty text has zeros."""
    c = dict(zip(COUNTS, counts.T.astype(float), strict=True))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.stack([
        c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_upper"] / chars,
        c["n_digits"] / chars, c["n_marks"] / chars, c["word_chars"] / words, c["n_distinct_words"] / words,
        c["n_long_words"] / words, np.log1p(c["n_words"]), np.log1p(c["n_words"] / lines),
    ], axis=1)


#: Columns of ``shares``, in order.
SHARES = [
    "symbols", "dup_lines", "repeat_words", "upper", "digits", "marks",
    "word_length", "distinct_words", "long_words", "length", "line_length",
]
