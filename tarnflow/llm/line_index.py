"""The lines of a batch of texts as numbers, and the keys under which similar lines meet.

Texts come in lower case, and every line ends with a line feed.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tarnflow.llm.words import bytes_of, mix, sequence_hashes

#: Characters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer,
#: kana, and Han.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
#: As many of them as make up for one word in the least length of a line.
UNSPACED_PER_WORD = 2
#: Signs that do not tell short lines apart. Others do: C++ is not C#.
SENTENCE_MARKS = ".,;:!?…。、，；：！？"

_IN_WORD, _ALONE, _BETWEEN = 1, 2, 4

#: A line under one of its keys, as sent to where lines meet.
ENTRY = np.dtype([("tag", "<u4"), ("node", "<i8"), ("bits", "<u8"), ("size", "<u2")])
_LINE_BITS, _LENGTH_BITS, _HASH_BITS = 20, 6, 38


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """What every character is in a line, and a random number for it."""
    categories = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000))
    categories = np.frombuffer(categories.encode(), np.uint8)
    kinds = np.isin(categories, list(b"LMN")).astype(np.uint8) * np.uint8(_IN_WORD)
    for low, high in UNSPACED:
        kinds[low : high + 1] |= _ALONE
    kinds[categories == ord("Z")] |= _BETWEEN
    kinds[[*range(0x09, 0x0E), *map(ord, SENTENCE_MARKS)]] |= _BETWEEN
    return kinds, np.random.default_rng(20240502).integers(1, 1 << 63, 0x110000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Lines:
    """Lines of a batch, in order. ``node`` is a hash of what a line is compared by, 0
    for blank ones; ``words`` has a hash for each word and ``lengths`` its characters;
    ``first`` has the index of each line's first word, and one more entry with the total."""

    node: np.ndarray
    is_long: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def _words(chars: np.ndarray, inside: np.ndarray, alone: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes and lengths of the runs ``inside``, where characters ``alone`` are runs of
    their own, and the index of each line's first run."""
    # Every line ends with a character outside, so runs never span two lines.
    joined = inside[1:] & inside[:-1] & ~alone[1:] & ~alone[:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.concatenate([[0], np.searchsorted(begins, stops)])
    return sequence_hashes(_characters()[1][chars], begins, ends), ends - begins, first


def read_lines(column: pa.Array, min_words: int) -> Lines:
    data = bytes_of(column)[0]
    text = data.tobytes()
    chars = data if text.isascii() else np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    kinds = _characters()[0][chars]
    stops = np.flatnonzero(chars == 10)
    alone = (kinds & _ALONE) != 0
    words, lengths, first = _words(chars, (kinds & _IN_WORD) != 0, alone, stops)
    unspaced = np.diff(np.searchsorted(np.flatnonzero(alone), stops), prepend=0) > 0
    is_long = np.diff(first) >= np.where(unspaced, UNSPACED_PER_WORD * min_words, min_words)
    node = sequence_hashes(words, first[:-1], first[1:])

    # Short lines are compared by all that stands between spaces and sentence marks.
    of_short = np.repeat(~is_long, np.diff(stops, prepend=-1))
    chars, inside = chars[of_short], (kinds[of_short] & _BETWEEN) == 0
    parts, _, at = _words(chars, inside, np.zeros(len(chars), bool), np.flatnonzero(chars == 10))
    node[~is_long] = np.where(np.diff(at) > 0, mix(sequence_hashes(parts, at[:-1], at[1:])), np.uint64(0))
    return Lines(node.view(np.int64), is_long, words, lengths, first)


def _pair_keys(lines: Lines, chosen: np.ndarray, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbouring words that the ``chosen`` lines are indexed by, and the
    place of each one's line in ``chosen``. The last word also pairs with the line's end."""
    sizes = (lines.first[1:] - lines.first[:-1])[chosen]
    ends = np.cumsum(sizes)
    place = np.repeat(np.arange(len(chosen), dtype=np.uint64), sizes)
    at = np.arange(len(place)) + np.repeat(lines.first[:-1][chosen] - ends + sizes, sizes)
    words, lengths = lines.words[at], lines.lengths[at]
    after, more = np.roll(words, -1), np.roll(lengths, -1)
    after[ends - 1], more[ends - 1] = 1, 0
    pair = mix(words * np.uint64(0x9E3779B97F4A7C15) + after) >> np.uint64(64 - _HASH_BITS)
    # The longest pairs come first.
    rank = (63 - np.minimum(lengths + more, 63)).astype(np.uint64) << np.uint64(_HASH_BITS)
    keys = np.sort(place << np.uint64(_LENGTH_BITS + _HASH_BITS) | rank | pair)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    place = (keys >> np.uint64(_LENGTH_BITS + _HASH_BITS)).astype(np.int64)
    position = np.arange(len(keys)) - np.searchsorted(place, np.arange(len(chosen)))[place]
    taken = position <= (sizes * (2 * (100 - least_percent)) // 100)[place]
    return keys[taken] & np.uint64((1 << _LENGTH_BITS + _HASH_BITS) - 1), place[taken]


def parity_bits(lines: Lines, n_longs: int) -> list[np.ndarray]:
    """For each line 64 bits per long that say whether an odd number of the words falls
    there, for lines that have words. An edit of one word changes two of all these bits at most."""
    # One more word without a bit, as lines at the end may have none.
    bit, words = np.append(np.uint64(1) << (lines.words & np.uint64(63)), np.uint64(0)), np.append(lines.words, np.uint64(0))
    part = (words >> np.uint64(6)) % np.uint64(n_longs)
    return [np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), lines.first[:-1]) for k in range(n_longs)]


def line_entries(lines: Lines, least_percent: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the ENTRY for every key of the long lines, equal ones taken once."""
    nodes, once = np.unique(np.where(lines.is_long, lines.node, 0), return_index=True)
    once = np.sort(once[nodes != 0])
    found, bits = [(np.zeros(0, np.uint16), np.zeros(0, ENTRY))], parity_bits(lines, 1)[0]
    for low in range(0, len(once), 1 << _LINE_BITS):
        chosen = once[low : low + (1 << _LINE_BITS)]
        keys, place = _pair_keys(lines, chosen, least_percent)
        hashes = mix(keys)
        entries = np.empty(len(keys), ENTRY)
        entries["tag"] = hashes & np.uint64(0xFFFFFFFF)
        entries["node"], entries["bits"] = lines.node[chosen][place], bits[chosen][place]
        entries["size"] = np.minimum(np.diff(lines.first)[chosen], 0xFFFF)[place]
        found.append((((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16), entries))
    return np.concatenate([b for b, _ in found]), np.concatenate([e for _, e in found])


def near_entries(entries: np.ndarray, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries that share their tag with another line which, by size and bits, could
    be similar, and for each the smallest such node under its tag."""
    entries = entries[np.argsort(entries["tag"])]
    same = np.diff(entries["tag"]) == 0
    entries = entries[np.append(same, False) | np.insert(same, 0, False)] if len(entries) else entries
    entries = entries[np.lexsort((entries["node"], entries["size"], entries["tag"]))]
    again = (np.diff(entries["tag"]) == 0) & (np.diff(entries["node"]) == 0)
    entries = entries[np.insert(~again, 0, True)] if len(entries) else entries

    tag, size, bits = entries["tag"].astype(np.uint64) << np.uint64(16), entries["size"].astype(np.int64), entries["bits"].copy()
    order = tag | size.astype(np.uint64)
    most = np.minimum(100 * size // least_percent, 0xFFFF).astype(np.uint64)
    least = (-(-least_percent * size // 100)).astype(np.uint64)
    # Which entries after and before each one have a size that allows the similarity.
    last, first = np.searchsorted(order, tag | most, "right") - 1, np.searchsorted(order, tag | least)
    found = np.zeros(len(entries), bool)
    for way, room in ((1, last - np.arange(len(entries))), (-1, np.arange(len(entries)) - first)):
        step, open_ = 1, np.flatnonzero(room > 0)
        while len(open_):
            open_ = open_[~found[open_] & (room[open_] >= step)]
            other = open_ + way * step
            differing = np.bitwise_count(bits[open_] ^ bits[other]).astype(np.int64)
            near = 100 * differing <= 2 * (100 - least_percent) * np.maximum(size[open_], size[other])
            found[open_[near]] = found[other[near]] = True
            step += 1
    entries = entries[found]
    starts = np.flatnonzero(np.diff(entries["tag"].astype(np.int64), prepend=-1))
    pivot = np.minimum.reduceat(entries["node"], starts) if len(entries) else entries["node"]
    return entries, np.repeat(pivot, np.diff(np.append(starts, len(entries))))
