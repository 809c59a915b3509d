"""Words of a batch as small integers: equal words, and only those, share a code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def encode_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A code for each byte range of ``data``, and the word that each code stands
    for. The ranges must be in order and must not overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # Words that touch, as at the end of a text, cancel out in the edges and stay inside.
    packed = np.ascontiguousarray(data[inside])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary
