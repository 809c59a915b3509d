"""Frequent phrases of a corpus and how firmly their words hang together.

Phrases are mined set by set. A relation lists where each phrase of k words occurs.
Merging it with itself at adjacent positions gives the phrases of k + 1 words, which
are then counted by group. Occurrences of rare phrases leave before the next length.
The relations are written sorted by position, cut into parts that hold whole
pieces of text, so the merge needs no shuffle: only counts travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches
from tarnflow.llm.word_codes import encode_words
from tarnflow.llm.words import _LOWER, bytes_of
from tarnflow.session import materialize, new_work_dir

UNKNOWN_LANGUAGE = "und"
#: Bytes that end a piece of text, and bytes between its words.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_ENDS, _IN_WORD = (np.isin(np.arange(256), list(s)) for s in (PIECE_ENDS, PIECE_ENDS + SPACES))
_IN_WORD = ~_IN_WORD
#: Text bytes in one part of a relation; a longer single text is one part.
PART_BYTES = 300_000
#: Bytes of a relation that a Python worker gets at once.
BATCH_BYTES = 4 << 20
#: Bits of the filter for frequent phrases, a multiple of 2**15. Rare phrases that it
#: lets through cost time only. Use more for a larger corpus.
FILTER_BITS = 1 << 26
#: Occurrences whose slots in the filter a task holds before it hands them on.
SLOTS_HELD = 2_000_000
#: A part of a relation, packed, with its number of words.
_PART = "lang string, words long, steps binary, phrase binary, phrases binary"


def _part(lang: str, words: int, at: np.ndarray, phrase: np.ndarray, phrases: list[str]) -> pa.RecordBatch:
    """The distance of every occurrence to the one before, its phrase as a number, and the
    phrases, which have no line breaks."""
    steps = np.diff(at, prepend=0).astype(np.int32).tobytes()
    packed = [zstandard.compress(data, 1) for data in (steps, phrase.astype(np.int32).tobytes(), "\n".join(phrases).encode())]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.array([words], pa.int64()), *(pa.array([p]) for p in packed)], names=["lang", "words", "steps", "phrase", "phrases"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray, np.ndarray, list[str]]]:
    """The arguments that each part was made from."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang, words, *packed = (column[row].as_py() for column in batch.columns)
            steps, phrase, phrases = map(zstandard.decompress, packed)
            at = np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)
            yield lang, words, at, np.frombuffer(phrase, np.int32), phrases.decode().split("\n")


def _slots(lang: str, phrases: list[str]) -> np.ndarray:
    """Each phrase's bit in the filter."""
    hashes = np.array([xxhash.xxh3_64_intdigest(f"{lang} {phrase}".encode()) for phrase in phrases], np.uint64)
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def _passed(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _word_part(lang: str, texts: pa.Array) -> pa.RecordBatch:
    """Every word of the texts with its position. Positions skip a number between pieces."""
    data, rows = bytes_of(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = rows[(rows > 0) & (rows < len(data))]
    begins[cuts], stops[cuts] = inside[cuts + 1], inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    breaks = np.zeros(len(data) + 1, np.int64)
    breaks[:-1] = _ENDS[data]
    breaks[rows] += 1
    piece = np.cumsum(breaks)[starts]
    codes, words = encode_words(data, starts, ends)
    at = np.arange(1, len(starts) + 1) + np.cumsum(np.diff(piece, prepend=0) > 0)
    return _part(lang, len(starts), at, codes, words.cast(pa.large_string()).to_pylist())


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}

    def release(lang: str) -> pa.RecordBatch:
        sizes.pop(lang)
        return _word_part(lang, pa.concat_arrays(held.pop(lang)))

    for batch in batches:
        langs, texts = batch.column("lang"), pc.fill_null(batch.column("text"), "")
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for lang in pc.unique(langs).to_pylist():
            rows = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
            # Runs of rows that fill a part each.
            for run in np.split(rows, np.flatnonzero(np.diff(np.cumsum(lengths[rows]) // PART_BYTES)) + 1):
                held.setdefault(lang, []).append(texts.take(pa.array(run)))
                sizes[lang] = sizes.get(lang, 0) + int(lengths[run].sum())
                if sizes[lang] >= PART_BYTES:
                    yield release(lang)
        while sum(sizes.values()) > 16 * PART_BYTES:
            yield release(max(sizes, key=sizes.get))
    for lang in list(held):
        yield release(lang)


def _frequent_bits(relation: DataFrame, least_count: int) -> Broadcast:
    """A filter of fixed size that lets every frequent phrase pass, and few others.

    Most phrases are rare, so what is shuffled must be small: for each piece of the
    filter, the low 15 bits of the slots in it. A slot is listed once for each occurrence, up to
    ``least_count`` times, which is all that matters for reaching it.
    """

    def packed(slots: np.ndarray) -> pa.RecordBatch:
        slots.sort()
        pieces, first = np.unique(slots >> 15, return_index=True)
        offsets = pa.array(np.append(first, len(slots)).astype(np.int32) * 2)
        low = pa.py_buffer((slots & 32767).astype(np.uint16))
        lists = pa.BinaryArray.from_buffers(pa.binary(), len(pieces), [None, offsets.buffers()[1], low])
        return pa.RecordBatch.from_arrays([pa.array(pieces), lists], names=["piece", "slots"])

    def list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, _, _, phrase, phrases in _parts(batches):
            counts = np.bincount(phrase, minlength=len(phrases))
            held.append(np.repeat(_slots(lang, phrases), np.minimum(counts, least_count)))
            size += len(held[-1])
            if size > SLOTS_HELD:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if size:
            yield packed(np.concatenate(held))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, slots in zip(batch.column("piece").to_pylist(), batch.column("slots"), strict=True):
                found = np.bincount(np.frombuffer(slots.as_buffer(), np.uint16), minlength=32768).astype(np.int32)
                # No count need go beyond the least one, so none overflows.
                counts[piece] = np.minimum(counts.get(piece, 0) + found, least_count)
        for piece, count in counts.items():
            bits = np.packbits(count >= least_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([bits])], names=["piece", "bits"])

    # A fixed number of partitions bounds the counts that one task holds.
    listed = map_batches(relation, list_slots, "piece long, slots binary").repartition(64, "piece")
    table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in map_batches(listed, add_up, "piece long, bits binary").toLocalIterator():
        table[row.piece] = np.frombuffer(row.bits, np.uint8)
    return relation.sparkSession.sparkContext.broadcast(table.reshape(-1))


def _counted(relation: DataFrame, bits: Broadcast) -> DataFrame:
    """How often the phrases that pass the filter occur."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, _, phrase, phrases in _parts(batches):
            if len(phrase):
                kept = np.flatnonzero(_passed(bits.value, _slots(lang, phrases)))
                counts = np.bincount(phrase, minlength=len(phrases))[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(kept)), pa.array([phrases[k] for k in kept], pa.string()), pa.array(counts)], names=["lang", "phrase", "n"])

    return map_batches(relation, task, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _longer(relation: DataFrame, bits: Broadcast) -> DataFrame:
    """The relation of phrases with one word more, from those that pass the filter only."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, at, phrase, names in _parts(batches):
            kept = _passed(bits.value, _slots(lang, names))[phrase] if len(phrase) else np.zeros(0, bool)
            at, phrase = at[kept], phrase[kept].astype(np.int64)
            adjacent = np.flatnonzero(np.diff(at) == 1)
            pairs, new = np.unique(phrase[adjacent] * len(names) + phrase[adjacent + 1], return_inverse=True)
            if len(pairs):
                # The second phrase overlaps the first in all but its last word.
                joined = [f"{names[p // len(names)]} {names[p % len(names)].rpartition(' ')[2]}" for p in pairs.tolist()]
                yield _part(lang, words, at[adjacent], new, joined)

    return map_batches(relation, task, _PART)


def _write(relation: DataFrame, name: str) -> DataFrame:
    """The relation written and read back. Its rows are large, and a reader holds whole
    pages, so their size is checked after every row, not every hundred."""
    path = new_work_dir(relation.sparkSession, name)
    relation.write.option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1).parquet(path)
    return relation.sparkSession.read.parquet(path)


def frequent_phrases(documents: DataFrame, most_words: int = 4, least_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size`` (in words) and ``n`` for every phrase of up to
    ``most_words`` words that occurs ``least_count`` times in its language, and
    ``lang`` and ``total`` with the number of words of each language."""
    # A relation's rows are whole parts, so their number does not bound a batch.
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    relation = _write(map_batches(texts, _list_words, _PART), "phrase-places")
    totals = relation.groupBy("lang").agg(F.sum("words").alias("total"))
    found = bits = None
    for size in range(1, most_words + 1):
        if size > 1:
            relation = _write(_longer(relation, bits), "phrase-places")
        bits = _frequent_bits(relation, least_count)
        frequent = _counted(relation, bits).where(F.col("n") >= least_count)
        frequent = materialize(frequent.select("lang", "phrase", F.lit(size).alias("size"), "n"), "frequent-phrases")
        found = found.union(frequent) if found else frequent
    return found, totals


def find_collocations(documents: DataFrame, most_words: int = 4, least_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank`` (from 1),
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts at the
    weakest cut, the language's number of words ``n``, and ``score``.

    A phrase has 2 to ``most_words`` words of one piece of text and occurs at least
    ``least_count`` times. Pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs; A to Z
    count as lower case. The score is 2,000,000 a / (l + r), rounded down, at the cut
    where it is lowest (ties: the first). A phrase with 80 percent of its occurrences
    inside one longer phrase is left out. Order: score, then count, then the phrase's bytes.

    Texts without a language count as ``und``; null and empty texts have no words, and
    an empty table gives an empty result. Texts are read whole, however long. Repeated rows count
    each time. Columns other than ``text`` and ``lang`` are not read.
    """
    frequent, totals = frequent_phrases(documents, most_words, least_count)
    words = F.split("phrase", " ")
    candidates = frequent.where("size > 1").withColumn("words", words)
    join_words = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "k", F.col("n").alias("a"), join_words(F.lit(1), F.col("k")).alias("left"),
        join_words(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Products may pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a AS decimal(20, 0)) div (l + r) AS long)"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)"))).withColumn(
        "start", F.explode(F.expr("sequence(1, size - length + 1)")))
    around = inner.groupBy("lang", join_words(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    covered = F.expr("longer IS NOT NULL AND 100BD * longer >= 80BD * cut.a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = weakest.join(around, ["lang", "phrase"], "left").where(~covered).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row for each language.
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "cut.a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
