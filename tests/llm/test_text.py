"""Text helpers and models against plain Python and the tokenizers' own libraries."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnflow.llm import language, mixing, quality_ranking, quality_rules, token_counts
from tarnflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from tarnflow.llm.features import LabelledBlocks, text_shares
from tarnflow.llm.line_index import line_entries, near_entries, read_lines
from tarnflow.llm.text_stats import COUNTS, count_stats
from tarnflow.llm.token_files import ChunkEncoder
from tarnflow.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up fragments with odd spaces, marks, scripts and strings of special tokens.
PARTS = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "!", "é", "é", "日本", "　", "\x85", "▁", "<s>", "'s", "1", "\x00", "🙂", "\xa0", "#", "<|endoftext|>"]


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(5)
    return ["", " ", "\n", "=" * 300, "ab" * 200, *("".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(600))]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_encodes_like_the_library_and_decodes_back(odd_texts):
    with open(_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    codec, library = ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    packed = codec.encode(odd_texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [library.encode_ordinary(t) for t in odd_texts]
    assert codec.encode(odd_texts) == packed
    assert codec.decode(packed) == [t.encode() for t in odd_texts]


def test_token_counts_add_up_over_words(odd_texts):
    model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    words = [token_counts.words_of(t) for t in odd_texts]
    lengths = token_counts.word_lengths(model, list(set().union(*words)))
    assert [sum(map(lengths.get, w)) for w in words] == [len(ids) for ids in model.encode(odd_texts)]


def test_chunks_encode_like_whole_texts(odd_texts):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    found = ChunkEncoder(definition).encode(odd_texts, end=2)
    assert [np.frombuffer(p, "<u4").tolist() for p in found] == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in odd_texts]


def test_text_counts(odd_texts):
    texts = [None, *odd_texts, "a b c\na b c\n\n \na b c", None]
    found = count_stats(pa.array(texts, pa.string()))[:, :5]
    assert COUNTS[:5] == ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for text, row in zip(texts, found.tolist(), strict=True):
        text = text or ""
        words, lines = WORD.findall(text), Counter(line for line in text.split("\n") if WORD.search(line))
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + d for k, w in enumerate(windows) if w in often for d in range(3)}
        assert row == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)]


def _labelled(data_dir, table_column, folds, held):
    import pyarrow.parquet as pq

    docs = pq.read_table(os.path.join(data_dir, "sf0.01", "documents.parquet")).to_pylist()
    labels = {r["doc_id"]: r for r in pq.read_table(os.path.join(data_dir, "sf0.01", "labels.parquet")).to_pylist()}
    rows = [(d["text"] or "", {**d, **labels.get(d["doc_id"], {})}.get(table_column), zlib.crc32(str(d["doc_id"]).encode()) % folds == held) for d in docs]
    return [r for r in rows if r[1] is not None]


def test_languages_of_unseen_documents(data_dir):
    rows = _labelled(data_dir, "lang", 4, 2)
    texts = {}
    for text, lang, held in rows:
        if not held and len(texts.setdefault(lang, [])) < 40:
            texts[lang].append(text)
    model = language.train(texts)
    unseen = [(t, lang) for t, lang, held in rows if held]
    found, scores = language.predict(model, [t for t, _ in unseen])
    assert np.mean([f == lang for f, (_, lang) in zip(found, unseen, strict=True)]) > 0.97
    assert all(0 <= s <= 1 for s in scores)
    assert language.predict(model, ["", "123 !?", "x"])[0][:2] == ["und", "und"]
    assert language.predict(language.train({}), ["words"]) == (["und"], [0.0])


def test_quality_of_unseen_documents(data_dir):
    from tarnflow.llm.text_stats import shares

    rows = _labelled(data_dir, "quality", 5, 0)
    column, y, held = pa.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x = text_shares(column)
    ranked = quality_ranking.fit_ranking(x[~held], y[~held]).score(x[held]) >= quality_ranking.GOOD
    assert (ranked == y[held]).mean() > 0.9
    x = shares(count_stats(column))
    trees = quality_rules.fit_trees(x[~held], y[~held])
    assert ((trees.probability(x[held]) >= 0.3) == y[held]).mean() > 0.9
    for k, name in enumerate(quality_rules.SHARES):
        if name in quality_rules.FALLING:
            more = x.copy()
            more[:, k] += 0.3
            assert (trees.probability(more) <= trees.probability(x) + 1e-12).all()


def test_quality_is_learned_from_all_labelled_rows(spark):
    draw = np.random.default_rng(3)
    # Most poor texts have digits. The few that have stars instead count as well.
    kinds = ["aaa bbb " * 5, "123 456 " * 5, "*** ### " * 5]
    rows = [(k, kinds[kind] + "c " * int(draw.integers(0, 9)), int(kind == 0)) for k, kind in enumerate(draw.choice(3, 9_000, p=[0.6, 0.399, 0.001]))]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    blocks = LabelledBlocks(table, table.select("doc_id", "label"), text_shares)
    assert blocks.blocks.count() > 1
    assert blocks.total(lambda x, y: np.array([len(y), y.sum()])).tolist() == [9_000, sum(r[2] for r in rows)]
    found = quality_ranking.rank_quality(table, table, table.select("doc_id", "label")).select("label", "predicted").collect()
    assert all(r.label == r.predicted for r in found)


def test_models_without_both_labels():
    x = np.random.default_rng(1).random((20, 11))
    assert (quality_ranking.fit_ranking(x, np.ones(20)).score(x) == 0.5).all()
    assert np.ptp(quality_rules.fit_trees(x, np.ones(20)).probability(x)) == 0
    assert len(quality_rules.fit_trees(np.zeros((0, 0)), np.zeros(0)).probability(x)) == 20


def test_mix_targets_and_permutation():
    assert mixing.targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 1000, 0]) == [30.0, 980.0, 0.0]
    assert mixing.targets([]) == []
    for size in (1, 2, 7, 64, 1000):
        assert sorted(mixing.permute(np.arange(size), size, 3)) == list(range(size))


def test_lines_that_could_be_similar_leave_the_index():
    # Made-up lines: the first two differ in one word, the third only shares their longest pair.
    lines = ["one two three four extraordinarily complicated seven eight", "one two three four extraordinarily complicated seven nine",
             "extraordinarily complicated words stand in this line too", "a short one", ""]
    read = read_lines(pa.array(["\n".join(lines) + "\n", "\n"]), min_words=5)
    assert read.is_long.tolist() == [True, True, True, False, False, False] and (read.node == 0).tolist() == [False] * 4 + [True] * 2
    bucket, entries = line_entries(read, 80, buckets=1)
    # Two fifths of a line's pairs and one more, in 22 bytes each.
    assert len(bucket) == len(entries) == 3 * 4 and entries.itemsize == 22
    near, pivot = near_entries(entries, 80)
    assert set(near["node"]) == set(read.node[:2]) and set(pivot) == {min(read.node[:2])}
    assert len(near_entries(entries[:0], 80)[0]) == 0


def test_shuffle_files_go_with_the_query(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: {f.getName() for f in map(disk.getAllFiles().apply, range(disk.getAllFiles().size())) if f.getName().startswith("shuffle_")}
    before = names()
    assert materialize(spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("k")).count(), "counts").count() == 10
    # The last count has a shuffle of its own, with one row a task.
    for _ in range(50):
        left = names() - before
        if len({f.split("_")[1] for f in left}) <= 1:
            break
        time.sleep(0.1)
    assert len({f.split("_")[1] for f in left}) <= 1
