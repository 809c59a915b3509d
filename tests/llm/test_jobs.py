"""The corpus operators on small tables with odd rows, against brute force."""

import os
import random

import numpy as np
import pytest

from tarnflow.llm import mixing, vector_dups
from tarnflow.llm.language import identify_languages
from tarnflow.llm.line_dedup import drop_repeated_lines
from tarnflow.llm.ngram_join import join_similar
from tarnflow.llm.token_files import read_token_files, write_token_files
from tarnflow.llm.vector_dups import find_near_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, size string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies with a few words changed, repeated and null rows,
    and columns that share names with the operators' own."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    bases = [[word() for _ in range(draw.choice([1, 3, 6, 40, 90]))] for _ in range(12)]
    rows = []
    for k in range(150):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 4])):
            words[draw.randrange(len(words))] = word()
        rows.append((k, " ".join(words), None, draw.choice(["s1", "s2", None]), 0, 1, "x"))
    rows += [(200, None, "en", None, None, None, None), (201, "", "en", "s1", 0, 1, "x"), (202, " \n\t", "xx", "s3", 0, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def _components(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_similar_documents_match_brute_force(documents):
    rows = sorted(documents.collect())
    sets = []
    for r in rows:
        words = (r.text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = _components(len(rows), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    want = [(r.doc_id, len(s), rows[c].doc_id) for r, s, c in zip(rows, sets, root, strict=True)]
    assert sorted(map(tuple, join_similar(documents, width=4, percent=85).collect())) == want
    assert join_similar(documents.limit(0)).collect() == []


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(12, 16))
    vectors = [(base[k % 12] + draw.normal(size=16) * draw.choice([0, 0.1, 0.3])).tolist() for k in range(200)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [1.0], [None] * 16]
    found = find_near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"))
    unit = np.array(vectors[:200], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root = _components(205, lambda a, b: a < 200 and b < 200 and near[a, b])
    want = [(k, int(near[k].sum()) - 1 if k < 200 else 0, root[k], root[k] == k) for k in range(205)]
    assert sorted(map(tuple, found.collect())) == want


def test_near_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "BLOCK_BYTES", 16 * 8 * 120)
    draw = np.random.default_rng(6)
    base = draw.normal(size=(150, 16))
    vectors = base[draw.integers(0, 150, 600)] + 0.25 * draw.normal(size=(600, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    roots = _components(600, lambda a, b: near[a, b])
    found = {r.vec_id: (r.n_links, r.component_id) for r in find_near_vectors(table).collect()}
    assert near.sum() > 1200 and found == {k: (near[k].sum() - 1, roots[k]) for k in range(600)}


def test_vectors_are_sent_once_a_block(spark):
    pairs = vector_dups.block_pairs(spark.range(3000), blocks=5)
    assert pairs.count() == 5 * 3000
    assert {(r.low, r.high) for r in pairs.select("low", "high").distinct().collect()} == {(a, b) for b in range(5) for a in range(b + 1)}


def test_near_vectors_of_two_lengths(spark):
    """Vectors of several lengths, many lists, and pairs close to the least cosine."""
    draw = np.random.default_rng(6)
    vectors = []
    for length, count in ((24, 1500), (8, 300)):
        base = draw.normal(size=(count // 3, length))
        near = base[draw.integers(0, len(base), count - len(base))]
        vectors += [*base, *(near + 0.3 * draw.normal(size=near.shape) * draw.random((len(near), 1)))]
    found = find_near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    want = []
    for first, last in ((0, 1500), (1500, 1800)):
        unit = np.array(vectors[first:last])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        want += [int(n) - 1 for n in (unit @ unit.T >= 0.95).sum(axis=1)]
    assert sum(want) > 1000
    assert [r.n_links for r in sorted(found.collect())] == want


def test_repeated_lines_stay_once(spark):
    # Made-up lines; the third text has the first line with one word changed.
    line = "one two three four five six seven eight nine ten " * 5
    rows = [(1, f"{line}\nshort line"), (2, f"  {line.upper()}!\nown words that only this document has\nshort line"), (3, f"{line.replace('six', 'sixth', 1)}"), (4, None), (5, "")]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == "own words that only this document has" and found[2].n_removed == 2
    assert found[4].text is None and found[4].n_lines == 0
    assert found[5].text == "" and len(found) == 5


def test_short_and_unspaced_lines_stay_once(spark):
    # Made-up lines; the last two Chinese ones differ in one character of twenty.
    long_line = "今天的天气非常好我们一起去公园散步吧朋友"
    rows = [(1, f"Read more\nC++\n\n第一章\n{long_line}\n---"), (2, f"read more.\nC#\n\n第二章\n{long_line.replace('公', '花')}\n第一章\n---")]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1]
    assert found[2].text == "C#\n\n第二章" and found[2].n_removed == 4


@pytest.mark.parametrize("lengths", [(5, 6, 8, 10), (14, 20, 31), (60, 140)])
def test_near_equal_lines_match_brute_force(spark, lengths):
    # Made-up lines of frequent and rare words, and copies with up to a quarter of the words edited.
    draw = random.Random(sum(lengths))
    word = lambda: draw.choice(["a", "of", "the", "".join(draw.choices("abcdefgh", k=draw.randint(3, 9)))])
    lines = [[word() for _ in range(n)] for n in lengths for _ in range(8)]
    for base in lines[:]:
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randint(1, max(1, len(base) // 4))):
                at = draw.randrange(len(copy))
                copy[at : at + draw.choice([0, 1, 1])] = draw.choice([[], [word()], [word()]])
            lines.append(copy)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    long_enough = lambda a, b: min(len(a), len(b)) >= 5
    root = _components(len(lines), lambda a, b: long_enough(lines[a], lines[b]) and (
        5 * edits(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))))
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(lines)], "doc_id long, text string")
    gone = {r.doc_id for r in drop_repeated_lines(rows).collect() if r.n_removed}
    assert gone == {k for k, r in enumerate(root) if r != k} and gone


def test_mix_takes_what_it_plans(documents):
    mix = mixing.mix_sources(documents, block_words=8)
    taken = {r.doc_id: r for r in mixing.taken_words(mix).collect()}
    assert len(taken) == documents.count()
    assert all(r.taken <= 3 * r["size"] for r in taken.values())
    for source in mix.plan:
        got = sum(r.taken for r in taken.values() if r.source_size == source.size and r.target == source.target)
        assert abs(got - source.target) <= 16
    assert {r.doc_id: r.taken for r in mixing.taken_words(mixing.mix_sources(documents, block_words=8)).collect()} == {k: r.taken for k, r in taken.items()}
    words = {}
    for r in mixing.mixed_documents(documents, mix).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {k: r.taken for k, r in taken.items() if r.taken}


def test_token_files_read_back(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(documents, f"file://{scratch}/ids", path, end_token=2)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in documents.collect())
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows]).tolist()[:-1]]
    assert bytes(rows[-1].ids) == (2).to_bytes(4, "little")


def test_languages_without_labels_or_rows(documents):
    found = identify_languages(documents, documents.where("lang IS NULL"))
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}
    assert identify_languages(documents.limit(0), documents).collect() == []
