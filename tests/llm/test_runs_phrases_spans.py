"""Periodic runs, collocations and personal data against plain restatements."""

import collections
import random
import re

import pyarrow as pa
import pytest

from tarnflow.llm.periodic_runs import collapse_runs, describe_runs, find_runs
from tarnflow.llm.personal_data import (
    KINDS, added_spans, describe_personal_data, find_personal_data, fit_spans, labelled_lines, passes_luhn, pattern_spans,
)
from tarnflow.llm.phrases import find_collocations


def plain_runs(words, least):
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            if length >= max(least, 3 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [3, 6, 24])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(least)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < rng.randrange(1, 90):
            words += [rng.choice("abc") for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 9)
        texts.append(words)
    runs, collapsed = collapse_runs(pa.array([" \n".join(t) for t in texts]), least)
    for words, found, rest in zip(texts, runs, collapsed, strict=True):
        expected = plain_runs(words, least)
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert found == expected
        assert rest.decode() == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_of_odd_texts(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "é 日本 " * 12, "x"), (4, "é 日本 " * 12, "x"), (None, "a b", None),
        (5, "word " * 200_000, "x"), (6, " ".join(str(k % 5003) for k in range(30_000)), "x"),
    ]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = {r.doc_id: r for r in found.collect()}
    assert got[1].runs == got[2].runs == got[3].runs == [] and got[3].collapsed == ""
    assert [tuple(r) for r in got[4].runs] == [(0, 24, 2)] and got[4].collapsed == "é 日本"
    assert [tuple(r) for r in got[5].runs] == [(0, 200_000, 1)] and got[5].collapsed == "word"
    assert [tuple(r) for r in got[6].runs] == [(0, 30_000, 5003)]
    described = {r.doc_id: r for r in describe_runs(found).collect()}
    assert tuple(described[4])[1:6] == (1, 0, 24, 2, 12_000)
    assert tuple(described[None])[1:6] == (0, None, None, None, None)
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_collocations(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = collections.Counter()
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    around[phrase[k : k + size]] = max(around[phrase[k : k + size]], a)
        scored = []
        for phrase, a in phrases.items():
            if 100 * around[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "δέλτα", "b%", "c_d", "the", "THE"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randrange(60))), rng.choice(["x", "y", None]))
            for _ in range(300)]
    rows += [(None, "x"), ("", None), ("  ,\n.", "z"), ("one two three " * 20_000, "long")]
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, rank int, phrase string")
    got = sorted(map(tuple, find_collocations(docs.repartition(3), least_count=5, top=40).collect()))
    assert got == plain_collocations(rows, 5, 40)
    assert find_collocations(docs.limit(0)).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return (kind == "email" or kind == "ip" and all(int(n) < 256 for n in match.split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15)

    found = [(m.start(), m.end(), kind) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if holds(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(9)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1.2@+- 3()95\n") for _ in range(35))
        assert pattern_spans(text) == plain_spans(text), text


def made_up_lines(count, seed):
    """Lines with invented addresses and numbers."""
    rng = random.Random(seed)
    number = lambda size: "".join(rng.choice("0123456789") for _ in range(size))

    def card():
        start = "4" + number(14)
        return next(start + d for d in "0123456789" if passes_luhn(start + d))

    makers = [
        lambda: f"{rng.choice(['kim', 'lou'])}.{number(2)}@host{number(1)}.example.org", card, lambda: f"+1 ({number(3)}) 555-{number(4)}",
        lambda: ".".join(str(rng.randrange(10, 256)) for _ in range(4)), lambda: "plain words only", lambda: f"order {number(8)}",
    ]
    return [f"some words {rng.choice(makers)()} and others, {rng.choice(makers)()} at the end." for _ in range(count)]


def test_the_model_finds_other_notations_in_lines_it_has_not_seen():
    model = fit_spans(labelled_lines(made_up_lines(600, 1), seed=1))
    right = wrong = missed = 0
    for line, spans in labelled_lines(made_up_lines(300, 2), seed=2):
        found = set(model.find(line))
        right, wrong, missed = right + len(found & set(spans)), wrong + len(found - set(spans)), missed + len(set(spans) - found)
    assert right / (right + wrong) > 0.95 and right / (right + missed) > 0.95
    # Made up for the test.
    text = "Ask kim@host.example.org\nor kim.07 (at) host1 [dot] example [dot] org, not on 2024-05-17."
    known = pattern_spans(text)
    assert [text[a:b] for a, b, _ in added_spans(model, text, known)] == ["kim.07 (at) host1 [dot] example [dot] org"]


def test_personal_data_of_odd_texts(spark):
    # Made up for the test.
    rows = [(1, None), (2, ""), (3, "日本 a@b.example 10.0.0.7"), (3, "日本 a@b.example 10.0.0.7"), (None, "x"), (4, "1" * 100_000), (5, "a" * 300_000 + "@")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, added_spans int")
    got = {r.doc_id: r for r in describe_personal_data(find_personal_data(docs)).collect()}
    assert len(got) == 6 and got[3].spans == "email:3:14,ip:15:23" and (got[3].n_email, got[3].n_ip) == (1, 1)
    assert all(got[k].spans == "" for k in (1, 2, 4, 5, None))
    assert find_personal_data(docs.limit(0)).count() == 0
