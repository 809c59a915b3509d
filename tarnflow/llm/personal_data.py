"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual notations. A semi-Markov conditional random field adds
what they miss, such as ``name (at) host.org`` or a phone number without its country.
It scores whole candidate spans, and dynamic programming picks the best set of spans
that do not overlap, with their kinds. It learns from the spans that the patterns find
in the corpus itself, partly rewritten in other notations.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices, texts_of

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A candidate has at most this many tokens. It has one at sign, or only digits and
#: marks, with 7 to 19 digits in all.
MOST_TOKENS, LEAST_DIGITS, MOST_DIGITS = 20, 7, 19
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_AT = re.compile(r"@|[(\[{] ?at ?[)\]}]", re.I)
_HINT = re.compile(r"[0-9]|@|[(\[{] ?at ?[)\]}]", re.I)
#: Words before a span that hint at its kind.
CUES = {
    "email": {"mail", "email", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "host", "server", "address", "adresse"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "telefono"},
}
_CUE = {word: kind for kind, words in CUES.items() for word in words}
#: Stands in for the characters of spans that are already found.
_TAKEN = "\0"


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual notations, ordered by start, then as in KINDS."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAILBOX:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _features(line: str, start: int, end: int, cue: str) -> list[str]:
    """What a whole span looks like. Every feature has a weight for each kind."""
    span, glued = line[start:end], f"{line[max(start - 1, 0):start].strip()} {re.match('[.,][0-9]|[-@/=_+]?', line[end : end + 2])[0][:1]}"
    out = ["any", f"cue {cue}", f"glued {glued}"]
    if at := _AT.search(span):
        name, host = span[: at.start()].strip(), span[at.end() :].strip()
        dots = re.findall(r" ?[(\[{] ?(?:dot|[.]) ?[)\]}] ?| dot |[.]| [.] ", host)
        plain = re.sub(r" ?[(\[{] ?(?:dot|[.]) ?[)\]}] ?| dot | ?[.] ?", "", host)
        more = re.match(r" ?[(\[{] ?(?:dot|[.]) ?[)\]}] ?[A-Za-z]| dot [A-Za-z]|[.][A-Za-z]", line[end : end + 12])
        return [
            *out, "at", f"host goes on {bool(more)}", f"dots {min(len(dots), 1)}", f"gap in host {not re.fullmatch('[A-Za-z0-9-]+', plain)}",
            f"gap in name {not re.fullmatch('[A-Za-z0-9._%+-]+', name)}", f"last {bool(re.search('[A-Za-z]{2,}$', host))}",
        ]
    digits, groups = _digits(span), re.findall("[0-9]+", span)
    marks = "".join(sorted(set(re.sub("[0-9]", "", span))))
    bytes_ = len(groups) == 4 and all(map(_is_byte, groups)) and "".join(dict.fromkeys(re.split("[0-9]+", span)[1:-1]))
    luhn = len(digits) >= 12 and passes_luhn(digits)
    sizes = "-".join(str(len(g)) for g in groups[:6])
    return [*out, f"{len(digits)} digits", f"marks {marks}", f"luhn {luhn} {len(digits) >= 12}", f"bytes {bytes_}", f"sizes {sizes}", f"sizes {sizes} {luhn}"]


def candidates(line: str) -> list[tuple[int, int, list[str]]]:
    """The spans of a line that could be personal data, with their features, ordered by end."""
    tokens = [m.span() for m in _TOKEN.finditer(line)]
    words = [line[a:b] for a, b in tokens]
    sums = lambda values: np.concatenate([[0], np.cumsum(np.array(values, int))])
    digits = sums([len(w) if w.isascii() and w.isdigit() else 0 for w in words])
    letters = sums([w[0].isalnum() and not (w.isascii() and w.isdigit()) or w == _TAKEN for w in words])
    taken = sums([w == _TAKEN for w in words])
    signs = {m.start() for m in _AT.finditer(line)}
    ats = sums([a in signs for a, _ in tokens])
    begins, ends = np.array([w[0].isalnum() or w in "+(" for w in words]), np.array([w[0].isalnum() for w in words])
    found = []
    for size in range(1, min(MOST_TOKENS, len(tokens)) + 1):
        inside = lambda total: total[size:] - total[:-size]
        number = (inside(ats) == 0) & (inside(letters) == 0) & (inside(digits) >= LEAST_DIGITS) & (inside(digits) <= MOST_DIGITS)
        fits = (number | (inside(ats) == 1)) & (inside(taken) == 0) & begins[: len(tokens) - size + 1] & ends[size - 1 :]
        found += [(first + size, first) for first in np.flatnonzero(fits).tolist()]
    out = []
    for stop, first in sorted(found):
        start, end = tokens[first][0], tokens[stop - 1][1]
        at = _AT.search(line, start, end)
        if at is None or start < at.start() and at.end() < end:
            cue = next((_CUE[w.lower()] for w in reversed(words[max(first - 4, 0) : first]) if w.lower() in _CUE), "")
            out.append((start, end, _features(line, start, end, cue)))
    return out


class SpanModel:
    """A semi-Markov conditional random field. Text outside spans scores 0, so a
    line's score is the sum over its spans."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def find(self, line: str) -> list[Span]:
        """The best set of spans that do not overlap."""
        best: list[tuple[int, float, tuple]] = [(0, 0.0, ())]
        for start, end, features in candidates(line):
            scores = sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS)))
            kind = int(scores.argmax())
            # A span that scores less than plain text is in no best set.
            if scores[kind] > 0:
                _, before, spans = best[bisect_right(best, start, key=lambda b: b[0]) - 1]
                if before + scores[kind] > best[-1][1]:
                    best.append((end, before + scores[kind], (spans, (start, end, KINDS[kind]))))
        found, left = [], best[-1][2]
        while left:
            left, span = left
            found.append(span)
        return found[::-1]


def fit_spans(lines: list[tuple[str, list[Span]]], steps: int = 80, rate: float = 0.5, decay: float = 0.002) -> SpanModel:
    """Weights by maximum likelihood of the labelled spans, all lines at once."""
    names: dict[str, int] = {}
    graphs, features, gold = [], [], []
    for line, spans in lines:
        found = candidates(line)
        places = {(start, end): k for k, (start, end, _) in enumerate(found)}
        if not found or any((start, end) not in places for start, end, _ in spans):
            continue
        bounds = sorted({0} | {b for start, end, _ in found for b in (start, end)})
        index = {b: k for k, b in enumerate(bounds)}
        graphs.append((len(bounds), [(index[start], index[end]) for start, end, _ in found]))
        gold += [(len(features) + places[start, end], KINDS.index(kind)) for start, end, kind in spans]
        features += [[names.setdefault(f, len(names)) for f in fs] for _, _, fs in found]
    if not gold:
        return SpanModel({})
    row = np.repeat(np.arange(len(features)), [len(fs) for fs in features])
    column = np.concatenate([np.array(fs) for fs in features])
    weights, squares = np.zeros((len(names), len(KINDS))), np.full((len(names), len(KINDS)), 1e-6)
    target = np.zeros((len(features), len(KINDS)))
    target[tuple(np.array(gold).T)] = 1
    for _ in range(steps):
        scores = np.zeros((len(features), len(KINDS)))
        np.add.at(scores, row, weights[column])
        total = np.logaddexp.reduce(scores, axis=1)
        share = np.exp(scores - total[:, None]) * _marginals(graphs, total)[:, None]
        slope = np.zeros_like(weights)
        np.add.at(slope, column, (target - share)[row])
        slope = slope / len(graphs) - decay * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return SpanModel({name: weights[k] for name, k in names.items()})


def _marginals(graphs: list[tuple[int, list[tuple[int, int]]]], scores: np.ndarray) -> np.ndarray:
    """How likely each candidate is a span, from sums over all sets of spans."""
    out, done = [], 0
    for size, spans in graphs:
        own = scores[done : done + len(spans)].tolist()
        done += len(spans)
        ahead, behind = [0.0] * size, [0.0] * size
        reached = 0
        for (start, end), score in zip(spans, own, strict=True):
            while reached < end:
                reached += 1
                ahead[reached] = ahead[reached - 1]
            ahead[end] = _log_add(ahead[end], ahead[start] + score)
        by_start = sorted(zip(spans, own, strict=True), reverse=True)
        reached = size - 1
        for (start, end), score in by_start:
            while reached > start:
                reached -= 1
                behind[reached] = behind[reached + 1]
            behind[start] = _log_add(behind[start], behind[end] + score)
        whole = ahead[-1]
        out += [exp(ahead[start] + score + behind[end] - whole) for (start, end), score in zip(spans, own, strict=True)]
    return np.array(out)


def _log_add(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def _other_notation(kind: str, span: str, rng: random.Random) -> str:
    """The same data, written in a way that the patterns miss."""
    digits = _digits(span)
    if kind == "email":
        name, host = span.rsplit("@", 1)
        sign, dot = rng.choice([(" (at) ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" @ ", "."), (" [at] ", " dot ")])
        return name + sign + host.replace(".", dot)
    if kind == "ip":
        return span.replace(".", rng.choice(["[.]", " . "]))
    if kind == "card":
        return rng.choice([".", "/", "  "]).join(re.findall("[0-9]{1,4}", digits))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", f"{area} {middle} {last}"])


def _harmless_number(rng: random.Random) -> str:
    """A date, an amount, a serial number or another number that names nobody."""
    n = lambda size: str(rng.randrange(10 ** (size - 1), 10**size))
    day, month, year = f"{rng.randrange(1, 29):02}", f"{rng.randrange(1, 13):02}", str(rng.randrange(1950, 2050))
    serial = n(rng.randrange(7, 20))
    return rng.choice([
        f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{year}-{year}", f"{n(1)} {n(3)} {n(3)}",
        f"{n(2)}.{n(3)}.{n(3)}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", f"{year}-{month}-{day} {n(2)}:{n(2)}:{n(2)}",
        serial if not passes_luhn(serial) else n(7),
    ])


def labelled_lines(lines: list[str], seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Lines with the spans that the patterns find, some rewritten in other notations,
    and with harmless numbers put between them."""
    rng, out = random.Random(seed), []
    for line in lines:
        text, spans, done = "", [], 0
        for start, end, kind in pattern_spans(line):
            if start >= done:
                span = line[start:end] if rng.random() < 0.3 else _other_notation(kind, line[start:end], rng)
                cue = rng.choice(sorted(CUES[kind])) + rng.choice([" ", ": "]) if rng.random() < 0.3 else ""
                text += line[done:start] + (_harmless_number(rng) + " and " if rng.random() < 0.5 else "") + cue
                spans.append((len(text), len(text) + len(span), kind))
                text, done = text + span, end
        out.append((text + line[done:], spans))
    return out


def _sample_lines(documents: DataFrame, most: int) -> list[str]:
    """Up to ``most`` pieces of text around digits and at signs, chosen by a hash."""
    near = F.explode(F.expr(r"regexp_extract_all(text, r'(?:[^\s]{1,40} )?[^\s]{0,40}(?:[0-9]{3}|@)[^\n]{0,60}', 0)"))
    hinted = documents.where(F.col("text").rlike("[0-9]{3}|@")).select(near.alias("line")).distinct()
    return [r.line for r in hinted.orderBy(F.xxhash64("line"), "line").limit(most).collect()]


def find_personal_data(documents: DataFrame, sample_lines: int = 1500) -> DataFrame:
    """``documents`` with ``pattern_spans`` and ``added_spans``, which replace columns of
    those names: arrays of start, end (exclusive, in code points) and kind, by start. The first
    holds what the strict patterns find, the second what the model adds between them.

    The model learns from at most ``sample_lines`` pieces of text of up to 200 characters. All
    texts are searched whole, line by line. Null and empty texts have no spans. Repeated rows
    get the same spans, and an empty table gives an empty one.
    """
    documents = documents.drop("pattern_spans", "added_spans")
    fitted = fit_spans(labelled_lines(_sample_lines(documents, sample_lines)))
    weights = documents.sparkSession.sparkContext.broadcast(fitted.weights)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SpanModel(weights.value)
        for batch in slices(batches):
            known = [pattern_spans(text) if _HINT.search(text) else [] for text in texts_of(batch)]
            added = [added_spans(model, text, spans) for text, spans in zip(texts_of(batch), known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(known, span), pa.array(added, span)], names=[*batch.schema.names, "pattern_spans", "added_spans"])

    kinds = "array<struct<start: int, end: int, kind: string>>"
    return map_batches(documents, task, ", ".join([*fields, f"pattern_spans {kinds}", f"added_spans {kinds}"]))


def added_spans(model: SpanModel, text: str, known: list[Span]) -> list[Span]:
    """What the model finds beside the known spans."""
    parts, done = [], 0
    for start, end, _ in known:
        parts += [text[done:start], _TAKEN * (end - max(start, done))]
        done = max(done, end)
    text, found, start = "".join([*parts, text[done:]]), [], 0
    while hint := _HINT.search(text, start):
        # The line around the hint.
        begin, end = text.rfind("\n", 0, hint.start()) + 1, text.find("\n", hint.start())
        end = len(text) if end < 0 else end
        found += [(begin + a, begin + b, kind) for a, b, kind in model.find(text[begin:end])]
        start = end
    return found


def describe_personal_data(found: DataFrame) -> DataFrame:
    """One row per row of ``find_personal_data``: ``doc_id``, how many spans of each kind
    the patterns find, a digest of these, and all spans as text, added ones included."""
    order = "(a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE a.rank - b.rank END"

    def listed(spans: str) -> str:
        ranked = f"transform({spans}, s -> struct(s.start, int(array_position(array('email', 'ip', 'card', 'phone'), s.kind)) AS rank, s.end, s.kind))"
        return f"array_join(transform(array_sort({ranked}, {order}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return found.select(
        "doc_id", *(F.expr(f"size(filter(pattern_spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(listed("pattern_spans")), 256).alias("base_sha256"),
        F.expr(listed("concat(pattern_spans, added_spans)")).alias("spans"))
