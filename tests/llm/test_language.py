"""The language model on made-up texts."""

import random

from tarnflow.llm.language import predict, train


def test_a_long_document_leaves_room_for_the_others():
    texts = {"aa": ["xyzzy " * 5000, "bonjour tout le monde"], "bb": ["hello wide world " * 5, "good morning"]}
    assert predict(train(texts, sample_symbols=2000), ["bonjour le monde"])[0] == ["aa"]


def test_letters_outside_the_alphabet_stay_apart():
    # Made-up words of random letters: all have the same length, so only the letters tell the languages apart.
    draw = random.Random(5)
    starts = {"aa": 0x4E00, "bb": 0x5E00, "cc": 0x20000}
    word = lambda start: "".join(chr(start + draw.randrange(150)) for _ in range(4))
    text = lambda start: " ".join(word(start) for _ in range(60))
    texts = {language: [text(start) for _ in range(10)] for language, start in starts.items()}
    model = train({**texts, "en": ["the quick brown fox jumps over the lazy dog " * 200]})
    assert predict(model, [text(start) for start in starts.values()])[0] == list(starts)
