import random

import numpy as np
import pyarrow as pa

from cartwheel.llm import language_id

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ter", "ei"], "cc": ["ñe", "ción", "ll", "ar"]}


def speech(lang, seed, words=40):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SOUNDS[lang], k=pick.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_probabilities_after_any_context_sum_to_one():
    points, _ = language_id.letters(pa.array([speech("bb", n) for n in range(30)]))
    numbers = language_id.alphabet(points)
    model = language_id.train(numbers[points])
    for context in ("sche", "zzzz", "   u", "好好好好"):
        start = 0
        for letter in context:
            start = start << 12 | int(numbers[ord(letter)])
        keys = np.array([start << 12 | last for last in range(language_id.LETTERS)], np.uint64)
        assert abs(model.probability(keys).sum() - 1) < 1e-6


def test_a_text_scores_the_same_among_any_neighbours():
    texts = [speech("aa", 1), None, "123", "\u2764\ufe0f 100", speech("cc", 2), "La", "好 ñ"]
    samples = [language_id.letters(pa.array([speech(x, 5, 900)]))[0] for x in ("aa", "cc")]
    numbers = language_id.alphabet(np.concatenate(samples))
    model = language_id.Identifier.of(["aa", "cc"], [language_id.train(numbers[x]) for x in samples], numbers)
    together, sizes = model.entropies(pa.array(texts))
    assert sizes.tolist()[1:4] == [0, 0, 0] and sizes.tolist()[5:] == [2, 3]
    for place, text in enumerate(texts):
        alone, _ = model.entropies(pa.array([text], pa.string()))
        assert np.allclose(alone[0], together[place])


def test_unseen_texts_get_their_language(documents):
    langs = [lang for lang in SOUNDS for _ in range(60)]
    known = documents([speech(lang, n) for n, lang in enumerate(langs)], langs)
    wanted = [speech(lang, 1000 + n, 3 + n % 50) for n, lang in enumerate(langs)]
    odd = [None, "", "\u2764\ufe0f 12 %", "zyx wvq jzx " * 30]
    found = {row.doc_id: row for row in language_id.identify(documents(wanted + odd), known).collect()}
    assert len(found) == len(wanted) + len(odd)
    assert np.mean([found[n].lang_pred == lang for n, lang in enumerate(langs)]) > 0.98
    assert [found[len(wanted) + n].lang_pred for n in range(3)] == ["und"] * 3
    assert not any(found[len(wanted) + n].accepted for n in range(4))
    assert np.mean([found[n].accepted for n in range(len(wanted))]) > 0.98
    assert all(0 <= row.score <= 1 for row in found.values())
    kept = language_id.keep_known(documents(wanted + odd), known)
    assert kept.columns == known.columns
    assert {row.doc_id for row in kept.collect()} == {n for n, row in found.items() if row.accepted}


def test_without_known_languages(documents):
    docs = documents(["text", None])
    assert [row.lang_pred for row in language_id.identify(docs, documents([])).collect()] == ["und"] * 2
    assert language_id.keep_known(docs, documents([])).count() == 2
    assert language_id.identify(documents([]), documents([speech("aa", 1)], ["aa"])).count() == 0
