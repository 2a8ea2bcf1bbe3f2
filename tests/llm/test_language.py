"""Cross-parsing against a plain parser, and its memory with many letters."""

import random

import numpy as np

from logscope.llm.language import PAD, Automaton


def plain_phrases(sample: list[int], text: list[int]) -> int:
    """Longest matches one after another; a letter that the sample lacks is a phrase of its own."""
    known = "".join(map(chr, sample))
    phrases, phrase = 1, ""
    for c in map(chr, text):
        if phrase + c in known:
            phrase += c
        else:
            phrases, phrase = phrases + 1, c if c in known else ""
    return phrases


def test_phrases_equal_those_of_a_plain_parser():
    deal = random.Random(1)
    for letters in (2, 5, 40, 500):
        sample = [deal.randrange(3, 3 + letters) for _ in range(600)]
        automaton = Automaton([*sample, PAD], letters + 5)
        texts = [[deal.randrange(3, 5 + letters) for _ in range(50)] for _ in range(20)]
        texts += [sample[i : i + 25] + sample[-25:] for i in range(0, 200, 10)]
        found = automaton.phrases(np.array(texts).T)
        assert found.tolist() == [plain_phrases(sample, t) for t in texts]
        padded = np.array([t + [PAD] * 9 for t in texts]).T
        assert automaton.phrases(padded).tolist() == found.tolist()


def test_memory_does_not_grow_with_the_alphabet():
    """As with Chinese: thousands of letters, some of them frequent."""
    deal = random.Random(2)
    sample = [3 + int(3000 * deal.random() ** 3) for _ in range(96_000)]
    automaton = Automaton([*sample, PAD], 3003)
    assert sum(x.nbytes for x in vars(automaton).values()) < 10_000_000
