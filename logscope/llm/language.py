"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds a sample of labelled text. A text is
cut greedily into the longest phrases that occur in that sample; text in the
sample's language needs few phrases. Phrases are normalised by the bits it takes
to point into the sample and by the text's length, which gives the cross-entropy
in bits per character. The language with the fewest wins.

Only letters count; a run of anything else is one gap. Upper and lower case are
the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.storage import extended
from logscope.llm.words import chunks

#: Given to texts without any letter.
UNDETERMINED = "und"

#: Certainty from which a prediction outweighs a differing label. In a long text that
#: changes between two languages, about two thirds are then in the predicted one.
CLEAR = 0.1

#: A text of so many characters counts half: a single quoted line, such as a licence,
#: may decide a short one.
HALF_TEXT = 300

#: A sample of so many characters is known half: its language's labels are hard to doubt.
HALF_SAMPLE = 5_000

#: Places of a long text from which its sample is taken.
EXCERPTS = 10

#: Characters parsed in one go; each stretch of a long text starts a new phrase.
STRETCH = 256

PAD, GAP, OTHER = 0, 1, 2


def learn(
    labelled: DataFrame, text: str = "text", lang: str = "lang", docs: int = 32, chars: int = 3000
) -> dict[str, str]:
    """Sample text of each language in ``labelled``.

    The sample is bounded: at most ``docs`` rows per language, spread over all
    rows by a hash of the text, and about ``chars`` characters of each, spread over
    the whole text. Rows without a language or without letters teach nothing.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    mark = F.xxhash64(text)
    chosen = [
        r.mark
        for r in known.select(F.col(lang).alias("lang"), mark.alias("mark"))
        .groupBy("lang", F.pmod("mark", F.lit(docs)))
        .agg(F.min("mark").alias("mark"))
        .collect()
    ]
    if not chosen:
        return {}
    rows = (
        known.where(mark.isin(chosen))
        .groupBy(F.col(lang).alias("lang"), mark.alias("mark"))
        .agg(F.min(_excerpts(F.col(text), chars)).alias("text"))
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.mark)):
        samples.setdefault(r.lang, []).append(r.text)
    return {language: "\0".join(texts) for language, texts in samples.items()}


def _excerpts(text: Column, chars: int) -> Column:
    """The text, or stretches at equal distances from its start to its end, ``chars`` characters in all."""
    each = chars // EXCERPTS
    start = lambda i: F.floor((F.length(text) - each) * i / (EXCERPTS - 1)).cast("int") + 1
    places = F.array(*(F.substring(text, start(i), F.lit(each)) for i in range(EXCERPTS)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(places, " "))


def certainty(score, length):
    """How far ``score`` can be trusted for a text of ``length`` characters; numbers or columns."""
    return score * length / (length + HALF_TEXT)


def corrected(samples: dict[str, str]) -> dict[str, str]:
    """``samples`` with each text that is clearly in another language moved there.

    A text would always fit the sample that holds it, so each half of the texts
    is judged by the other half. The less text the other half has in a language, the
    harder it is to take one from it.
    """
    texts = {language: sample.split("\0") for language, sample in samples.items()}
    moved: dict[str, list[str]] = {language: [] for language in texts}
    for half in (0, 1):
        parser = Parser(tuple((language, "\0".join(of[1 - half :: 2])) for language, of in sorted(texts.items())))
        for language, of in sorted(texts.items()):
            names, scores = parser.judge(of[half::2])
            known = sum(map(len, of[1 - half :: 2]))
            for text, name, score in zip(of[half::2], names, scores):
                clear = certainty(score, len(text)) * known / (known + HALF_SAMPLE) >= CLEAR
                moved[name if clear else language].append(text)
    return {language: "\0".join(of) for language, of in moved.items() if of}


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` runs from 0 to 1: the runner-up's bits per character as a share of
    the winner's and the runner-up's together, doubled and less one. It is 0 for
    ``und``, and 1 where only one language was learned. Texts that are null or
    have no letter, and all texts when nothing was learned, are ``und``. Equal
    bits go to the language that sorts first. Columns already named like these two are
    replaced.
    """
    docs = docs.drop("lang_pred", "score")
    model = tuple(sorted(samples.items()))
    schema = extended(docs, "lang_pred string, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(model)
        for batch in batches:
            for part in chunks(batch, text):
                names, scores = parser.judge(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], schema.names
                )

    return docs.mapInArrow(run, schema)


def held_out(key: str, folds: int = 5) -> Column:
    """Rows kept from learning: those whose key, as text, has a CRC-32 divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


@lru_cache(maxsize=2)
def _parser(model: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(model)


class Parser:
    """The learned languages' automata."""

    def __init__(self, model: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in model]
        letters = sorted({c for _, sample in model for c in sample.lower() if c.isalpha()})
        self.width = len(letters) + 3
        self.codes = _character_codes({c: i + 3 for i, c in enumerate(letters)})
        self.automata, self.bits = [], []
        for _, sample in model:
            codes = [c for part in sample.split("\0") for c in (*self.encoded(part).tolist(), PAD)]
            self.automata.append(Automaton(codes, self.width))
            self.bits.append(np.log2(max(2, len(codes))))

    def encoded(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[points]
        keep = codes != GAP
        keep[:1] = True
        keep[1:] |= codes[:-1] != GAP
        return codes[keep]

    def judge(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        coded = [self.encoded(t or "") for t in texts]
        lengths = np.array([len(c) for c in coded])
        spoken = np.array([bool((c > GAP).any()) for c in coded], dtype=bool)
        if not self.languages or not spoken.any():
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = -(-lengths // STRETCH)
        block = np.zeros((int(rows.sum()), STRETCH), np.int32)
        first = np.concatenate([[0], np.cumsum(rows)])
        flat = block.reshape(-1)
        for c, at in zip(coded, first):
            flat[at * STRETCH : at * STRETCH + len(c)] = c
        steps = np.ascontiguousarray(block.T)
        totals = np.zeros((len(self.languages), len(texts)))
        for i, (automaton, bits) in enumerate(zip(self.automata, self.bits)):
            running = np.concatenate([[0], np.cumsum(automaton.phrases(steps))])
            totals[i] = (running[first[1:]] - running[first[:-1]]) * bits / np.maximum(lengths, 1)
        best = totals.argmin(axis=0)
        least = totals.min(axis=0)
        if len(self.languages) == 1:
            score = np.ones(len(texts))
        else:
            second = np.partition(totals, 1, axis=0)[1]
            score = (second - least) / np.maximum(second + least, 1e-12)
        names = [self.languages[b] if s else UNDETERMINED for b, s in zip(best, spoken)]
        return names, np.where(spoken, score, 0.0).tolist()


def _character_codes(letters: dict[str, int]) -> np.ndarray:
    """Code of each Unicode character: its letter's, ``OTHER`` for unseen letters, ``GAP`` for the rest."""
    codes = np.full(0x110000, GAP, np.int32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            codes[point] = letters.get(c.lower(), OTHER)
    return codes


class Automaton:
    """The suffix automaton of ``codes``: a state for each set of phrases that go on alike.

    Most states have one or two ways on among thousands of letters, so all ways lie in one
    shared table: state ``s`` goes on with ``code`` if slot ``base[s] + code`` belongs to it.
    """

    def __init__(self, codes: list[int], width: int):
        following = _following(codes)
        degree = np.array([len(nexts) for nexts in following])
        owner = np.repeat(np.arange(len(following)), degree)
        code = np.fromiter((c for nexts in following for c in nexts), np.int64, len(owner))
        target = np.fromiter((n for nexts in following for n in nexts.values()), np.int32, len(owner))
        self.start = np.zeros(width, np.int32)
        self.start[code[owner == 0]] = target[owner == 0]
        self.start[PAD] = 0
        ways = code != PAD  # padding ends a text
        self._place(owner[ways], code[ways], target[ways], degree, width)

    def _place(self, owner: np.ndarray, code: np.ndarray, target: np.ndarray, degree: np.ndarray, width: int) -> None:
        """Finds a base for each state by trial, those with the most ways first, while there is room."""
        slots = 2 * len(owner) + 2 * width
        self.base = np.zeros(len(degree), np.int32)
        self.owner, self.target = np.full(slots, -1, np.int32), np.zeros(slots, np.int32)
        trial = np.random.default_rng(0)
        rank = np.frexp(degree[owner])[1]
        for r in range(rank.max(initial=0), 0, -1):
            rest = np.flatnonzero(rank == r)
            while len(rest):
                self.base[np.unique(owner[rest])] = trial.integers(0, slots - width, len(np.unique(owner[rest])))
                slot = self.base[owner[rest]] + code[rest]
                free = self.owner[slot] < 0
                # The first state to claim a free slot may have it, if it gets all its slots.
                claimed = np.zeros(len(rest), bool)
                claimed[np.unique(slot, return_index=True)[1]] = True
                failed = np.zeros(len(degree), bool)
                failed[owner[rest[~(free & claimed)]]] = True
                placed = ~failed[owner[rest]]
                self.owner[slot[placed]], self.target[slot[placed]] = owner[rest[placed]], target[rest[placed]]
                rest = rest[~placed]

    def phrases(self, steps: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``steps``, all columns read side by side.

        The phrase that is open at the end counts too: one per column, so short
        texts are not free.
        """
        state = np.zeros(steps.shape[1], np.int32)
        count = np.ones(steps.shape[1], np.int64)
        for codes in steps:
            slot = self.base[state] + codes
            goes_on = self.owner[slot] == state
            state = np.where(goes_on, self.target[slot], self.start[codes])
            count += ~goes_on & (codes != PAD)
        return count


def _following(codes: list[int]) -> list[dict[int, int]]:
    """Each state's next state by code; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p != -1:
            q = following[p][c]
            if length[q] != length[p] + 1:
                clone = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = clone
                while p != -1 and following[p].get(c) == q:
                    following[p][c] = clone
                    p = link[p]
                q = clone
            link[new] = q
        last = new
    return following
