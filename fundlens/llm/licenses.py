"""Licence texts found with a generalised suffix automaton over their words.

The automaton holds every run of words of all templates. Streaming a text
through it gives, at each word, the longest run ending there that some template
contains. Maximal matches are chained in template order into the span that a
template covers. The named phrases are matched by the same automaton: a phrase
stands where its state is among the suffixes of the current match.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundlens.llm.licence_texts import LICENCE_TEXTS
from fundlens.llm.tables import id_and_text, map_batches, read_table
from fundlens.llm.word_hashes import NOT_ALNUM, Words, batch_words, mix, word_hash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a licence, with the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

MIN_MATCH = 4
MAX_GAP = 8
MIN_COVERAGE = 0.5


def words_of(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


class SuffixAutomaton:
    """All runs of consecutive words of several texts."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where the runs of each state end, as text and place.
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, text in enumerate(texts):
            last = 0
            for place, word in enumerate(text):
                last = self._extend(last, word)
                self.ends[last].append((number, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]

    def _state(self, moves: dict[int, int], length: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.ends.append([])
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``state`` by ``word``, cut so that it holds no longer run."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.length[state] + 1)
        self.link[copy], self.link[target] = self.link[target], copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = 0 if last < 0 else self._split(last, word)
        return new

    def walk(self, words: list[int]):
        """For each word, the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def find(self, run: list[int]) -> int:
        state = 0
        for word in run:
            state = self.next[state][word]
        return state


class LicenceScanner:
    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = LICENCE_TEXTS):
        self.phrase_labels = list(phrases.values())
        self.template_labels = [label for label, texts in templates.items() for _ in texts]
        passages = [text for texts in templates.values() for text in texts]
        hashed = [[word_hash(w) for w in words_of(t)] for t in [*passages, *phrases]]
        self.sizes = [len(t) for t in hashed]
        self.automaton = SuffixAutomaton(hashed)
        ends = {self.automaton.find(t): i for i, t in enumerate(hashed[len(passages) :])}
        phrase_sizes = self.sizes[len(passages) :]
        #: Phrases among the suffixes of each state, with their word counts.
        self.phrases_at: list[list[tuple[int, int]]] = []
        for state in range(len(self.automaton.next)):
            found = []
            while state > 0:
                if state in ends:
                    found.append((ends[state], phrase_sizes[ends[state]]))
                state = self.automaton.link[state]
            self.phrases_at.append(found)
        pairs = {(a, b) for t in hashed for a, b in zip(t, t[1:])}
        self.pairs = np.sort(pair_hash(*np.array(sorted(pairs), dtype=np.uint64).T))

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, int]], dict[str, tuple[int, int, float]]]:
        """Phrase places ``(start, phrase)``, and the span where a template of each
        label is covered best, ``label: (first word, end, covered share)``.

        Only runs of words whose every neighbouring pair occurs in a template
        can hold a match of two words, so the automaton reads those alone.
        """
        places: list[tuple[int, int]] = []
        matches: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        near = pair_hash(words[:-1], words[1:])
        at = np.searchsorted(self.pairs, near)
        known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == near
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        for begin, end in edges.reshape(-1, 2).tolist():
            self._scan_run(begin, words[begin : end + 1].tolist(), places, matches)
        spans: dict[str, tuple[int, int, float]] = {}
        for template, found in matches.items():
            label, span = self.template_labels[template], chain(found, self.sizes[template])
            if span[2] >= max(MIN_COVERAGE, spans.get(label, span)[2]):
                spans[label] = span
        return places, spans

    def _scan_run(self, begin: int, run: list[int], places: list, matches: dict) -> None:
        steps = [*self.automaton.walk(run), (0, 0)]
        for i, (state, length) in enumerate(steps[:-1]):
            places += [(begin + i + 1 - n, p) for p, n in self.phrases_at[state] if n <= length]
            if length >= MIN_MATCH and steps[i + 1][1] <= length:  # it can't be extended
                for template, last in self.automaton.ends[state]:
                    if template < len(self.template_labels):
                        matches[template].append((begin + i + 1 - length, last + 1 - length, length))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def chain(matches: list[tuple[int, int, int]], size: int) -> tuple[int, int, float]:
    """The span with most template words among matches ``(place, template place,
    length)`` that follow each other in both, at most MAX_GAP words apart."""
    best = (0, 0, 0.0)
    start = end = reached = covered = 0
    for place, at, length in sorted(matches):
        skip = max(0, end - place, reached - at) if covered else 0
        if not covered or skip >= length or place > end + MAX_GAP:
            start, covered, skip = place, 0, 0
        covered += length - skip
        end, reached = place + length, at + length
        best = max(best, (start, end, min(1.0, covered / size)), key=lambda x: x[2])
    return best


@functools.cache
def default_scanner() -> LicenceScanner:
    return LicenceScanner()


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every text.

    Words are runs of ASCII letters, digits and all other characters from
    U+0080 on, with A-Z in lower case. Returns ``doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels, score, spans``: ``n_base``
    counts phrase places, the word columns are their smallest and largest start
    (null without one), ``spans`` tells where template text was found. The score
    is 1 with a phrase, else the largest covered share of a template. A missing
    or empty text has no words and no labels.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for words in batch_words(batch["text"], NOT_ALNUM, caseless=True):
            rows += [describe(words, i) for i in range(len(words.first) - 1)]
        columns = list(zip(*rows))
        fields = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), SPANS]
        return pa.record_batch(
            [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, fields))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"],
        )

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<struct<label: string, first_word: long, end_word: long>>"
    )
    return map_batches(id_and_text(docs), scan, schema)


SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())]))


def describe(words: Words, row: int) -> tuple:
    scanner = default_scanner()
    own = words.hash[words.first[row] : words.first[row + 1]]
    places, spans = scanner.scan(own) if len(own) > 1 else ([], {})
    starts = [p[0] for p in places]
    base = {scanner.phrase_labels[p[1]] for p in places}
    score = 1.0 if base else max((s[2] for s in spans.values()), default=0.0)
    return (
        len(own),
        len(places),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | set(spans))),
        score,
        [{"label": k, "first_word": s[0], "end_word": s[1]} for k, s in sorted(spans.items())],
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices over the whole documents table."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
