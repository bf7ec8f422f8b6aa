"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents teaches which words, and which beginnings
of words, mark toxic texts: every term that stands in toxic examples more often
than chance explains. Examples and documents become TF-IDF vectors over these
terms. An inverted index finds each document's nearest examples by exact cosine.
It keeps the largest weight of every term in each block of examples, so blocks
that can't hold a nearer example are skipped. The neighbours vote with the square
of their cosine. What the votes of both sides mean is learned from the examples
themselves, each of which is scored by the others.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import id_and_text, map_batches, read_table, saved
from fundlens.llm.word_hashes import NOT_ALNUM, Words, batch_words, prefix_hashes

#: At most this many labelled documents are learned from.
MAX_EXAMPLES = 20_000
#: Beginnings of words that count as terms, in bytes.
PREFIXES = (4, 5, 6, 7, 8)
#: Number of terms that may be taken although they mark nothing.
CHANCE = 1.0
#: A term marks toxic texts if at least this share of the examples with it is toxic.
PURITY = 0.8
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
#: So many blocks are read at first, and twice as many each time after that.
FIRST_BLOCKS = 4
FOLDS = 5
TOXIC_SCORE = 0.5


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are never learned from; true without an id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, text, toxic`` of up to ``most`` labelled documents, chosen by a hash.

    Of labels that contradict each other, toxic counts. Missing ones are skipped.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most `most` rows of an id and a flag.
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id")


def document_terms(text: pa.Array) -> Iterator[tuple[Words, list[np.ndarray]]]:
    """For runs of rows: their words, and the hashes of all kinds of terms, word by word."""
    for words in batch_words(text, NOT_ALNUM, caseless=True):
        yield words, [words.hash, *(prefix_hashes(words, n) for n in PREFIXES)]


def surprise(toxic: Column, total: Column, all_toxic: Column, everything: Column) -> Column:
    """Log-likelihood ratio of a term: how badly chance explains that ``toxic``
    of the ``total`` examples that hold it are toxic."""

    def weigh(x: Column) -> Column:
        return x * F.log(F.greatest(x, F.lit(1.0)))

    return 2.0 * (
        weigh(toxic)
        + weigh(total - toxic)
        + weigh(all_toxic - toxic)
        + weigh(everything - total - all_toxic + toxic)
        + weigh(everything)
        - weigh(total)
        - weigh(everything - total)
        - weigh(all_toxic)
        - weigh(everything - all_toxic)
    )


def marking_terms(examples: DataFrame, toxic: int, total: int) -> np.ndarray:
    """Hashes of all terms that mark toxic examples, the most typical first.

    Each term is judged on all examples, whatever other terms they hold, so a
    word counts even if it mostly stands beside a more frequent one.
    """

    def summed(terms: np.ndarray, n: np.ndarray, n_toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, at = np.unique(terms, return_inverse=True)
        return terms, *(np.bincount(at, x, len(terms)).astype(np.int64) for x in (n, n_toxic))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        flags = batch["toxic"].to_numpy(zero_copy_only=False)
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        # Summed run by run, so that the terms of a whole batch never lie in memory.
        for words, kinds in document_terms(batch["text"]):
            own = [np.unique(np.concatenate([k[first:end] for k in kinds])) for first, end in zip(words.first[:-1], words.first[1:])]
            toxic = np.repeat(flags[words.row : words.row + len(own)], [len(terms) for terms in own])
            parts.append(summed(np.concatenate(own), np.ones(len(toxic)), toxic))
        terms, n, n_toxic = summed(*map(np.concatenate, zip(*parts)))
        return pa.record_batch([terms.view(np.int64), n, n_toxic], ["term", "n", "n_toxic"])

    counted = map_batches(examples.select("text", "toxic"), count, "term long, n long, n_toxic long")
    terms = counted.where("term != 0").groupBy("term").agg(
        F.sum("n").cast("double").alias("n"), F.sum("n_toxic").cast("double").alias("n_toxic")
    )
    terms = saved(terms, "term_counts")
    least = 2 * math.log(max(1, terms.count()) / CHANCE)
    score = surprise(F.col("n_toxic"), F.col("n"), F.lit(float(toxic)), F.lit(float(total)))
    marks = (F.col("n_toxic") >= F.col("n") * PURITY) & (F.col("n_toxic") * total > F.col("n") * toxic) & (score > least)
    # A term must stand in several of a bounded number of examples.
    found = terms.where(marks).orderBy(F.desc(score), "term").select("term").toArrow()
    return found["term"].to_numpy().view(np.uint64)


class Vocabulary:
    """Finds a few terms among the many of a text."""

    def __init__(self, terms: np.ndarray):
        self.order = np.argsort(terms)
        self.terms = terms[self.order]
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[self.terms >> np.uint64(48)] = True

    def counts(self, text: pa.Array) -> Iterator[dict[int, int]]:
        """For each row, how often it holds each term that it holds."""
        for words, kinds in document_terms(text):
            rows = [{} for _ in range(len(words.first) - 1)]
            for hashes in kinds if len(self.terms) else ():
                near = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
                at = np.minimum(np.searchsorted(self.terms, hashes[near]), len(self.terms) - 1)
                hit = self.terms[at] == hashes[near]
                row = np.searchsorted(words.first, near[hit], "right") - 1
                for i, term in zip(row.tolist(), self.order[at[hit]].tolist()):
                    rows[i][term] = rows[i].get(term, 0) + 1
            yield from rows


def ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``end``, one range after another."""
    size = end - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class Scorer:
    """Postings of labelled examples by term, in runs of one block each."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: First run of each term, and the end of the last one.
    runs: np.ndarray
    #: Block of each run, the largest weight in it, and its first posting.
    block: np.ndarray
    highest: np.ndarray
    postings: np.ndarray
    #: Example of each posting, and the term's weight there.
    place: np.ndarray
    weight: np.ndarray
    #: Share of toxic examples among those without any of the terms.
    unmarked: float
    #: Log odds of a toxic text: a constant, and what a toxic and another vote add.
    odds: tuple[float, float, float] = (0.0, 1.0, -1.0)

    def __post_init__(self):
        self.vocabulary = Vocabulary(self.terms)
        self.known = functools.lru_cache(maxsize=2_000)(self._score)

    def nearest(self, terms: list[int], weights: np.ndarray, most: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """Cosine and place of the ``most`` nearest examples, ties to the earlier place."""
        terms = np.array(terms)
        first, end = self.runs[terms], self.runs[terms + 1]
        runs, weights = ranges(first, end), np.repeat(weights, end - first)
        bounds = np.bincount(self.block[runs], weights * self.highest[runs])
        order = np.argsort(-bounds, kind="stable")
        best: list[tuple[float, int]] = []
        done, step = 0, FIRST_BLOCKS
        while done < len(order):
            least = -best[-1][0] - 1e-6 if len(best) == most else 0
            blocks = order[done : done + step]
            blocks = blocks[(bounds[blocks] > 0) & (bounds[blocks] >= least)]
            if not len(blocks):
                break
            chosen = np.zeros(len(bounds), dtype=bool)
            chosen[blocks] = True
            own = chosen[self.block[runs]]
            first, end = self.postings[runs[own]], self.postings[runs[own] + 1]
            at = ranges(first, end)
            cosines = np.round(np.bincount(self.place[at], np.repeat(weights[own], end - first) * self.weight[at]), 6)
            near = np.flatnonzero(cosines)
            near = near[np.argsort(-cosines[near], kind="stable")[:most]]
            best = sorted(best + list(zip((-cosines[near]).tolist(), near.tolist())))[:most]
            done, step = done + step, 2 * step
        return [(-c, i) for c, i in best]

    def votes(self, counts: dict[int, int], own_id: int | None = None) -> tuple[float, float, list[int]]:
        """Votes for toxic and for other, and the ids of the voters, for the counts
        of a text's terms. The example ``own_id`` has no vote."""
        terms = sorted(counts)
        weights = (1 + np.log([counts[t] for t in terms])) * self.idf[terms]
        found = self.nearest(terms, weights / np.linalg.norm(weights), NEIGHBOURS + (own_id is not None))
        found = [(c * c, i) for c, i in found if self.ids[i] != own_id][:NEIGHBOURS]
        toxic = sum(vote for vote, i in found if self.toxic[i])
        return toxic, sum(vote for vote, i in found if not self.toxic[i]), [int(self.ids[i]) for _, i in found]

    def _score(self, counts: tuple[tuple[int, int], ...]) -> tuple[float, list[int]]:
        toxic, other, voters = self.votes(dict(counts))
        return 0.5 + 0.5 * math.tanh(np.dot(self.odds, (1, toxic, other)) / 2), voters

    def score(self, text: pa.Array) -> list[tuple[float, list[int]]]:
        """For each text its score, from 0 to 1, and the ids of the examples that voted."""
        unmarked = (self.unmarked, [])
        return [self.known(tuple(sorted(c.items()))) if c else unmarked for c in self.vocabulary.counts(text)]


def learn(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> Scorer:
    """Fit a scorer on up to ``most`` labelled documents.

    Without labels, or with labels of one kind only, all texts score the same.
    """
    examples = saved(labelled_examples(docs, labels, most), "examples")
    sizes = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0)).alias("toxic"))
    total, all_toxic = sizes.first()
    terms = marking_terms(examples, all_toxic, total) if 0 < all_toxic < total else np.zeros(0, np.uint64)
    vocabulary = Vocabulary(terms)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [dict(sorted(c.items())) for c in vocabulary.counts(batch["text"])]
        keys = pa.array([list(c) for c in counts], pa.list_(pa.int32()))
        values = pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))
        return pa.record_batch([batch["doc_id"], batch["toxic"], keys, values], ["doc_id", "toxic", "terms", "counts"])

    schema = "doc_id long, toxic boolean, terms array<int>, counts array<int>"
    # At most `most` examples. Those that share their most typical terms come together.
    marked = map_batches(examples, describe, schema).where(F.size("terms") > 0).orderBy("terms", "doc_id").toArrow()
    scorer = build_scorer(terms, marked, all_toxic, total)
    return calibrated(scorer, examples) if len(terms) else scorer


def calibrated(scorer: Scorer, examples: DataFrame) -> Scorer:
    """``scorer`` with the odds that explain the labels of its ``examples`` best.

    The votes on an example are those of the others, as for a new text.
    """
    scorer_in_task = sent(examples, scorer)

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, rows = scorer_in_task(), []
        for doc_id, toxic, counts in zip(batch["doc_id"].to_pylist(), batch["toxic"].to_pylist(), own.vocabulary.counts(batch["text"])):
            if counts:
                rows.append((*own.votes(counts, doc_id)[:2], toxic))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.float64(), pa.bool_()))], ["yes", "no", "toxic"])

    # At most as many rows as there are examples.
    votes = map_batches(examples, vote, "yes double, no double, toxic boolean").toArrow()
    return dataclasses.replace(scorer, odds=fitted_odds(votes["yes"].to_numpy(), votes["no"].to_numpy(), votes["toxic"].to_numpy()))


def fitted_odds(yes: np.ndarray, no: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of ``toxic`` on both kinds of votes, with a slight pull to zero."""
    x, odds = np.column_stack([np.ones(len(yes)), yes, no]), np.zeros(3)
    pull = np.diag([1e-3, 1.0, 1.0])
    for _ in range(100):
        share = 1 / (1 + np.exp(-x @ odds))
        slope = x.T @ (share - toxic) + pull @ odds
        change = np.linalg.solve((x * (share * (1 - share))[:, None]).T @ x + pull, slope)
        odds = odds - change
        if np.abs(change).max() < 1e-9:
            break
    return tuple(odds.tolist())


def build_scorer(terms: np.ndarray, marked: pa.Table, all_toxic: int, total: int) -> Scorer:
    """Index the examples ``marked`` (``doc_id, toxic, terms, counts``) by their terms."""
    toxic = marked["toxic"].to_numpy()
    place = np.repeat(np.arange(len(toxic)), pc.list_value_length(marked["terms"]).to_numpy())
    term, count = (pc.list_flatten(marked[c]).to_numpy() for c in ("terms", "counts"))
    idf = np.log((1 + total) / (1 + np.bincount(term, minlength=len(terms)))) + 1
    weight = (1 + np.log(count)) * idf[term]
    weight /= np.sqrt(np.bincount(place, weight * weight))[place]

    order = np.lexsort((place, term))
    term, place, weight = term[order], place[order], weight[order]
    block = place // BLOCK_EXAMPLES
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
    first = np.flatnonzero(new)
    highest = np.maximum.reduceat(weight, first) if len(first) else weight
    runs = np.searchsorted(term[first], np.arange(len(terms) + 1))
    unmarked = (all_toxic - int(toxic.sum())) / (total - len(toxic) + 1)
    ids = marked["doc_id"].to_numpy()
    return Scorer(terms, idf, ids, toxic, runs, block[first], highest, np.append(first, len(term)), place, weight, unmarked)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` per row of ``docs``.

    ``evidence`` holds the ids of the labelled examples that voted. A missing
    text counts as empty; texts without a marked term get the share of toxic
    examples among those without one.
    """
    scorer = learn(docs, labels)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, evidence = zip(*scorer_in_task().score(batch["text"]))
        columns = [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]
        return pa.record_batch(columns, ["doc_id", "score", "evidence"])

    scorer_in_task = sent(docs, scorer)
    scored = map_batches(id_and_text(docs), score, "doc_id long, score double, evidence array<long>")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "evidence",
    )


def sent(docs: DataFrame, scorer: Scorer):
    """A function that gives tasks the scorer, sent to each executor once. Its
    size is bounded by the number of examples."""
    fields = [getattr(scorer, f.name) for f in dataclasses.fields(scorer)]
    data = docs.sparkSession.sparkContext.broadcast(fields)
    built: list[Scorer] = []

    def get() -> Scorer:
        if not built:
            built.append(Scorer(*data.value))
        return built[0]

    return get


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic; all columns stay."""
    scorer_in_task = sent(docs, learn(docs, labels))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = batch.column(batch.schema.get_field_index("text"))
        return batch.filter(pa.array([s < TOXIC_SCORE for s, _ in scorer_in_task().score(text)], pa.bool_()))

    return map_batches(docs, keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from the labels table."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
