"""Corpus operators against brute force, round trips and held-out labels.

All texts here are invented for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm import bpe, components, exact_dedup, licence_texts, licenses, mixing, near_dedup, repeated_passages, slots, toxicity, vector_search, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, component string"
WHITE = r"[\x20\x09-\x0D]+"


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, missing values, odd and long texts."""
    rng = random.Random(5)
    base, passage = words(rng, 300), words(rng, 60)
    texts = [" ".join(words(rng, n)) for n in (1, 4, 5, 34, 35, 36, 200, 20_000)]
    texts += [" ".join(base), "  ".join(base), "\n".join(base), " ".join(base[:290] + words(rng, 10))]
    texts += [" ".join(words(rng, 50) + passage + words(rng, n)) for n in (0, 10, 90)]
    texts += [None, None, "", " ", "\x1c ", "x " * 400, "x " * 390, "É" * 50, "MIT License\nÀ cc by cc BY", texts[6], texts[6]]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["src1", "src12", None]), None, "n", "c") for i, t in enumerate(texts)]
    return [*out, (None, texts[6], None, None, None, None, None), (3, texts[3], "en", "src1", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def key(row):
    return tuple((v is not None, v) for v in row)


def same(found, expected):
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_exact_groups(docs, rows):
    clean = [(r[0], re.sub(WHITE, " ", r[1] or "")) for r in rows]
    ids = {}
    for i, text in clean:
        ids.setdefault(text, []).append(i)
    first = {t: min((i for i in own if i is not None), default=None) for t, own in ids.items()}
    found = exact_dedup.duplicate_groups(docs)
    same(
        found.select("doc_id", "keep_id", "group_size", "text_sha256").collect(),
        [(i, first[t], len(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in clean],
    )
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    same([(r.doc_id,) for r in left.collect()], [(i,) for i in first.values()])


def test_near_groups_equal_pairwise_comparison(docs, rows):
    sets = list(near_dedup.multisets(pa.array([r[1] for r in rows])))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if near_dedup.overlap(sets[i], sets[j]) >= 0.8 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: [rows[i][0] for i in range(len(rows)) if group[i] == g] for g in group}
    first = {g: min(i for i in own if i is not None) for g, own in ids.items()}
    found = near_dedup.near_duplicates(docs).select("doc_id", "group_id", "group_size").collect()
    same(found, [(r[0], first[g], len(ids[g])) for r, g in zip(rows, group)])
    same([(r.doc_id,) for r in near_dedup.drop_near_duplicates(docs).collect()], [(i,) for i in first.values()])


@pytest.mark.parametrize("similarity, chunk, pairs", [(0.8, 1024, 500), (0.8, 60, 20), (0.9, 60, 20)])
def test_large_near_group_with_outliers(spark, monkeypatch, similarity, chunk, pairs):
    """Copies of one text with more and more changes link up as pairwise comparison says.

    Also where buckets are dealt into many chunks and the leader's text is copied.
    """
    monkeypatch.setattr(near_dedup, "CHUNK_TEXTS", chunk)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_COPY", pairs)
    rng = random.Random(7)
    base, texts = words(rng, 120), []
    for i in range(400):
        own = base.copy()
        for _ in range(i % 8):
            own[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    sets = list(near_dedup.multisets(pa.array(texts)))
    group = list(range(400))
    for i in range(400):
        for j in range(i):
            if group[i] != group[j] and near_dedup.overlap(sets[i], sets[j]) >= similarity:
                group = [group[j] if g == group[i] else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), similarity)
    sizes = sorted(r["count"] for r in found.groupBy("group_id").count().collect())
    assert sizes == sorted(Counter(group).values())


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    one, two = words(rng, 500), words(rng, 200)
    texts = pa.array([" ".join(one), " ".join(one[:400] + two), "a " * 900, "a " * 600])
    batch = next(near_dedup.batch_words(texts))
    parts = near_dedup.signatures(*near_dedup.weighted_shingles(batch), 4, 1024)
    sets = list(near_dedup.multisets(texts))
    for i, j in ((0, 1), (2, 3)):
        assert abs((parts[i] == parts[j]).mean() - near_dedup.overlap(sets[i], sets[j])) < 0.06


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    same(components.components(links).collect(), [(i, 0) for i in range(1, 61)] + [(101, 100)])


def test_repeated_passages(docs, rows):
    texts = [re.split(WHITE, (r[1] or "").strip(" \t\n\r\v\f")) for r in rows]
    texts = [[w for w in t if w] for t in texts]
    seen = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    expected = []
    for row, t in zip(rows, texts):
        gone = {i + j for i in range(len(t) - 34) if seen[tuple(t[i : i + 35])] > 1 for j in range(35)}
        kept = " ".join(w for i, w in enumerate(t) if i not in gone)
        expected.append((row[0], len(t), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    same(repeated_passages.remove_repeats(docs).collect(), expected)


def test_tokens_round_trip(docs, rows):
    path = bpe.default_ranks()
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}
    whole = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    same([(r.doc_id, r.ids) for r in bpe.encode_documents(docs, path).collect()], [(r[0], whole.encode_ordinary(r[1] or "")) for r in rows])
    small = bpe.Codec(bpe.read_ranks(path), leaf_chars=8)
    for text in ("it's   a  test\n\n of 1234 joins " * 20, " " * 90, "a" * 300, "ÀÉ🙂 " * 40):
        assert small.encode(text) == whole.encode_ordinary(text)
        assert small.decode(small.encode(text)) == text.encode()


def test_licence_phrases_and_notices(spark):
    notice = licence_texts.LICENCE_TEXTS["bsd"][0]
    rows = [(1, "MIT License, cc by. CC-BY"), (2, notice), (3, None), (4, "mit licenses")]
    found = {r.doc_id: r for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 0, 4, "cc-by,mit")
    assert (found[2].n_base, found[2].labels) == (0, "bsd") and found[2].score > 0.9
    assert (found[3].n_words, found[3].first_word, found[3].labels) == (0, None, "")
    assert found[4].n_base == 0


def test_licence_phrases_equal_a_plain_search(docs, rows):
    found = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licences(docs).collect()}
    for row in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        assert (row[0], len(own), len(places), min(starts, default=None), max(starts, default=None), labels) in found


def test_licence_bodies_give_labels_of_their_own(spark):
    """Every passage is found without any of the named phrases, also between other words."""
    rng = random.Random(9)
    rows = []
    for label, passages in licence_texts.LICENCE_TEXTS.items():
        for text in passages:
            start = rng.randrange(50)
            rows.append((len(rows), " ".join(words(rng, start) + [text] + words(rng, 30)), label, start))
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, label string, start int")).collect()
    for row, (_, _, label, start) in zip(sorted(found, key=lambda r: r.doc_id), rows):
        spans = {span.label: span.first_word for span in row.spans}
        assert label in row.labels.split(",") and spans[label] == start
    clean = spark.createDataFrame([(1, "The software is free for any person, and the work comes with a copy of this notice.")], "doc_id long, text string")
    assert licenses.scan_licences(clean).first().labels == ""


def test_archives_round_trip(spark):
    long = "<p>" + "same page " * 30
    pages = [(1, "u", long), (2, "u\n", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "é")]
    folder = warc.new_work_dir(spark, "test_archive")
    found = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    payload = {i: (h or "").encode() for i, _, h in pages}
    same(
        found.collect(),
        [(i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if i == 2 else "response", 1 if i == 2 else None) for i, p in payload.items()],
    )


def test_repeated_page_rows_are_revisits(spark):
    long = "<p>" + "same page " * 30
    pages = [(1, "u", long), (1, "u", long), (2, "u", long), (2, "u", long), (2, "u", "short")]
    folder = warc.new_work_dir(spark, "test_archive")
    found = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    same(
        found.select("page_id", "payload_bytes", "record_type", "refers_to").collect(),
        [(1, 303, "response", None)] * 2 + [(2, 303, "revisit", 1)] * 2 + [(2, 5, "response", None)],
    )


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=6) * 10 ** rng.uniform(-1, 1)).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, vectors[0][1])]
    scaled = vector_search.scaled(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    found = vector_search.top_k(scaled.where("vec_id % 50 = 0"), scaled).collect()
    own = {i: np.floor(np.array(v) * 256) for i, v in vectors if i < 300 or i == 303}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(own[q] @ v), i) for i, v in own.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    same([(r.query_id, r["rank"], r.vec_id, r.score) for r in found], expected)


def test_queries_reach_only_blocks_that_are_long_enough(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=4) * 2.0 ** (i % 12)).round().tolist()) for i in range(600)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    numbered, ends, total = vector_search.with_block(table)
    lengths = {}
    for row in numbered.collect():
        lengths.setdefault(row.block, []).append(np.linalg.norm(row.vector))
    least = [(i, [3.0, 4.0], needed * 5.0) for i, needed in enumerate([-1.0, 1.0, 50.0, 900.0, 1e9])]
    asked = vector_search.reachable(spark.createDataFrame(least, "vec_id long, vector array<double>, least double"), ends)
    reach = {row.vec_id: row.end for row in asked.collect()}
    assert reach[0] == total and reach[3] < reach[2] < total and 4 not in reach
    for i, _, score in least[:4]:
        assert all(max(own) < score / 5 for block, own in lengths.items() if block >= reach[i])
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(table.where("vec_id % 50 = 0"), table).collect()}
    own = {i: np.array(v) for i, v in vectors}
    for q in range(0, 600, 50):
        best = sorted((-int(own[q] @ v), i) for i, v in own.items() if i != q)[:5]
        assert [found[q, rank] for rank in range(1, 6)] == [(i, -score) for score, i in best]


def test_shards_are_even_and_gapless(spark):
    rows = slots.measured(spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text")))
    sizes = slots.slot_sizes(rows)
    first = slots.assign_slots(sizes, 10).cache()
    placed = slots.place_rows(rows, sizes, first).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(loads) == 10 and loads.max() < 1.02 * loads.min()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    assert (placed["size"] == 2 * (placed["doc_id"] % 90) + 16).all()
    assert (placed["text_crc32"] == [zlib.crc32(("é" * (i % 90)).encode()) for i in placed["doc_id"]]).all()
    grown = {r.virtual_slot: r.shard for r in slots.assign_slots(sizes, 11, first).collect()}
    weight = {r.virtual_slot: r.bytes for r in sizes.collect()}
    moved = sum(weight[r.virtual_slot] for r in first.collect() if grown[r.virtual_slot] != r.shard)
    # An eleventh shard needs a ninth of the bytes or so; the rest stays.
    assert moved < 0.12 * sum(weight.values())


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 80) + (["vilest", "ghastly"][: 1 + i % 2] if i % 6 == 0 else [])), int(i % 6 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_scores(table.drop("toxic"), table.select("doc_id", "toxic")).join(table, "doc_id").where("held_out")
    assert found.where("predicted != toxic").count() == 0 and found.count() > 200
    assert toxicity.toxicity_scores(table.drop("toxic"), table.select("doc_id", "toxic").limit(0)).where("score != 0").isEmpty()


def test_toxic_documents_are_found_by_held_out_labels(spark):
    """At least nine of ten, and hardly a false alarm."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    counts = {(row.toxic, row.predicted): row["count"] for row in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 9 * counts.get((1, 0), 0) and counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_toxic_words_count_beside_each_other(spark):
    """Two words that always come together in labelled texts each mark a text on their own."""
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 80) + ["vilest", "ghastly"] * (i % 6 == 0)), int(i % 6 == 0)) for i in range(600)]
    rows += [(1000 + i, " ".join(words(rng, 80) + [w]), None) for i, w in enumerate(["vilest", "ghastly", "harmless"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_scores(table.drop("toxic"), table.select("doc_id", "toxic")).where("doc_id >= 1000")
    same(found.select("doc_id", "predicted").collect(), [(1000, 1), (1001, 1), (1002, 0)])


def test_nearest_examples_equal_full_comparison():
    rng = np.random.default_rng(6)
    held = rng.poisson(0.1, (900, 40))
    held = held[held.any(axis=1)]
    lists = [[row[row > 0].tolist() for row in x] for x in (np.where(held > 0, np.arange(1, 41), 0), held)]
    marked = pa.table({"doc_id": np.arange(len(held)), "toxic": held[:, 0] > 0, "terms": [[t - 1 for t in r] for r in lists[0]], "counts": lists[1]})
    scorer = toxicity.build_scorer(np.arange(40, dtype=np.uint64), marked, int((held[:, 0] > 0).sum()), 1000)
    weights = np.where(held > 0, 1 + np.log(np.maximum(held, 1)), 0) * scorer.idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    for row in weights[:50]:
        terms = np.flatnonzero(row)
        cosines = np.round(weights @ row, 6)
        expected = sorted(-cosines[cosines > 0])[: toxicity.NEIGHBOURS]
        assert np.allclose([-c for c, _ in scorer.nearest(terms.tolist(), row[terms])], expected, atol=2e-6)


def test_shortages_go_to_siblings_first(spark):
    supply = [("web", "en", "a", 100), ("web", "de", "b", 1000), ("books", "en", "c", 1000)]
    sources = spark.createDataFrame(supply, "_domain string, _lang string, _source string, tokens long")
    found = mixing.source_budgets(sources, 1000.0, {"web": 1.0, "books": 1.0, "web/en": 3.0}, 1)
    assert {r.path: round(r.share) for r in found.collect()} == {"web/en/a": 100, "web/de/b": 400, "books/en/c": 500}
    found = mixing.source_budgets(sources, 1000.0, {"web/de": 0.0}, 1)
    assert {r.path: round(r.share) for r in found.collect()} == {"web/en/a": 100, "books/en/c": 900}


def test_mixture_fills_its_budget(spark, docs):
    rows = [(i, "one two three", "en", f"src{i % 4 * 5}") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(table, budget_share=0.5)
    assert abs(mixed.agg(F.sum("copies")).first()[0] - 2000) <= 4
    assert mixed.exceptAll(mixing.mix(table.repartition(7), budget_share=0.5)).isEmpty()
    assert mixing.mixed_corpus(docs).columns == docs.columns


def test_long_document_fills_its_source(spark):
    rows = [(i, "word " * (1000 if i == 5 else 10), "en", "src1") for i in range(11)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), budget_share=0.9)
    # 990 of 1,100 words are wanted, and every choice without the long document has 100 at most.
    assert mixed.where("document.doc_id = 5").count() == 1


def test_columns_of_the_caller_stay(spark, docs):
    """Whatever their names, also those that the operators use themselves."""
    names = ["_domain", "_copies", "_copy", "_plan_path", "_row_key", "key", "document", "domain", "copies", "digest", "tokens"]
    table = docs.select("*", *[F.lit(name).alias(name) for name in names])
    for job in (mixing.mixed_corpus, exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates):
        found = job(table)
        assert found.columns == table.columns
        rows = found.select(*names).distinct().collect()
        assert [tuple(row) for row in rows] == [tuple(names)], job


def test_frequent_texts_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PIECE_ROWS", 10)
    rows = [(i, ["same  text", "same text", f"own {i}", None][i % 4]) for i in range(400)] + [(None, "same text")]
    found = exact_dedup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in found}
    same = {i: (0, 201, i == 0) for i in (None, *range(400)) if i is None or i % 4 < 2}
    empty = {i: (3, 100, i == 3) for i in range(3, 400, 4)}
    assert groups == {**same, **empty, **{i: (i, 1, True) for i in range(2, 400, 4)}}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    jobs = [exact_dedup.duplicate_groups, near_dedup.near_duplicates, repeated_passages.remove_repeats, mixing.mix, licenses.scan_licences]
    for job in jobs:
        assert job(none).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(none, labels).isEmpty() and toxicity.drop_toxic(none, labels).isEmpty()
    assert bpe.token_digests(none, bpe.default_ranks()).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert vector_search.top_k(vectors, vectors).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(pages, warc.new_work_dir(spark, "test_archive")).isEmpty()


def test_every_stage_of_the_pipeline_does_its_work(spark, tmp_path):
    """Made-up documents: toxic ones, copies and near copies go, and the rest is mixed and encoded."""
    rng = random.Random(12)
    texts = [" ".join(words(rng, 80)) for _ in range(900)]
    toxic = [f"{text} vilest" for text in texts[:150]]
    near = [text + " changed" for text in texts[300:340]]
    every = [*toxic, *texts[150:], *texts[150:300], *near]
    rows = [(i, text, "en", "src1", len(text)) for i, text in enumerate(every)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(900)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    left = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append(docs.count())
    assert left[:3] == [940, 790, 750]
    assert abs(left[3] - 0.8 * 750) <= 1
    encoded = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path))
    assert encoded.count() == left[3] and encoded.where(F.size("ids") < 80).isEmpty()


def test_pipeline(spark):
    found = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert found.where(F.size("ids") > 0).count() > 50


def test_common_phrases_add_two_entries_for_a_block(spark, monkeypatch):
    """A passage that stands in every document doesn't fill the task that counts it."""
    rng = random.Random(8)
    passage = words(rng, 40)
    rows = [(i, " ".join(passage + words(rng, 5))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 100_000)
    blocks, shards = repeated_passages.in_blocks(docs)
    size = 8 * repeated_passages.PHRASE_ENTRY
    lists = repeated_passages.phrase_lists(blocks, shards).collect()
    hashes = Counter(row["entries"][i : i + 8] for row in lists for i in range(0, len(row["entries"]), size))
    assert max(hashes.values()) <= 2 * blocks.select("block").distinct().count() < 50
    assert repeated_passages.remove_repeats(docs).where("n_removed < 40").isEmpty()
