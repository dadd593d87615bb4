"""Jaccard join, fingerprints, nearest neighbours and shards against brute force."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import edit_prints, jaccard_join, nearest, sharding
from orderlens.llm.components import connected
from orderlens.session import materialized


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets, root = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), r) for i, r in root.items()}


def test_jaccard_components_match_brute_force(spark):
    # Made-up texts: families of edited copies of every size, a shared passage, odd rows.
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE  two", 5: "one two three"}
    for size in (5, 6, 7, 8, 9, 11, 14, 20, 40, 70, 140, 300):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        for copy in range(8):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 25 + copy % 2)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
            words = words[rng.randrange(2):len(words) - rng.randrange(2)] + (passage if copy == 7 else [])
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "clash", 5) for i, t in texts.items()],
                                 "doc_id bigint, text string, set_key string, n_shingles int").repartition(5)
    rows = jaccard_join.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _components(texts)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_left(spark):
    # Made-up texts; some rows are there twice, some have no id, some no words.
    words = [f"w{i}" for i in range(40)]
    text, near, other, single = " ".join(words), " ".join([*words, "x"]), " ".join(words[::-1]), "one two three"
    rows = [(4, text), (4, text), (4, near), (7, near), (None, near), (None, other), (None, other), (9, single),
            (1, ""), (1, ""), (None, None), (None, " \n")]
    left = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in left if r["text"] not in (text, near)))) == sorted(
        map(str, [(None, other), (9, single), *rows[-4:]]))
    assert [r["doc_id"] for r in left if r["text"] in (text, near)] == [4]


def test_a_large_block_is_verified_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 500)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(base[:k] + [f"x{i}"] + base[k:]) for i in range(30) for k in [rng.randrange(60)]}
    rows = jaccard_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _components(texts)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}


def test_prints_tell_edited_texts_from_others():
    # A single walk may stay out of step for long, so the claim is about most texts.
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(n)) for n in range(1000, 3000, 40)]
    edited = []
    for text in texts:
        letters = list(text)
        for _ in range(3):
            letters.insert(rng.randrange(len(letters)), "z")
        edited.append("".join(letters))
    prints = edit_prints.walk_prints(["", "", "a", *texts, *edited])
    assert prints[0] == prints[1] and edit_prints.agreement(prints[0], prints[1]) == 1.0
    assert edit_prints.walk_prints(texts) == prints[3:53]  # whatever a text is walked with
    near = [edit_prints.agreement(one, other) for one, other in zip(prints[3:53], prints[53:])]
    apart = [edit_prints.agreement(one, other) for one, other in zip(prints[3:52], prints[4:53])]
    assert np.median(near) > 0.8 and max(apart) < 0.35


def test_compared_prints_are_those_of_single_texts(spark, monkeypatch):
    monkeypatch.setattr(edit_prints, "BATCH_CHARS", 500)
    rng = random.Random(7)
    # Made-up texts, some of them repeated, empty or null.
    texts = [None, "", "a", *("".join(rng.choice("abcdé ") for _ in range(rng.randrange(400))) for _ in range(150))]
    rows = [(i, rng.choice(texts), rng.choice(texts), rng.choice(texts)) for i in range(300)]
    found = (spark.createDataFrame(rows, "id int, a string, b string, c string").coalesce(1)
             .select("id", edit_prints.compared("a", "b", "c").alias("prints")).collect())
    prints = dict(zip(texts, edit_prints.walk_prints([text or "" for text in texts])))
    assert {r["id"]: r["prints"] for r in found} == {
        i: (prints[a], [(prints[x], edit_prints.agreement(prints[a], prints[x])) for x in others]) for i, a, *others in rows}


def test_near_pairs_are_verified(spark, odd_docs):
    docs = edit_prints.fingerprint(odd_docs.where("length(text) < 100 or text is null"))
    pairs = {(r["doc_id"], r["near_id"]): r["edits"] for r in edit_prints.near_pairs(docs, 2).collect()}
    assert pairs[(6, 5)] == 0 and all(edits <= 2 for edits in pairs.values())


def test_near_pairs_of_a_family_are_all_found(spark, monkeypatch):
    # Made-up texts from one template: two and two are one edit apart, all others farther.
    monkeypatch.setattr(edit_prints, "BLOCK_TEXTS", 7)
    rng = random.Random(6)
    template = [rng.choice("abcdefgh ") for _ in range(900)]
    texts = ["".join(template)]
    for _ in range(15):
        letters = list(template)
        for place in rng.sample(range(900), 8):
            letters[place] = rng.choice("uvwxyz")
        texts += ["".join(letters), "".join([*letters[:450], "!", *letters[450:]])]
    docs = edit_prints.fingerprint(spark.createDataFrame(list(enumerate([*texts, texts[1]])), "doc_id bigint, text string"))
    numbered = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    expected = (numbered.alias("a").join(numbered.alias("b"), F.col("a.id") > F.col("b.id"))
                .select("a.id", "b.id", F.levenshtein("a.text", "b.text").alias("edits")).where("edits <= 2").collect())
    assert len(expected) == 15
    assert sorted(map(tuple, edit_prints.near_pairs(docs, 2).collect())) == sorted([*map(tuple, expected), (31, 1, 0)])


@pytest.mark.parametrize("few_rows", [0, nearest.FEW_ROWS])
def test_neighbours_reach_the_recall_and_the_exact_scores(spark, monkeypatch, few_rows):
    monkeypatch.setattr(nearest, "FEW_ROWS", few_rows)
    # Made-up vectors of different lengths, with copies and unusable rows.
    rng = np.random.default_rng(8)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(600, 32)) * rng.uniform(0.5, 2, (600, 1)))}
    vectors |= {600 + i: vectors[0] for i in range(40)}
    odd = {700: None, 720: [0.0] * 32, 740: [float("nan")] * 32, 760: [None] * 32, 780: []}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<double>")
    rows = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=20).collect()
    keys, matrix = np.array([*vectors]), np.array([*vectors.values()])
    hits = total = 0
    for query in [k for k in vectors if k % 20 == 0]:
        scores = matrix @ np.array(vectors[query])
        order = [i for i in np.lexsort((keys, -np.round(scores, 9))) if keys[i] != query][:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [rank for rank, _, _ in own] == list(range(1, len(own) + 1))
        assert all(abs(score - np.dot(vectors[query], vectors[key])) < 1e-9 for _, key, score in own)
        hits, total = hits + len({keys[i] for i in order} & {key for _, key, _ in own}), total + 20
    assert hits / total >= 0.9
    assert not {r["query_id"] for r in rows} & set(odd)


@pytest.mark.parametrize("long_rows", [1, 60])
def test_long_vectors_hide_no_neighbours(spark, long_rows):
    # Made-up vectors of length 1, but the last ones are 10 times as long.
    matrix = np.random.default_rng(9).normal(size=(1500, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[-long_rows:] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    expected = {(q, int(i)) for q in range(0, 1500, 20)
                for i in [i for i in np.argsort(-(matrix @ matrix[q])) if i != q][:20]}
    assert len(found & expected) / len(expected) >= 0.95


def test_queries_far_from_all_others_get_full_lists(spark):
    # Made-up vectors: 500 around one direction, and 5 queries around the opposite one.
    rng = np.random.default_rng(10)
    centre = np.where(np.arange(505) < 5, -1.0, 1.0)[:, None] * rng.normal(size=64)
    matrix = centre + 0.01 * rng.normal(size=(505, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<double>")
    rows = nearest.nearest(table, F.col("vec_id") < 5).collect()
    for query in range(5):
        expected = [int(i) for i in np.argsort(-(matrix @ matrix[query])) if i != query][:20]
        assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == query] == expected


@pytest.mark.parametrize("copies", [0, 900])
def test_shards_are_even_and_slots_have_no_gaps(spark, copies):
    # Made-up texts of 0 to 400 letters; with copies, one text makes up most rows.
    rows = [(i, None if i == 5 else "ab" * (i * 7919 % 200)) for i in range(600)] + [(1000 + i, "same text") for i in range(copies)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    found = sharding.shard_by_bytes(docs, 8, part_bytes=4000).withColumn("size", sharding.text_bytes()).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found if r["text"]) == sorted(r for r in rows if r[1])
    sizes, slots = [0] * 8, [[] for _ in range(8)]
    for row in found:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert max(sizes) - min(sizes) <= 2 * 402 and all(sorted(s) == list(range(len(s))) for s in slots)


def test_no_rows_make_no_shards(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id bigint, text string"), 8).count() == 0


def test_many_splitters_are_found_in_few_rounds(spark):
    # Made-up sizes of 600,000 rows in 10,000 parts.
    rows = spark.range(600_000).select(
        F.unhex(F.substring(F.md5(F.col("id").cast("string")), 1, 32)).alias("key"), (F.col("id") % 7 + 1).alias("size"))
    sizes = materialized(rows, "sizes")
    started = time.monotonic()
    splitters = sharding.find_splitters(sizes, 10_000, 24)
    assert time.monotonic() - started < 120
    parts = sizes.groupBy(sharding.part_of(F.col("key"), splitters).alias("part")).agg(F.sum("size").alias("size"))
    found = [row["size"] for row in parts.collect()]
    assert len(found) == 10_000 and max(abs(size - 240) for size in found) <= 2 * 24
