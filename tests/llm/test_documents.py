"""Near duplicates, mixing, packing, models and the pipeline on small corpora made up for the tests."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardpulse.llm.language_id import gradients, new_weights, with_language
from cardpulse.llm.mixing import mix_sources
from cardpulse.llm.near_documents import near_duplicate_documents, outline
from cardpulse.llm.packing import pack_documents
from cardpulse.llm.toxicity import count_grams, log_ratios, toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(count=240):
    """Invented prose with near copies, shared passages, insults in some texts, and odd rows."""
    rng = random.Random(8)
    parts = {"en": ["the", "and", "ing", "her", "th", "wh"], "de": ["sch", "ung", "keit", "der", "ä", "ei"]}
    passage = " ".join(rng.choice(parts["en"]) + rng.choice(parts["en"]) for _ in range(30))
    rows = []
    for i in range(count):
        lang = "de" if i % 3 == 0 else "en"
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        if i % 8 == 5:
            words[1::9] = ["grobkopf"] * len(words[1::9])
        text = " ".join(words)
        if i % 10 == 1 and rows:
            # A near copy: a few words of an earlier text are changed.
            words = rows[rng.randrange(len(rows))][1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        rows.append((i, text + " " + passage * (i % 7 == 3), lang, f"s{i % 4}" if i % 11 else None, len(text)))
    odd = [None, "", " \t\n", "one", "One", "a b c d", "a  b\nc d", "x " * 3000, rows[5][1].upper(), rows[5][1]]
    return rows + [(1000 + i, text, None, "s1", 0) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = corpus()
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_documents(docs).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}
    assert len({c for _, c in found.values()}) < len(found)
    assert near_duplicate_documents(docs.where("doc_id < 0")).count() == 0


def test_near_duplicates_return_word_counts_and_kept_columns(docs):
    found = near_duplicate_documents(docs, keep=["source", "lang"]).collect()
    expected = [(r["doc_id"], len((r["text"] or "").split()), r["source"], r["lang"]) for r in docs.collect()]
    assert Counter((r["doc_id"], r["n_words"], r["source"], r["lang"]) for r in found) == Counter(expected)


def test_frequent_shingles_take_little_memory_of_the_driver(spark):
    # 60,000 shingles occur twice.
    docs = spark.range(600).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 204), n -> concat('w', (id DIV 2) * 204 + n)), ' ') AS text")
    tracemalloc.start()
    try:
        near_duplicate_documents(docs)
        assert tracemalloc.get_traced_memory()[1] < 8e6
    finally:
        tracemalloc.stop()


def test_mix_comes_near_its_targets(docs):
    mixed = mix_sources(docs.withColumn("cut", F.lit(1)).withColumn("target", F.lit("old"))).collect()
    by_source = defaultdict(list)
    for row in mixed:
        assert row["copies"] in (0, 1, 2) and row["cut"] == 1
        by_source[row["source"]].append(row)
    total = sum(r["size"] for r in mixed)
    assert abs(sum(rows[0]["target"] for rows in by_source.values()) - 1.5 * total) < 1e-6 * total
    weights = dict(zip(sorted(s for s in by_source if s), (3, 1, 2, 3))) | {None: 1}
    free = [rows[0]["target"] / weights[s] for s, rows in by_source.items() if rows[0]["target"] < 2 * rows[0]["source_size"] - 1e-6]
    assert max(free) - min(free) < 1e-6 * total
    for rows in by_source.values():
        assert rows[0]["source_size"] == sum(r["size"] for r in rows)
        assert abs(sum(r["size"] * r["copies"] for r in rows) - rows[0]["target"]) <= 0.05 * rows[0]["source_size"]
    again = mix_sources(docs.repartition(5))
    assert {(r["doc_id"], r["copies"]) for r in again.collect()} == {(r["doc_id"], r["copies"]) for r in mixed}
    assert mix_sources(docs.where("doc_id < 0")).count() == 0


def test_packing_places_every_word_once_and_respects_conflicts(docs):
    twice = docs.unionAll(docs)
    pieces = pack_documents(twice, capacity=150, per_source=2, shard=100).collect()
    sizes = {r["doc_id"]: len((r["text"] or "").split()) for r in docs.collect()}
    placed, bins = defaultdict(int), defaultdict(list)
    for piece in pieces:
        placed[piece["doc_id"]] += piece["words"]
        bins[piece["sequence"]].append(piece)
    assert dict(placed) == {i: 2 * n for i, n in sizes.items() if n}
    for held in bins.values():
        assert sum(p["words"] for p in held) <= 150
        assert sorted(p["place"] for p in held) == list(range(len(held)))
        assert all(sum(p["source"] == q["source"] for p in held) <= 2 for q in held)
        assert len({(p["doc_id"]) for p in held}) == len(held)
    assert pack_documents(docs.where("doc_id < 0")).count() == 0


def test_near_copies_are_packed_apart(spark):
    texts = [" ".join(f"w{k}" if k != i else "changed" for k in range(60)) for i in range(12)]
    near = spark.createDataFrame([(i, text, f"s{i}", i % 3 or None) for i, text in enumerate(texts)], "doc_id long, text string, source string, known int")
    assert len({r["sequence"] for r in pack_documents(near).collect()}) == len(texts)
    by_column = pack_documents(near, cluster="known").collect()
    assert len({r["sequence"] for r in by_column}) == 4
    assert len({(r["sequence"], r["doc_id"] % 3) for r in by_column if r["doc_id"] % 3}) == 8


def plain_log_ratios(texts, discount=0.75):
    """Kneser-Ney by its definition: lower orders shared by both classes, unseen n-grams backed off."""
    counts = [Counter(), Counter()]
    for text, toxic in texts:
        data = b"   " + text.encode() + b" "
        counts[toxic].update(data[i : i + 4] for i in range(len(data) - 3))
    kinds = {4: set(counts[0]) | set(counts[1])}
    for length in (3, 2, 1):
        kinds[length] = {gram[1:] for gram in kinds[length + 1]}

    def shared(tail):
        if not tail:
            return 1 / 256
        before = Counter(gram[1:] for gram in kinds[len(tail) + 1])
        inside = [n for other, n in before.items() if other[:-1] == tail[:-1]]
        return (before[tail] - discount + discount * len(inside) * shared(tail[1:])) / sum(inside)

    def probability(gram, toxic):
        inside = [n for other, n in counts[toxic].items() if other[:3] == gram[:3]]
        if not inside:
            return shared(gram[1:])
        return (max(counts[toxic][gram] - discount, 0) + discount * len(inside) * shared(gram[1:])) / sum(inside)

    return {gram: math.log(probability(gram, 1) / probability(gram, 0)) for gram in kinds[4]}


def test_toxicity_ratios_match_a_plain_model(spark):
    # Made-up texts.
    texts = [("you are kind", 0), ("you are a fool", 1), ("are you here", 0), ("fool", 1)]
    found = log_ratios(count_grams(spark.createDataFrame(texts, "text string, toxic int"))).collect()
    expected = {int.from_bytes(gram, "big"): ratio for gram, ratio in plain_log_ratios(texts).items()}
    assert {row.gram: row.ratio for row in found} == pytest.approx(expected)


def test_toxicity_uses_every_counted_expression(spark, docs):
    labels = docs.select("doc_id", F.col("text").contains("grobkopf").cast("int").alias("toxic"))
    whole = {row.doc_id: row.score for row in toxicity_scores(docs, labels).collect()}
    for held in (0, 200):
        joined = toxicity_scores(docs, labels, table_grams=held).collect()
        assert {row.doc_id: row.score for row in joined} == pytest.approx(whole, abs=1e-4)


def test_toxicity_of_held_out_documents(spark, docs):
    rows = [(i, int("grobkopf" in text)) for i, text, *_ in corpus()[:240]]
    labels = spark.createDataFrame([*rows, (3, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    scored = toxicity_scores(docs.withColumn("score", F.lit("old")), labels).collect()
    truth = dict(rows)
    held_out = [r for r in scored if r["held_out"] and r["doc_id"] in truth]
    assert len(held_out) > 20 and len(scored) == docs.count()
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in held_out]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in scored)
    unknown = toxicity_scores(docs, labels.limit(0)).collect()
    assert all(r["predicted"] == 0 for r in unknown)


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    weights = {name: value.astype(float) for name, value in new_weights(3, 4).items()}
    codes, languages = rng.integers(0, 256, (9, 5)), np.array([0, 1, 2, 1, 0])
    codes[7:, 2] = 256
    _, found = gradients(codes, languages, weights)
    for name, value in weights.items():
        at = (int(codes[3, 1]), 2) if name.endswith("_in") else (1, 0)
        losses = []
        for move in (1e-3, -2e-3):
            value[at] += move
            losses.append(gradients(codes, languages, weights)[0])
        value[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - found[name][at]) < 1e-4


def test_languages_of_held_out_documents(docs):
    found = with_language(docs).collect()
    known = [r for r in found if r["held_out"] and r["lang"]]
    assert len(known) > 20
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.95
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {1000, 1001, 1002}
    assert {r["lang_pred"] for r in with_language(docs.where("lang = 'en'")).collect()} == {"en"}


def test_pipeline_stages(spark, docs, tmp_path):
    rows = [(i, int("grobkopf" in text)) for i, text, *_ in corpus()[:240]]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    # A credential made up for the test.
    docs = docs.withColumn("text", F.when(F.col("doc_id") == 7, "my password=abcdefgh99 is here").otherwise(F.col("text")))
    # Columns that the stages use themselves stay the caller's.
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in ("score", "size", "difference", "copies")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
        assert kept.where("score != 'own score' or size != 'own size'").count() == 0
        if name == "near duplicates":
            assert kept.count() == near_duplicate_documents(kept).select("component_id").distinct().count()
    assert kept.where("text LIKE '%abcdefgh99%'").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_stages_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    empty = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0, name


def test_outlines_differ_in_at_most_as_many_places_as_sets():
    rng = np.random.default_rng(5)
    for size, changed in [(1, 1), (3, 0), (60, 9), (500, 40), (500, 500)]:
        ours = rng.integers(0, 2**63, size, dtype="uint64")
        theirs = np.concatenate([ours[changed:], rng.integers(0, 2**63, changed, dtype="uint64")])
        apart = np.bitwise_count(np.frombuffer(outline(ours), "uint8") ^ np.frombuffer(outline(theirs), "uint8")).sum()
        assert apart <= 2 * changed
    # Sets with little in common are told apart.
    assert apart > 2 * 500 / 7
