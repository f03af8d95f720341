"""Fill-in-the-middle texts, whitening and quality rules against plain Python, on rows made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import fill_middle, quality, secrets, whitening

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts():
    rng = random.Random(3)
    shared = " ".join(rng.choice(["stone", "märz", "at", "river", "ü"]) for _ in range(400))
    texts = [None, "", " ", "a", " a", "a ", "\n\n", "é\tü\r\n", "a<P>b", "x" * 5000, "word " * 3000, shared, shared + "\n" + shared]
    texts += ["a b c d e f g h " * 2, "    no break", "😀 " * 30]
    for _ in range(60):
        own = rng.choice(["\n", " ", "  "]).join(rng.choice(["ab", "cde", "f", "ghij,", "Kl"]) for _ in range(rng.randint(1, 300)))
        texts.append(own + rng.choice(["", " ", "\n"]) + shared * rng.randint(0, 2))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "t") for i, text in enumerate(invented_texts())] + [(3, "again here", "t"), (None, "no id at all", "t")]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3).cache()


def expected_middle(doc_id, text):
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_moved_and_restored(docs):
    out = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restore(F.col("output"), F.col("form")))
    rows = out.collect()
    assert len(rows) == docs.count() and out.columns[:3] == ["doc_id", "text", "row"]
    for r in rows:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_middle(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_chunks_follow_content():
    rng = np.random.default_rng(5)
    passage = rng.integers(97, 120, 40_000, dtype=np.uint8).tobytes()
    one, other = fill_middle.chunk_ends(passage), fill_middle.chunk_ends(b"something before " + passage)
    assert {end + 17 for end in one if end > 32} == {end for end in other if end > 49}
    assert fill_middle.chunk_ends(b"") == []


def test_slices_of_long_texts_change_nothing(monkeypatch):
    text = np.random.default_rng(6).integers(97, 120, 9_000, dtype=np.uint8).tobytes()
    whole = fill_middle.chunk_ends(text)
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", 1000)
    assert fill_middle.chunk_ends(text) == whole


def test_forgetting_chunks_changes_nothing(monkeypatch):
    texts = [(t or "").encode() for t in invented_texts()]
    counter = fill_middle.UnitCounter()
    whole = [counter.cuts(t, 12345, 678) for t in texts]
    monkeypatch.setattr(fill_middle, "MEMORY_BYTES", 600)
    forgetful = fill_middle.UnitCounter()
    assert [forgetful.cuts(t, 12345, 678) for t in texts] == whole


def test_rank_one_updates_equal_a_full_decomposition():
    rng = np.random.default_rng(2)
    rows = rng.integers(-60, 60, (150, 12))
    rows[:, 5], rows[:, 6] = rows[:, 4], 9  # one repeated and one constant entry
    spectrum = whitening.Spectrum(12)
    for row in rows:
        spectrum.add(row)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    rebuilt = spectrum.vectors @ np.diag(spectrum.values) @ spectrum.vectors.T
    assert np.allclose(rebuilt, scatter, atol=1e-7 * scatter.max())
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), atol=1e-12)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 9)) * np.arange(1, 10) / 10).tolist()
    rows = [(i, v, "kept") for i, v in enumerate(vectors)] + [(900, vectors[0], "again"), (901, None, "null")]
    rows += [(902, [1.0, None] + [0.0] * 7, "null inside"), (903, [float("nan")] * 9, "not finite"), (904, [float("inf")] * 9, "not finite")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(20)
    model = whitening.fit_whitening(table)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert set(got) == {*range(300), 900}
    x = np.floor(256 * np.array(vectors)).astype(int)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert [got[i].deviation for i in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[900].whitened == got[0].whitened


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0], [1.0, 3.0], []]])
def test_whitening_of_odd_tables(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(table)
    if model is None:
        assert not any(vectors)
    else:
        rows = whitening.whiten(table, model).collect()
        assert len(rows) == len(vectors)
        assert all((w is None) == (not usable) for r in rows for w, usable in zip(r.whitened, model.usable))


def test_large_deviations_are_exact_or_null(spark):
    table = spark.createDataFrame([(1, [2.0**30]), (2, [-(2.0**30)]), (3, [0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whitening.whiten(table, whitening.fit_whitening(table, scale=1), scale=1).collect()}
    assert got == {1: None, 2: None, 3: 0}


def expected_measures(text):
    text, words = text or "", WORD.findall(text or "")
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            repeated.update(i + k for i in starts for k in range(8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(docs):
    rows = docs.join(quality.with_measures(docs).drop("row"), "doc_id").where("doc_id != 3").collect()
    assert len(rows) == docs.count() - 3
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected_measures(r.text), r.text


def test_outliers_are_rejected_within_their_group(spark):
    rng = random.Random(9)
    rows = []
    for i in range(900):
        lang, odd = ("en", "de")[i % 3 == 0], i % 7 == 0
        parts = ["the", "of", "and", "stone"] if lang == "en" else ["verbindung", "geschwindigkeit", "der"]
        words = [rng.choice(parts) + rng.choice(parts) for _ in range(rng.randint(60, 200))]
        words = [w + "$$|" for w in words] if odd else words
        rows.append((i, " ".join(words) + ".", lang, None if lang == "de" else "s", odd))
    rows += [(1000, None, None, None, True), (1001, "short", "en", "rare", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance boolean").withColumnRenamed("distance", "odd")
    judged = quality.reject_outliers(quality.with_measures(table.withColumn("x0", F.lit("theirs"))))
    assert "x0" in judged.columns
    got = judged.collect()
    assert len(got) == len(rows) and all(r.kept != r.odd for r in got)


def test_quality_of_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.reject_outliers(quality.with_measures(empty)).count() == 0
    assert fill_middle.fill_in_middle(empty).count() == 0


def test_window_entropy_equals_plain_python(spark):
    rng = random.Random(12)
    alphabet = secrets.CLASSES[0][0]
    strings = ["".join(rng.choices(alphabet[: rng.randint(1, 16)], k=rng.choice([1, 19, 20, 21, 90]))) for _ in range(40)]

    def entropy(part):
        return -sum(part.count(c) / len(part) * math.log2(part.count(c) / len(part)) for c in set(part))

    table = spark.createDataFrame([(s,) for s in strings], "s string")
    for string, found in table.select("s", secrets.window_entropy(F.col("s"), alphabet)).collect():
        size = min(len(string), secrets.WINDOW)
        assert found == pytest.approx(max(entropy(string[i : i + size]) for i in range(len(string) - size + 1)), abs=1e-9)


def test_long_strings_and_many_secrets(spark):
    """Random strings made up for the test: one as long as an embedded image, and thousands in one text."""
    rng = random.Random(13)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=200_000))
    keys = " ".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(3000))
    table = spark.createDataFrame([(1, "see " + image), (2, keys)], "doc_id long, text string")
    found = table.withColumn("spans", F.explode(F.array(secrets.find_secrets(F.col("text")))))
    rows = found.select("doc_id", F.size("spans").alias("n"), secrets.redact(F.col("text"), F.col("spans")).alias("text")).orderBy("doc_id").collect()
    assert [(r.n, r.text) for r in rows] == [(1, "see [secret]"), (3000, " ".join(["[secret]"] * 3000))]
