"""Language identification by a bidirectional gated recurrent network over bytes.

Two small networks with gated units read a text's bytes forwards and backwards. At
every byte their joint state gives a probability for each language, and a text's
prediction is the mean over all its bytes. The weights are learned with numpy by
backpropagation through time, on a bounded sample of the labelled texts.

Long texts are read in overlapping stretches side by side, which bounds memory and lets
one matrix product serve thousands of positions. The overlap warms the state up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.toxicity import fold
from cardpulse.session import checkpoint_root, read_table

UNITS = 8
STRETCH = 128
WARM_UP = 12
# Stretches that are read side by side.
ROWS = 2048
# The sample for training: texts of each language, and the length of the stretch read of each.
FIT_TEXTS = 500
FIT_BYTES = 256
STEPS = 300
BATCH = 128
FOLDS = 4
HELD_OUT_FOLD = 2
UNKNOWN = "und"
LETTER = r"\p{L}"

Weights = dict[str, np.ndarray]


def new_weights(languages: int, units: int = UNITS, seed: int = 7) -> Weights:
    """Random starting weights; each direction has gates z and r and a candidate state."""
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.3, (languages, 2 * units)), "bias": np.zeros((languages, 1))}
    for way in ("ahead", "back"):
        weights[f"{way}_in"] = rng.normal(0, 0.3, (257, 3 * units))
        weights[f"{way}_gates"] = rng.normal(0, 0.5 / np.sqrt(units), (2 * units, units))
        weights[f"{way}_state"] = rng.normal(0, 0.5 / np.sqrt(units), (units, units))
    return {name: value.astype("float32") for name, value in weights.items()}


def _gate(x: np.ndarray) -> np.ndarray:
    """A logistic gate made of straight lines."""
    return np.clip(0.25 * x + 0.5, 0, 1)


def _read(codes: np.ndarray, weights: Weights, way: str, keep: list | None = None) -> np.ndarray:
    """States (steps, units, rows) of one direction; codes are (steps, rows), 256 stands for no byte."""
    units = weights[f"{way}_state"].shape[0]
    into, gates, inner = (weights[f"{way}_{part}"] for part in ("in", "gates", "state"))
    state = np.zeros((units, codes.shape[1]), dtype="float32")
    states = np.empty((len(codes), *state.shape), dtype="float32")
    columns = np.ascontiguousarray(into.T)
    steps = range(len(codes)) if way == "ahead" else range(len(codes) - 1, -1, -1)
    for t in steps:
        x = columns.take(codes[t], axis=1)
        zr = _gate(x[: 2 * units] + gates @ state)
        z, r = zr[:units], zr[units:]
        new = np.tanh(x[2 * units :] + inner @ (r * state))
        before = state
        state = before + z * (new - before)
        states[t] = state
        if keep is not None:
            keep.append((t, before, z, r, new))
    return states


def _probabilities(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """Probability of each language at every position: (steps, languages, rows)."""
    both = np.concatenate([_read(codes, weights, way) for way in ("ahead", "back")], axis=1)
    scores = np.matmul(weights["out"], both) + weights["bias"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def gradients(codes: np.ndarray, language: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean loss over all positions, and its gradients by backpropagation through time."""
    steps, rows = codes.shape
    known = (codes != 256).astype("float32")[:, None, :]
    kept: dict[str, list] = {"ahead": [], "back": []}
    both = np.concatenate([_read(codes, weights, way, kept[way]) for way in kept], axis=1)
    scores = np.matmul(weights["out"], both) + weights["bias"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    scores /= scores.sum(axis=1, keepdims=True)
    right = scores[:, language, np.arange(rows)]
    total = known.sum()
    loss = float(-(np.log(right + 1e-9) * known[:, 0]).sum() / total)
    scores[:, language, np.arange(rows)] -= 1
    scores *= known / total
    found = {"out": np.einsum("tlr,tur->lu", scores, both), "bias": scores.sum(axis=(0, 2))[:, None]}
    outer = np.matmul(weights["out"].T, scores)
    units = outer.shape[1] // 2
    for way, part in (("ahead", slice(0, units)), ("back", slice(units, None))):
        gates, inner = weights[f"{way}_gates"], weights[f"{way}_state"]
        d_in, d_gates, d_inner = (np.zeros_like(weights[f"{way}_{name}"]) for name in ("in", "gates", "state"))
        d_state = np.zeros((units, rows), dtype="float32")
        for t, before, z, r, new in reversed(kept[way]):
            d_state = d_state + outer[t, part]
            d_new = d_state * z * (1 - new * new)
            d_reset = inner.T @ d_new
            # The gates are flat where they are fully open or closed.
            d_z = d_state * (new - before) * 0.25 * ((z > 0) & (z < 1))
            d_r = d_reset * before * 0.25 * ((r > 0) & (r < 1))
            d_zr = np.concatenate([d_z, d_r])
            d_inner += d_new @ (r * before).T
            d_gates += d_zr @ before.T
            np.add.at(d_in, codes[t], np.concatenate([d_zr, d_new]).T)
            d_state = d_state * (1 - z) + d_reset * r + gates.T @ d_zr
        found |= {f"{way}_in": d_in, f"{way}_gates": d_gates, f"{way}_state": d_inner}
    return loss, found


def train(texts: list[bytes], languages: np.ndarray, count: int, steps: int = STEPS, seed: int = 7) -> Weights:
    """Weights after `steps` batches of Adam; deterministic for the same sample."""
    rng = np.random.default_rng(seed)
    weights = new_weights(count, seed=seed)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    length = 64
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(texts), BATCH)
        codes = np.full((length, BATCH), 256)
        for row, i in enumerate(chosen):
            start = int(rng.integers(0, max(1, len(texts[i]) - length + 1)))
            part = np.frombuffer(texts[i][start : start + length], "uint8")
            codes[: len(part), row] = part
        _, found = gradients(codes, languages[chosen], weights)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, gradient in found.items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient * gradient
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] = (weights[name] - rate * move).astype("float32")
    return weights


def language_probabilities(texts: list[bytes], weights: Weights) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for empty texts."""
    result = np.zeros((len(texts), len(weights["bias"])))
    pending: list[tuple[int, np.ndarray]] = []

    def read() -> None:
        codes = np.full((STRETCH + 2 * WARM_UP, len(pending)), 256)
        for row, (_, part) in enumerate(pending):
            codes[: len(part), row] = part
        probabilities = _probabilities(codes, weights)[WARM_UP : WARM_UP + STRETCH]
        inside = codes[WARM_UP : WARM_UP + STRETCH] != 256
        sums = np.einsum("tlr,tr->rl", probabilities, inside.astype("float32"))
        np.add.at(result, [i for i, _ in pending], sums)
        pending.clear()

    for i, text in enumerate(texts):
        data = np.concatenate([np.full(WARM_UP, 256), np.frombuffer(text, "uint8")]) if text else np.empty(0, dtype=int)
        for start in range(0, max(0, len(data) - WARM_UP), STRETCH):
            pending.append((i, data[start : start + STRETCH + 2 * WARM_UP]))
            if len(pending) == ROWS:
                read()
    if pending:
        read()
    return result / np.maximum(1, [[len(text)] for text in texts])


def _bytes(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def fit_language_model(docs: DataFrame) -> tuple[list[str], Weights | None]:
    """The known languages in order, and weights that tell them apart; no weights below two languages."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER) & (fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
    # Each language gives its documents with the smallest hashes, so reruns agree.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    # Openings and notices are often alike, so a stretch from anywhere in the text is learned.
    last = F.greatest(F.length("text") - FIT_BYTES, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("stretch")), last) + 1).cast("int")
    sample = usable.select("doc_id", "lang", F.substr("text", start, F.lit(FIT_BYTES)).alias("text"))
    rows = sample.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FIT_TEXTS).orderBy("lang", "rank").toPandas()
    codes, names = pd.factorize(rows["lang"], sort=True)
    return list(names), train([_bytes(text) for text in rows["text"]], codes, len(names)) if len(names) > 1 else None


def with_language(docs: DataFrame) -> DataFrame:
    """`docs` with held_out, lang_pred and score, the probability of the predicted language.

    Needs doc_id, text and lang; other columns with the result names are replaced. lang
    only serves to learn. Texts that are null or have no letter get `und` and score 0. If
    only one language is known, all others get it with score 1; if none, all are `und`.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("held_out", "lang_pred", "score")
    names, weights = fit_language_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang_pred": [(names or [UNKNOWN])[0]] * len(texts), "score": float(len(names))})
        mean = language_probabilities([_bytes(text) for text in texts], shared.value)
        best = mean.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.array(names, dtype=object)[best], "score": mean[np.arange(len(mean)), best]})

    readable = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({
        "held_out": F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)),
        "lang_pred": F.when(readable, F.col("_found.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(readable, F.least(F.col("_found.score"), F.lit(1.0))).otherwise(0.0),
    }).drop("_found")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    found = with_language(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
