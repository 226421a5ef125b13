"""Language identification with a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read the bytes of a text forwards and backwards. Both
states at a position give its probabilities per language, and a document's are
the mean over all its positions. Texts are read whole, in segments of SEGMENT bytes
that run side by side; the states start anew in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.text import utf8_slices

SEGMENT = 128
HIDDEN = 8
#: Labelled texts per language that the network learns from, and the characters taken from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 600
STEPS, BATCH, RATE = 300, 192, 0.02

UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


GATES = ("reset", "keep", "new")


def new_layer(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
    """Weights of one direction, for both gates and the new state: from the last state, and per byte with the bias in it."""
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    return {name: draw(hidden, hidden) for name in GATES} | {f"{name}_in": draw(256, hidden) for name in GATES}


def read(layer: dict[str, np.ndarray], rows: np.ndarray, inside: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each byte, (position, row, hidden). ``rows`` and ``inside`` are by position, then row.

    Where ``inside`` is 0 the state stays zero. ``trace`` receives what backpropagation needs.
    """
    states = np.zeros((len(rows) + 1, rows.shape[1], len(layer["new"])), np.float32)
    part = np.empty_like(states[0])
    complete = inside.all(axis=1)
    for at, column in enumerate(rows.astype(np.intp)):
        state, after = states[at], states[at + 1]
        reset, keep, new = (np.take(layer[f"{name}_in"], column, axis=0, mode="clip") for name in GATES)
        reset += np.matmul(state, layer["reset"], out=part)
        _sigmoid(reset)
        keep += np.matmul(state, layer["keep"], out=part)
        _sigmoid(keep)
        recalled = np.matmul(state, layer["new"], out=part)
        if trace is not None:
            trace.append((reset, keep, recalled.copy(), new))
        recalled *= reset
        new += recalled
        np.tanh(new, out=new)
        np.subtract(state, new, out=after)
        after *= keep
        after += new
        if not complete[at]:
            after *= inside[at][:, None]
    return states[1:]


def read_back(layer, rows, inside, states, trace, errors) -> dict[str, np.ndarray]:
    """Gradients of a layer by backpropagation through time, from the errors of its states."""
    grads = {name: np.zeros_like(weights) for name, weights in layer.items()}
    carried = np.zeros_like(errors[0])
    found = {name: np.empty(errors.shape, np.float32) for name in GATES}
    for at in range(len(rows) - 1, -1, -1):
        reset, keep, recalled, new = trace[at]
        state = states[at - 1] if at else np.zeros_like(states[0])
        error = (errors[at] + carried) * inside[at][:, None]
        found["new"][at] = fresh = error * (1 - keep) * (1 - new * new)
        found["reset"][at] = fresh * recalled * reset * (1 - reset)
        found["keep"][at] = error * (state - new) * keep * (1 - keep)
        carried = error * keep
        for name, through in (("reset", found["reset"][at]), ("keep", found["keep"][at]), ("new", fresh * reset)):
            carried += through @ layer[name].T
            grads[name] += state.T @ through
    order = np.argsort(rows.ravel(), kind="stable")
    values = rows.ravel()[order]
    firsts = np.flatnonzero(np.diff(values.astype(np.int64), prepend=-1))
    for name in GATES:
        grads[f"{name}_in"][values[firsts]] = np.add.reduceat(found[name].reshape(len(order), -1)[order], firsts)
    return grads


def _chances(network: dict, forward: np.ndarray, backward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Relative weight of each language at each position, and the sum of these weights."""
    hidden = forward.shape[2]
    scores = forward @ network["out"][:hidden]
    scores += backward @ network["out"][hidden:]
    scores += network["bias"]
    np.minimum(scores, 80, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[2], np.float32)


def train(texts: list[str], langs: list[str], *, steps: int = STEPS, seed: int = 1) -> dict:
    """Learn from labelled texts; each step reads one random segment of each text of a batch balanced by language."""
    rng = np.random.default_rng(seed)
    names = sorted(set(langs))
    network = {"langs": names, "forward": new_layer(rng, HIDDEN), "backward": new_layer(rng, HIDDEN)}
    network["out"] = np.zeros((2 * HIDDEN, len(names)), np.float32)
    network["bias"] = np.zeros(len(names), np.float32)
    if len(names) < 2:
        return network
    bodies = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    by_lang = [[n for n, lang in enumerate(langs) if lang == name and len(bodies[n])] for name in names]
    weights = [network["forward"], network["backward"], {"out": network["out"], "bias": network["bias"]}]
    moments = [{name: [np.zeros_like(w), np.zeros_like(w)] for name, w in group.items()} for group in weights]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(names), BATCH)
        target = target[[len(by_lang[t]) > 0 for t in target]]
        rows, inside = np.zeros((SEGMENT // 2, len(target)), np.uint8), np.zeros((SEGMENT // 2, len(target)), np.float32)
        for row, lang in enumerate(target):
            body = bodies[by_lang[lang][rng.integers(len(by_lang[lang]))]]
            start = rng.integers(0, max(1, len(body) - len(rows) + 1))
            part = body[start : start + len(rows)]
            rows[: len(part), row], inside[: len(part), row] = part, 1
        traces = [], []
        forward = read(network["forward"], rows, inside, traces[0])
        backward = read(network["backward"], rows[::-1], inside[::-1], traces[1])
        error, total = _chances(network, forward, backward[::-1])
        error /= total[:, :, None]
        error[:, np.arange(len(target)), target] -= 1
        error *= inside[:, :, None] / max(1, inside.sum())
        both = np.concatenate([forward, backward[::-1]], axis=2)
        out = {"out": np.tensordot(both, error, ([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))}
        back = error @ network["out"].T
        grads = [
            read_back(network["forward"], rows, inside, forward, traces[0], back[:, :, :HIDDEN]),
            read_back(network["backward"], rows[::-1], inside[::-1], backward, traces[1], back[::-1, :, HIDDEN:]),
            out,
        ]
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for group, found, kept in zip(weights, grads, moments):
            for name, grad in found.items():
                mean, square = kept[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                group[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def predict(network: dict, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean probabilities per language of each text in a slice; all zero for empty texts."""
    lengths = np.diff(bounds)
    counts = -(-lengths // SEGMENT)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = bounds[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    size = np.minimum(SEGMENT, bounds[owner + 1] - first)
    order = np.argsort(-size, kind="stable")  # segments of equal size side by side
    totals = np.zeros((len(lengths), len(network["langs"])))
    for start in range(0, len(owner), 2048):
        part = order[start : start + 2048]
        places = np.arange(size[part[0]])[:, None]
        inside = (places < size[part]).astype(np.float32)
        rows = data[np.minimum(first[part] + places, len(data) - 1)]
        forward = read(network["forward"], rows, inside)
        backward = read(network["backward"], rows[::-1], inside[::-1])[::-1]
        weights, total = _chances(network, forward, backward)
        np.add.at(totals, owner[part], np.einsum("pnl,pn->nl", weights, inside / total))
    return totals / np.maximum(1, lengths)[:, None]


def labelled_sample(docs: DataFrame, text: Column, lang: Column, spread_by: Column) -> list[tuple[str, str]]:
    """About SAMPLE_TEXTS passages of SAMPLE_CHARS characters for every language, from anywhere in the texts."""
    known = docs.select(text.alias("body"), lang.cast("string").alias("label"), F.xxhash64(spread_by, F.lit("sample")).alias("draw"))
    known = known.where("label is not null and length(body) > 0")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("label") == name, SAMPLE_TEXTS / count).otherwise(share)
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.length("body") - SAMPLE_CHARS + 1)).cast("int") + 1
    drawn = known.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
    found = drawn.select(F.substring("body", start, F.lit(SAMPLE_CHARS)).alias("body"), "label").collect()
    return sorted((r.body, r.label) for r in found)


def _label(network: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network["langs"], dtype=object)
        for batch in batches:
            for first, data, bounds in utf8_slices(batch.column(batch.num_columns - 1)):
                chances = predict(network, data, bounds)
                best = chances.argmax(axis=1)
                columns = [c.slice(first, len(best)) for c in batch.columns[:-1]]
                score = np.clip(chances[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names[best], pa.string()), pa.array(score)],
                    names=[*batch.schema.names[:-1], "lang_pred", "score"],
                )

    return run


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every text of ``docs`` after learning from ``labelled``.

    Returns a row per input row: ``id_col``, lang_pred (a value of ``lang_col``
    in ``labelled``) and score, its mean probability over the text's bytes. Only texts are read for this.

    A text that is null or has no letter is "und" with score 0, and so are all
    texts if nothing is labelled. ``id_col`` may have any type, a struct of all
    columns too. Learning uses a sample of SAMPLE_TEXTS texts per language.
    """
    sample = labelled_sample(labelled, F.col(text_col).cast("string"), F.col(lang_col), F.col(id_col))
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("body"))
    if not sample:
        return texts.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    network = train(*map(list, zip(*sample)))
    texts = texts.select(F.col(id_col).alias("id"), F.coalesce(F.col("body").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "body")
    kinds = StructType().add("id", docs.schema[id_col].dataType).add("letters", "boolean").add("lang_pred", "string").add("score", "double")
    found = texts.mapInArrow(_label(network), kinds)
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


ship_with_tasks(__name__)
