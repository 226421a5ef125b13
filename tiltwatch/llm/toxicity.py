"""Severity of toxic language by cumulative-link ordinal regression over sparse text features.

One weight per feature serves all grades: the weighted sum of a text's features is
compared with ordered thresholds, and the chance of a grade of at most g is the
logistic function of threshold g minus that sum. Features are the distinct words of
a text and their beginnings, hashed. Only telling ones have a weight: those clearly more common in toxic texts. A single
telling word counts as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.text import BASE, UNBASE, mixed, powers, utf8_slices, word_codes, word_hashes

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
FEATURE_BITS = 18
#: Lengths in bytes of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Labelled texts per class, toxic and clean, that the model learns from.
SAMPLE_TEXTS = 2000
STEPS, SHRINK = 200, 1.0
#: A telling feature is in so many toxic texts at least, and so many times as common in these as in clean ones.
LEAST_TEXTS, LEAST_RATIO = 3, 4
#: Parts of the sample that are left out of learning in turn, to choose the cut on texts that a model has not seen.
FOLDS = 4


def text_features(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text in a slice: text and feature."""
    words, firsts, starts = word_hashes(data, bounds, codes)
    if len(words) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    values = codes[data]
    lengths = np.add.reduceat((values != 0).astype(np.int64), starts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(data)))])
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    hashes, owners = [words], [owner]
    for size in BEGINNINGS:
        long = lengths >= size
        at = starts[long]
        hashes.append(mixed((sums[at + size] - sums[at]) * powers(UNBASE, len(sums))[at] + np.uint64(size)))
        owners.append(owner[long])
    features = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    packed = np.sort(np.concatenate(owners) << FEATURE_BITS | features)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> FEATURE_BITS, packed & ((1 << FEATURE_BITS) - 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def grade_chances(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of each grade, from 0 on, for texts with the given weighted sums."""
    below = _logistic(thresholds[None, :] - sums[:, None])
    return np.diff(below, axis=1, prepend=0, append=1)


def telling_features(owner: np.ndarray, feature: np.ndarray, toxic: np.ndarray, least: int, ratio: float) -> np.ndarray:
    """Which features are in ``least`` toxic texts or more, and over ``ratio`` times as common in these as in clean texts."""
    inside, outside = (np.bincount(feature[toxic[owner] == side], minlength=1 << FEATURE_BITS) for side in (1, 0))
    return (inside >= least) & (inside / max(1, toxic.sum()) > ratio * (outside + 1) / max(1, (toxic == 0).sum()))


def fit(owner: np.ndarray, feature: np.ndarray, grades: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and ordered thresholds of highest likelihood; ``weight`` counts each text so many times.

    Each step divides a weight's slope by a bound of its curvature that holds whatever features occur together.
    """
    size, top = 1 << FEATURE_BITS, int(grades.max())
    share = np.cumsum(np.bincount(grades, weight, top + 1))[:-1] / weight.sum()
    thresholds, weights = np.log(share / (1 - share)), np.zeros(size)
    curvature = 0.5 * np.bincount(feature, (weight * np.bincount(owner, minlength=len(grades)))[owner], size) + SHRINK
    for _ in range(STEPS):
        sums = np.bincount(owner, weights[feature], len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(edges[grades + 1] - sums), _logistic(edges[grades] - sums)
        error = (1 - upper - lower) * weight  # how the loss grows with the sum
        weights -= (np.bincount(feature, error[owner], size) + SHRINK * weights) / curvature
        width = np.maximum(upper - lower, 1e-9)
        steep = np.bincount(grades, lower * (1 - lower) / width * weight, top + 1)[1:]
        steep -= np.bincount(grades, upper * (1 - upper) / width * weight, top + 1)[:-1]
        thresholds = np.maximum.accumulate(thresholds - steep / weight.sum())
    return weights, thresholds


def best_cut(severity: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The severity from which texts count as toxic with the best balance (F1) of misses and false alarms."""
    order = np.argsort(-severity)
    caught, total = np.cumsum((toxic * weight)[order]), np.cumsum(weight[order])
    quality = 2 * caught / (total + (toxic * weight).sum())
    best = int(quality.argmax())
    after = severity[order[best + 1]] if best + 1 < len(order) else 0.0
    # Low severities grow exponentially with the weighted sum, so the middle between two sums is that of their logs.
    return float(np.sqrt(severity[order[best]] * max(after, 1e-6)))


def severity_grades(owner: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 clean, 1 toxic, 2 toxic with a larger share of very telling features than most."""
    telling = telling_features(owner, feature, toxic, 5, 8)
    share = np.bincount(owner, telling[feature], len(toxic)) / np.maximum(1, np.bincount(owner, minlength=len(toxic)))
    severe = share > np.median(share[toxic == 1]) if toxic.any() else np.zeros(len(toxic), bool)
    return toxic * (1 + severe)


def severities(owner: np.ndarray, feature: np.ndarray, count: int, weights: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected and likeliest grade of ``count`` texts."""
    chances = grade_chances(np.bincount(owner, weights[feature], count), thresholds)
    return chances @ np.arange(chances.shape[1]), chances.argmax(axis=1)


def learn(texts: list[str], toxic: np.ndarray, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, thresholds and cut from sampled texts; ``counts`` tells how many texts there are of each class."""
    parts, codes = [], word_codes(SEPARATORS)
    for first, data, bounds in utf8_slices(pa.array(texts, pa.string())):
        owner, feature = text_features(data, bounds, codes)
        parts.append((owner + first, feature.astype(np.int32)))
    owner, feature = map(np.concatenate, zip(*parts))
    drawn = np.bincount(toxic, minlength=2)
    weight = np.array([counts[0] / max(1, drawn[0]), counts[1] / max(1, drawn[1])])
    weight = (weight / weight.min())[toxic]
    grades = severity_grades(owner, feature, toxic)

    def model(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, mine = np.cumsum(chosen) - 1, chosen[owner]
        owners, features = place[owner[mine]], feature[mine]
        telling = telling_features(owners, features, toxic[chosen], LEAST_TEXTS, LEAST_RATIO)[features]
        return fit(owners[telling], features[telling], grades[chosen], weight[chosen])

    fold, unseen = np.arange(len(toxic)) % FOLDS, np.zeros(len(toxic))
    for part in range(FOLDS):
        if len(set(toxic[fold != part])) == 2:
            unseen[fold == part] = severities(owner, feature, len(toxic), *model(fold != part))[0][fold == part]
    return *model(fold >= 0), best_cut(unseen, toxic, weight)


def _score(weights: np.ndarray, thresholds: np.ndarray):
    codes = word_codes(SEPARATORS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in utf8_slices(batch.column(1)):
                count = len(bounds) - 1
                owner, feature = text_features(data, bounds, codes)
                severity, grade = severities(owner, feature, count, weights, thresholds)
                severity[np.bincount(owner, minlength=count) == 0] = 0
                columns = [batch.column(0).slice(first, count), pa.array(severity), pa.array(grade.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "severity", "grade"])

    return run


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Grade the toxicity of every text of ``docs`` after learning from those that ``labels`` names (1 toxic, 0 clean).

    Returns a row per input row: ``id_col``, severity (expected grade, 0 to 2),
    grade (the likeliest) and toxic (the severity reaches the cut that served best on sampled texts kept from learning).

    Texts that are null or have no words are of severity 0, and so are all if the labelled texts do not show both
    classes. Rows with a null label are not learned from. Learning uses a sample of about SAMPLE_TEXTS texts per class.
    """
    draw = F.xxhash64("id", F.lit("toxic")).alias("draw")
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    sample = []
    if len(counts) == 2:
        share = F.when(F.col("label") == 1, SAMPLE_TEXTS / counts[1]).otherwise(SAMPLE_TEXTS / counts[0])
        drawn = known.select("id", "label", draw).where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
        # The counts bound the drawn labels to about SAMPLE_TEXTS a class, so no text is shuffled to meet them.
        sample = texts.where("body is not null").join(F.broadcast(drawn), "id").orderBy("draw").select("body", "label").collect()
    if len({r.label for r in sample}) < 2:
        return texts.select(F.col("id").alias(id_col), F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(False).alias("toxic"))
    weights, thresholds, cut = learn([r.body for r in sample], np.array([r.label for r in sample]), counts)
    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, severity double, grade int"
    found = texts.mapInArrow(_score(weights, thresholds), kinds)
    return found.withColumn("toxic", F.col("severity") >= cut).withColumnRenamed("id", id_col)


ship_with_tasks(__name__)
