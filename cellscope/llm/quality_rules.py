"""Quality rules: text statistics, fixed limits and robust multivariate outliers.

Each text gets five statistics. A text fails the fixed limits if it is very short
or mostly repeats itself. Of the others, those whose statistics lie far from what
is usual for their language and source are rejected. "Usual" is the minimum
covariance determinant estimate: the mean and covariance of the half of a group
whose statistics scatter least, so that junk does not widen the bounds that are
meant to reject it. The estimate is found by concentration steps, each of which is
two aggregations over all texts; no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import text as tx
from cellscope.session import job_dir

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeats(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in the same text, and which are not the first there."""
    order = np.lexsort((values, at))
    same = (values[order][1:] == values[order][:-1]) & (at[order][1:] == at[order][:-1])
    later, any_ = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return any_, later


def _slice_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1
    starts, ends, firsts = tx.words(data, offsets)
    owner = tx.owners(firsts)
    marks = tx.Fingerprints(tx.BYTE_CODES[data])
    codes = marks.of(starts, ends)

    # A code point begins at every byte that is no continuation byte.
    points = np.concatenate([[0], np.cumsum(~tx.SEPARATOR[data] & ((data & 0xC0) != 0x80))])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data)) if len(line_starts) else line_starts
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10)) if len(line_starts) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    _, later = _repeats(marks.of(line_starts, line_ends)[filled], line_text[filled])

    runs = tx.Fingerprints(codes).runs(REPEAT_WINDOW)
    begin = np.flatnonzero(firsts[owner[: len(runs)] + 1] >= np.arange(len(runs)) + REPEAT_WINDOW)
    again, _ = _repeats(runs[begin], owner[begin])
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, begin[again], 1)
    np.add.at(cover, begin[again] + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    count = lambda at: np.bincount(at, minlength=texts)
    return [
        np.diff(firsts),
        np.diff(points[offsets]),
        np.diff(symbols[offsets]),
        count(line_text[filled][later]),
        count(owner[covered]),
    ]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in STATISTICS.split(", ")]
    for batch in batches:
        parts = [_slice_statistics(data, offsets) for _, data, offsets in tx.text_slices(batch.column("text"))]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in kept] + [pa.array(c, pa.int64()) for c in columns], names=kept + names
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per text: words, code points in words, symbols, repeated lines and repeated words.

    Takes ``doc_id, text, lang, source`` and ignores other columns. A null or empty
    text has zeros. A line counts as repeated if it has a word and equals an earlier
    line; a word, if a window of eight words that covers it occurs again in its text.
    """
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        _statistics, f"doc_id long, lang string, source string, {STATISTICS}"
    )


# Scales on which the statistics of good text are close to normal, and the least spread
# of each: in a group without symbols, say, one stray symbol makes no outlier. Good texts differ
# widely in length, and some say a passage twice, so these two spreads are wider.
FEATURES = {
    "log1p(n_words)": 0.8,
    "word_chars / greatest(n_words, 1)": 0.5,
    "sqrt(n_symbols / greatest(n_words, 1))": 0.1,
    "sqrt(n_dup_lines / greatest(n_words, 1))": 0.1,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.2,
}
_SIZE = len(FEATURES)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
_ESTIMATE = "lang string, source string, centre array<double>, inverse array<double>"
# Median of the chi-square distribution with as many degrees of freedom as features.
_CHI2_MEDIAN = _SIZE * (1 - 2 / (9 * _SIZE)) ** 3


def _invert(frames: Iterator) -> Iterator:
    """Mean and inverse covariance of each group from its sums; one small row per group."""
    for frame in frames:
        centres, inverses = [], []
        for n, sums, products in zip(frame["n"], frame["sums"], frame["products"]):
            mean, cov = np.asarray(sums) / n, np.zeros((_SIZE, _SIZE))
            for (i, j), p in zip(_PAIRS, products):
                cov[i, j] = cov[j, i] = p / n - mean[i] * mean[j]
            centres.append(mean)
            inverses.append(np.linalg.inv(cov + np.diag(np.square(list(FEATURES.values())))).ravel())
        yield frame[["lang", "source"]].assign(centre=centres, inverse=inverses)


def _estimate(rows: DataFrame) -> DataFrame:
    x = lambda i: F.col("x")[i]
    return (
        rows.groupBy("lang", "source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.sum(x(i)) for i in range(_SIZE))).alias("sums"),
            F.array(*(F.sum(x(i) * x(j)) for i, j in _PAIRS)).alias("products"),
        )
        .mapInPandas(_invert, _ESTIMATE)
    )


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Squared Mahalanobis distances to the centre of each row's group."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(_SIZE)]
    total = F.lit(0.0)
    for i, j in _PAIRS:
        total = total + off[i] * off[j] * F.col("inverse")[i * _SIZE + j] * (1 if i == j else 2)
    return rows.join(estimate, ["lang", "source"], "left").withColumn("distance", total).drop("centre", "inverse")


def reject_outliers(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_pct: int = 30,
    share: float = 0.75,
    steps: int = 4,
    max_distance: float = 60.0,
) -> DataFrame:
    """Judge every text by fixed limits and by its distance from its language and source.

    ``share`` of a group's texts carry its estimate after each of the ``steps``.
    Distances are scaled so that their median is that of normal data. A null
    language or source counts as an empty name. Texts that fail the fixed limits take no
    part in the estimates and have no distance. The only text of a group is its centre, so it is kept.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "quality-rules")
    text_statistics(docs).write.parquet(f"{folder}/statistics")
    rows = (
        spark.read.parquet(f"{folder}/statistics")
        .withColumns({c: F.coalesce(c, F.lit("")) for c in ("lang", "source")})
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")),
        )
        .withColumn("x", F.array(*(F.expr(e).cast("double") for e in FEATURES)))
    )
    sound = rows.filter(~F.col("base_failed")).select("lang", "source", "x")

    middle = lambda column: F.percentile_approx(column, 0.5, 1000)
    centre = sound.groupBy("lang", "source").agg(F.array(*(middle(F.col("x")[i]) for i in range(_SIZE))).alias("centre"))
    spread = (
        sound.join(centre, ["lang", "source"])
        .groupBy("lang", "source")
        .agg(
            F.first("centre").alias("centre"),
            F.array(*(middle(F.abs(F.col("x")[i] - F.col("centre")[i])) for i in range(_SIZE))).alias("mad"),
        )
    )
    # 1.4826 turns a median absolute deviation into a standard deviation.
    floors = F.array(*(F.lit(v) for v in FEATURES.values()))
    inverse = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(_SIZE - 1)),
            lambda i: F.transform(
                F.sequence(F.lit(0), F.lit(_SIZE - 1)),
                lambda j: F.when(
                    i == j, 1 / (F.pow(1.4826 * F.get("mad", i), F.lit(2.0)) + F.pow(F.get(floors, i), F.lit(2.0)))
                ).otherwise(0.0),
            ),
        )
    )
    estimate = spread.select("lang", "source", "centre", inverse.alias("inverse"))
    for step in range(steps):
        # Written, so that each step starts from a table and not from all steps before it.
        estimate.write.parquet(f"{folder}/estimate-{step}")
        near = _distances(sound, spark.read.schema(_ESTIMATE).parquet(f"{folder}/estimate-{step}"))
        limit = near.groupBy("lang", "source").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        estimate = _estimate(near.join(limit, ["lang", "source"]).filter("distance <= limit"))
    estimate.write.parquet(f"{folder}/estimate")
    judged = _distances(rows, spark.read.schema(_ESTIMATE).parquet(f"{folder}/estimate"))
    usual = (
        judged.filter(~F.col("base_failed")).groupBy("lang", "source").agg(middle(F.col("distance")).alias("usual"))
    )
    # Never scaled up: where the least spreads rule, distances are small already.
    scaled = F.col("distance") * _CHI2_MEDIAN / F.greatest(F.col("usual"), F.lit(_CHI2_MEDIAN / 4))
    return (
        judged.join(usual, ["lang", "source"], "left")
        .withColumn("distance", F.when(~F.col("base_failed"), scaled))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "distance",
        )
    )
