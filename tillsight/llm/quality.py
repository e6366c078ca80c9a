"""Quality rules for documents: fixed base rules and robust multivariate outliers.

Every document is described by a few statistics of its words.  Within each
language and source, the centre and spread of the bulk of the documents are
estimated by the minimum covariance determinant, and documents that lie far
from it are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.tables import stored
from tillsight.llm.words import mix, text_words

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(SPACES):
            seen.add(line)
    return repeats


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    windows = mix(mix(words[:-2]) * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:]
    _, at, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 2, bool)
    again[2:-2] = count[at] > 1
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = []
    for at in range(0, len(texts), 500):
        part = [t or "" for t in texts.slice(at, 500).to_pylist()]
        for text, words in zip(part, text_words(part), strict=True):
            rows.append((len(words), len(text) - sum(map(text.count, SPACES)),
                         sum(map(text.count, SYMBOLS)), _repeated_lines(text),
                         _repeated_words(words)))
    columns = zip(*rows, strict=True) if rows else [[]] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], STATISTICS)


def text_statistics(text: str | Column) -> Column:
    """Struct of the word statistics of a whole text (null: all 0)."""
    return _statistics(text)


#: What is measured of a document, as SQL over its statistics, and the spread that
#: ordinary documents of one source show in it.  Square roots even out counts.
FEATURES = {
    "word_length": ("ln((word_chars + 1) / greatest(n_words, 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.07),
    "lines": ("sqrt(n_dup_lines / greatest(n_words, 1))", 0.07),
    "repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.15),
}
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
#: Share of a group's documents that the estimate rests on, and the factor that
#: makes the covariance of that central share right for normal data in 4 dimensions.
BULK, BULK_FACTOR = 0.75, 1.487
#: Squared distance that one in 100,000 normal documents exceeds in 4 dimensions.
LIMIT = 28.5

_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i, len(_NAMES))]


def _features() -> list[Column]:
    return [F.expr(sql).alias(name) for name, (sql, _) in FEATURES.items()]


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's features from ``centre`` under ``inverse``."""
    gap = [F.col(name) - F.col("centre")[i] for i, name in enumerate(_NAMES)]
    return sum((gap[i] * gap[j] * F.col("inverse")[k] * (1 if i == j else 2)
                for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _inverted(rows: DataFrame) -> DataFrame:
    """(grp, centre, inverse) from the number and the moments of each group's bulk."""
    floor = np.diag([spread ** 2 for _, spread in FEATURES.values()])

    def run(frames):
        for frame in frames:
            centres, inverses = [], []
            for n, sums, squares in zip(frame.n, frame.sums, frame.squares, strict=True):
                centre = np.asarray(sums) / n
                cov = np.zeros_like(floor)
                for value, (i, j) in zip(squares, _PAIRS, strict=True):
                    cov[i, j] = cov[j, i] = value / n - centre[i] * centre[j]
                inverse = np.linalg.inv(BULK_FACTOR * cov + floor)
                centres.append(centre.tolist())
                inverses.append([float(inverse[p]) for p in _PAIRS])
            yield frame[["grp"]].assign(centre=centres, inverse=inverses)

    return rows.mapInPandas(run, "grp string, centre array<double>, inverse array<double>")


def _tighter(points: DataFrame, fits: DataFrame) -> DataFrame:
    """One concentration step: the estimate from each group's rows nearest to the last one.

    Rows are summed by distance class first, so the largest group is reduced in
    all tasks, and the nearest classes that hold the bulk are then added up.
    """
    ring = F.floor(F.log2(_distance() + 0.001) * 16).alias("ring")
    rings = points.join(fits, "grp").select("*", ring).groupBy("grp", "ring").agg(
        F.count("*").alias("n"), *(F.sum(a).alias(f"s_{a}") for a in _NAMES),
        *(F.sum(F.col(_NAMES[i]) * F.col(_NAMES[j])).alias(f"q_{i}{j}") for i, j in _PAIRS))
    nearer = W.partitionBy("grp").orderBy("ring").rowsBetween(W.unboundedPreceding, -1)
    bulk = (rings.withColumn("before", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
            .withColumn("total", F.sum("n").over(W.partitionBy("grp")))
            .filter(F.col("before") < BULK * F.col("total")).groupBy("grp").agg(
                F.sum("n").alias("n"), F.array(*(F.sum(f"s_{a}") for a in _NAMES)).alias("sums"),
                F.array(*(F.sum(f"q_{i}{j}") for i, j in _PAIRS)).alias("squares")))
    return stored(_inverted(bulk), "fits")


def source_fits(statistics: DataFrame, least: int = 200, steps: int = 4) -> DataFrame:
    """(lang, source, centre, inverse): where the bulk of each source's documents lies.

    Minimum covariance determinant by concentration steps from the medians.  The
    sources of a language with fewer than ``least`` documents are estimated
    together, and so are languages that are still smaller.
    """
    rows = statistics.filter(f"not ({BASE_FAILED})").select("lang", "source", *_features())
    sizes = rows.groupBy("lang", "source").count()
    by_lang = W.partitionBy("lang", F.col("count") >= least)
    group = (F.when(F.col("count") >= least, F.to_json(F.struct("lang", "source")))
             .when(F.sum("count").over(by_lang) >= least, F.to_json(F.struct("lang")))
             .otherwise(F.lit("")))
    groups = stored(sizes.select("lang", "source", group.alias("grp")), "groups")
    points = stored(_match(rows, groups).select("grp", *_NAMES), "points")

    quartiles = points.groupBy("grp").agg(*(
        F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in _NAMES))
    scale = [F.greatest((F.col(a)[2] - F.col(a)[0]) / 1.35, F.lit(spread))
             for a, (_, spread) in FEATURES.items()]
    fits = stored(quartiles.select(
        "grp", F.array(*(F.col(a)[1] for a in _NAMES)).alias("centre"),
        F.array(*(1 / (scale[i] * scale[j]) if i == j else F.lit(0.0)
                  for i, j in _PAIRS)).alias("inverse")), "fits")
    for _ in range(steps):
        fits = _tighter(points, fits)
    return stored(groups.join(fits, "grp").drop("grp"), "fits")


def _match(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join on language and source, where null equals null."""
    right = by_source.withColumnsRenamed({"lang": "fit_lang", "source": "fit_source"})
    return rows.join(right, F.col("lang").eqNullSafe(F.col("fit_lang")) &
                     F.col("source").eqNullSafe(F.col("fit_source")), how).drop(
                         "fit_lang", "fit_source")


def judged(statistics: DataFrame, fits: DataFrame) -> DataFrame:
    """``statistics`` with base_failed, distance and kept."""
    rows = _match(statistics, fits, "left").withColumn("base_failed", F.expr(BASE_FAILED))
    far = rows.select("*", *_features()).withColumn("distance", _distance())
    return far.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT)).drop(
        *_NAMES, "centre", "inverse")


def document_quality(docs: DataFrame) -> DataFrame:
    """doc_id, word statistics, base_failed, distance and kept of every row of ``docs``.

    A text that is null or has no word fails the base rules.  Null languages and
    sources form groups of their own.  Repeated rows are judged alike; further
    columns are ignored.
    """
    table = stored(docs.select("doc_id", "lang", "source", text_statistics("text").alias("s"))
                   .select("doc_id", "lang", "source", "s.*"), "statistics")
    return judged(table, source_fits(table)).drop("lang", "source")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    whole = docs.select("lang", "source", text_statistics("text").alias("s"),
                        F.struct("*").alias("row"))
    fits = source_fits(stored(whole.select("lang", "source", "s.*"), "statistics"))
    return judged(whole.select("lang", "source", "s.*", "row"), fits).filter("kept").select("row.*")


def quality_of_documents(spark, sf_dir: str) -> DataFrame:
    """Word statistics and verdict of the quality rules for every document."""
    return document_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
