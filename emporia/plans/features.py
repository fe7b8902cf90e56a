"""Labelled feature tables: loading, completeness, scaling and profiling.

A feature table keeps its id and label on every row, so no step ever has to
re-align labels by position. Fitted parameters (column bounds, class lists)
are model-sized and reach the driver; rows never do.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.joins import broadcast_if_small
from emporia.operators.keys import with_dense_keys
from emporia.operators.quantiles import long_form, quantile_columns

# The measurement columns of the specimen table, in column order.
MEASUREMENTS = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")
LABEL = "class"


def labelled_features(measurements: DataFrame, species: DataFrame, label: str = LABEL) -> DataFrame:
    """Specimens with their species code decoded to a name as the class label.

    A code without a species row gives a null class; every measurement row is
    kept, re-measured specimens included.
    """
    names = broadcast_if_small(species.select("species_id", F.col("species_name").alias(label)))
    return measurements.join(names, "species_id", "left").select(
        F.col("specimen_id").alias("id"), *MEASUREMENTS, label
    )


def feature_columns(df: DataFrame, label: str = LABEL, key: str = "id") -> list[str]:
    """Every column except the key and the label, in column order."""
    return [c for c in df.columns if c not in (label, key)]


def _missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if dtype in ("double", "float") else col.isNull()


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value (null or NaN) among ``columns`` (default: all)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns or df.columns:
        cond = cond & ~_missing(c, types[c])
    return df.where(cond)


def complete_specimens(features: DataFrame, report: dict | None = None) -> DataFrame:
    """Rows with all four measurements and a class.

    When ``report`` is given, it receives the number of dropped rows under
    ``"dropped"``, counted in the same pass as the kept rows.
    """
    cols = [*MEASUREMENTS, LABEL]
    if report is None:
        return complete_rows(features, cols)
    types = dict(features.dtypes)
    incomplete = F.lit(False)
    for c in cols:
        incomplete = incomplete | _missing(c, types[c])
    counts = features.agg(F.count_if(incomplete).alias("dropped"), F.count(F.lit(1)).alias("rows")).first()
    report["dropped"] = int(counts["dropped"])
    report["kept"] = int(counts["rows"]) - int(counts["dropped"])
    return complete_rows(features, cols)


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN for floats) per column, in one pass."""
    types = dict(df.dtypes)
    row = df.agg(*[F.count_if(_missing(c, types[c])).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns])
    return row.select(F.inline(pairs))


def class_distribution(df: DataFrame, label: str = LABEL, by: str | None = None) -> DataFrame:
    """Rows per class, optionally per value of ``by`` (such as a split)."""
    keys = [by, label] if by else [label]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def fit_min_max(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column, from one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def apply_min_max(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale each column to [0, 1] with fitted bounds; a constant column becomes 0."""
    out = df
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None or hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(c, scaled.cast("double"))
    return out


def scale_features(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Min-max scaling fitted and applied on the same rows."""
    return apply_min_max(df, fit_min_max(df, columns))


def feature_ranges(df: DataFrame, columns: Sequence[str] = MEASUREMENTS, places: int = 3) -> DataFrame:
    """Minimum and maximum per column, rounded half to even."""
    row = df.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in columns])
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.bround(F.col(f"{c}.lo"), places).alias("min_value"),
                F.bround(F.col(f"{c}.hi"), places).alias("max_value"),
            )
            for c in columns
        ]
    )
    return row.select(F.inline(pairs))


def one_hot(df: DataFrame, label: str = LABEL, prefix: str = "class_", key: str = "id") -> DataFrame:
    """One 0.0/1.0 column per distinct label, sorted, none dropped."""
    values = [r[0] for r in df.select(label).distinct().collect()]
    values = sorted(v for v in values if v is not None)
    return df.select(
        key, *[(F.col(label) == F.lit(v)).cast("double").alias(f"{prefix}{v}") for v in values]
    )


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summary_stats(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    longf = long_form(df, columns)
    moments = longf.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(longf, QUARTILES)
    return moments.join(quarts, "feature", "left").select(
        "feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    Null when either column has zero variance. One aggregate computes all pairs.
    """
    aggs = [F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(columns)]
    # rounding can leave a constant column a tiny deviation, but never two values
    aggs += [(F.min(c) == F.max(c)).alias(f"flat_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i < j:
                aggs.append(F.covar_pop(a, b).alias(f"cov_{i}_{j}"))
    row = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            flat = F.col(f"flat_{i}") | F.col(f"flat_{j}")
            if i == j:
                pearson = F.when(F.col(f"sd_{i}").isNotNull(), F.lit(1.0))
            else:
                pearson = F.try_divide(F.col(f"cov_{lo}_{hi}"), F.col(f"sd_{lo}") * F.col(f"sd_{hi}"))
            value = F.when(~flat, pearson)
            cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), value.alias("correlation")))
    return row.select(F.inline(F.array(*cells)))


def iqr_fences(df: DataFrame, columns: Sequence[str] = MEASUREMENTS, whisker: float = 1.5) -> DataFrame:
    """Per column: q1, median, q3 and the fences q1 - 1.5 IQR and q3 + 1.5 IQR."""
    quarts = quantile_columns(long_form(df, columns), {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return quarts.select(
        "feature",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(whisker) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("upper_fence"),
    )


def iqr_outlier_counts(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Values strictly outside the fences, per column."""
    fences = F.broadcast(iqr_fences(df, columns))
    v = F.col("value")
    counted = (
        long_form(df, columns)
        .join(fences, "feature")
        .groupBy("feature")
        .agg(F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    )
    return fences.join(counted, "feature", "left").select(
        "feature", "q1", "q3", "lower_fence", "upper_fence", F.coalesce("outliers", F.lit(0)).alias("outliers")
    )


def box_statistics(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Quartiles and whiskers at the most extreme values inside the fences."""
    fences = F.broadcast(iqr_fences(df, columns))
    v = F.col("value")
    whiskers = (
        long_form(df, columns)
        .join(fences, "feature")
        .groupBy("feature")
        .agg(
            F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
        )
    )
    return fences.join(whiskers, "feature", "left").select(
        "feature", "q1", "median", "q3", "whisker_low", "whisker_high"
    )


def pairplot_bins(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS, bins: int = 10, label: str = LABEL
) -> DataFrame:
    """Per-class cell counts for every pair of columns (histograms on the diagonal).

    Each column is cut into ``bins`` equal-width bins between its minimum and
    maximum; the maximum falls in the last bin, a constant column in bin 1.
    Every row emits one cell per pair, and one partially aggregated shuffle
    counts them.
    """
    bounds = fit_min_max(df, columns)

    def bin_of(c: str) -> Column:
        lo, hi = bounds[c]
        if lo is None or hi == lo:
            return F.lit(1)
        raw = F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int") + 1
        return F.least(raw, F.lit(bins))

    cells = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            cells.append(
                F.struct(
                    F.lit(a).alias("feature_x"),
                    F.lit(b).alias("feature_y"),
                    bin_of(a).alias("bin_x"),
                    bin_of(b).alias("bin_y"),
                )
            )
    exploded = df.select(label, F.inline(F.array(*cells)))
    return exploded.groupBy(label, "feature_x", "feature_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n"))


def with_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "id") -> DataFrame:
    """``df`` with ``split``, 'train' or 'test': seeded, not stratified, with exact sizes.

    Rows are ordered by a hash of (seed, key), ties by key, and the first
    floor(n * (1 - test_size)) rows train. The order depends on the seed and
    the keys only, so any partitioning gives the same split. Only the last
    training row is looked up, by counting; no row is sorted or moved for it.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must be strictly between 0 and 1")
    place = F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("h"), F.col(key).alias("k"))
    places = df.select(place.alias("at"))
    stretch = F.shiftright("at.h", 48)
    stretches = sorted(places.groupBy(stretch.alias("s")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_train = int(math.floor(sum(r["n"] for r in stretches) * (1.0 - test_size)))
    if n_train == 0:
        return df.withColumn("split", F.lit("test"))
    ends = list(accumulate(r["n"] for r in stretches))
    found = bisect_left(ends, n_train)
    end = ends[found] - stretches[found]["n"]
    for row in places.where(stretch == stretches[found]["s"]).groupBy("at").agg(F.count(F.lit(1)).alias("n")).orderBy("at").collect():
        end += row["n"]
        if end >= n_train:
            break
    last = F.struct(F.lit(row["at"]["h"]).cast("long").alias("h"), F.lit(row["at"]["k"]).cast(df.schema[key].dataType).alias("k"))
    split = F.when(place <= last, "train").otherwise("test")
    if end == n_train:
        return df.withColumn("split", split)
    # a key that repeats lies on both sides of the border
    equal = with_dense_keys(df.where(place == last), [key], "__n")
    equal = equal.withColumn("split", F.when(F.col("__n") <= n_train - end + row["n"], "train").otherwise("test"))
    return df.where(place != last).withColumn("split", split).unionByName(equal.drop("__n"))


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "id") -> DataFrame:
    """The split of ``with_split`` alone: (key, split)."""
    return with_split(df.select(key), test_size, seed, key)


def preprocessing_report(
    spark: SparkSession,
    complete: DataFrame,
    split: DataFrame,
    outliers: DataFrame,
    data_option: str = "specimens",
    columns: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """One row describing a prepared dataset."""
    n_rows = complete.count()
    labels = sorted(r[0] for r in complete.select(LABEL).distinct().collect())
    sizes = {r["split"]: int(r["n"]) for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {r["feature"]: int(r["outliers"]) for r in outliers.collect()}
    return spark.createDataFrame(
        [
            (
                data_option,
                n_rows,
                list(columns),
                labels,
                sizes.get("train", 0),
                sizes.get("test", 0),
                {c: counts.get(c, 0) for c in columns},
            )
        ],
        "data_option string, n_rows bigint, feature_columns array<string>, class_labels array<string>, "
        "train_size bigint, test_size bigint, outlier_counts map<string,bigint>",
    )
