"""Runnable jobs: each reads the source tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)`` plus optional parameters,
reads only what it needs, and delegates all work to the plans. The result is
lazy where possible; jobs that must pin intermediate results (dense keys,
model fits) run those Spark jobs before returning.
"""

from __future__ import annotations

from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import grouped_itemsets, itemsets
from emporia.operators.kmeans import fit_kmeans
from emporia.operators.metrics import adjusted_rand_index, macro_metrics
from emporia.operators.pairwise import silhouette
from emporia.operators.quantiles import approx_quartiles
from emporia.plans import classification, clustering, customer_scores, features, olap, star_a, star_b, warehouse
from emporia.plans import recommendations as recommending
from emporia.plans import return_origins as returns
from emporia.plans import sales_cube as cube
from emporia.session import checkpoint_root, scratch_path, shuffle_partitions
from emporia.sources import generate
from emporia.sources.extract_folder import read_extract_folder
from emporia.sources.tables import read_raw_extract, read_table
from emporia.streaming import fact_append
from emporia.streaming import sales_streams as streams

# ------------------------------------------------------------ sales-only star


def star_a_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines of the sales-only warehouse."""
    return star_a.clean_sales_lines(read_raw_extract(spark, tables_dir))


def _stored(table: DataFrame, name: str, out_dir: str | None, month_of: str | None = None) -> DataFrame:
    """Store a table as Parquet and return it as stored.

    Without ``out_dir`` it goes to a fresh folder under the shared checkpoint
    folder. ``month_of`` names a date key by whose months the files are split.
    """
    spark = table.sparkSession
    target = out_dir or scratch_path(spark, name)
    if month_of is None:
        table.write.parquet(target)
        return spark.read.schema(table.schema).parquet(target)
    table = table.withColumn("sales_month", (F.col(month_of) / 100).cast("int"))
    spread_out = table.repartitionByRange(shuffle_partitions(spark), "sales_month", month_of, table.columns[0])
    spread_out.write.partitionBy("sales_month").parquet(target)
    return spark.read.schema(table.schema).parquet(target).drop("sales_month")


def invoice_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines the sales-only cleaning drops, with the first rule each fails; the whole lines are stored."""
    rejects = star_a.rejected_sales_lines(read_raw_extract(spark, tables_dir), with_raw_fields=True)
    return _stored(rejects, "sales-rejects", out_dir).select("line_no", "reason")


def star_a_window(spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR) -> DataFrame:
    """The trailing-year window of the cleaned lines, as one row."""
    checkpoint_root(spark)
    times = star_a.clean_sales_lines(read_raw_extract(spark, tables_dir)).select("invoice_ts").checkpoint(eager=True)
    return star_a.window_summary(spark, star_a.window_bounds(times, anchor))


def _window_lines(spark: SparkSession, tables_dir: str, anchor: datetime) -> DataFrame:
    return star_a.trailing_year_lines(read_raw_extract(spark, tables_dir), anchor)


def star_a_customer_dim(
    spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR, out_dir: str | None = None
) -> DataFrame:
    """CustomerDim: per known customer of the window, totals, invoice count, first and last purchase, usual country; keys by ascending id."""
    return _stored(star_a.customer_dimension(_window_lines(spark, tables_dir, anchor)), "CustomerDim", out_dir)


def star_a_product_dim(
    spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR, out_dir: str | None = None
) -> DataFrame:
    """ProductDim: per (code, description) of the window, anonymous sales included, totals, dates and the Electronics/Other category."""
    return _stored(star_a.product_dimension(_window_lines(spark, tables_dir, anchor)), "ProductDim", out_dir)


def star_a_time_dim(
    spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR, out_dir: str | None = None
) -> DataFrame:
    """TimeDim: one row per calendar day that has a window line."""
    return _stored(star_a.time_dimension(_window_lines(spark, tables_dir, anchor)), "TimeDim", out_dir)


def star_a_sales_fact(
    spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR, out_dir: str | None = None
) -> DataFrame:
    """SalesFact: window lines of known customers with customer, product and date keys; FactID in line order."""
    fact = star_a.build_sales_star(read_raw_extract(spark, tables_dir), anchor).fact
    return _stored(fact, "SalesFact", out_dir, month_of="DateKey")


def _complete(tables: dict[str, DataFrame | None], root: str) -> dict[str, DataFrame]:
    missing = [name for name, table in tables.items() if table is None]
    if missing:
        raise FileNotFoundError(f"no stored {', '.join(missing)} under {root}")
    return tables


def _report_tables(spark: SparkSession, tables_dir: str, root: str | None, anchor: datetime) -> dict[str, DataFrame]:
    """Fact and days for a sales-only report: of the star stored under ``root``, else straight from the extract."""
    if root is not None:
        return _complete(warehouse.read_sales_star(spark, root), root)
    fact, days = star_a.report_fact(read_raw_extract(spark, tables_dir), anchor)
    return {"SalesFact": fact, "TimeDim": days}


def sales_by_country_quarter(
    spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR, root: str | None = None
) -> DataFrame:
    """Flagship roll-up: sales-only totals by country, year and quarter."""
    star = _report_tables(spark, tables_dir, root, anchor)
    return olap.sales_by_country_quarter(star["SalesFact"], star["TimeDim"])


def country_monthly_sales(
    spark: SparkSession,
    tables_dir: str,
    country: str = "Veloria",
    anchor: datetime = star_a.DEFAULT_ANCHOR,
    root: str | None = None,
) -> DataFrame:
    """Drill-down: unrounded monthly sales of one country, in date order."""
    star = _report_tables(spark, tables_dir, root, anchor)
    return olap.country_monthly_sales(star["SalesFact"], star["TimeDim"], country)


def sales_by_category(
    spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR, root: str | None = None
) -> DataFrame:
    """Slice: sales-only totals per product category, largest first."""
    star = _report_tables(spark, tables_dir, root, anchor)
    if root is None:
        return olap.sales_by_category_from_wide_fact(star["SalesFact"])
    return olap.sales_by_category(star["SalesFact"], star["ProductDim"])


def sales_by_category_from_fact(spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR) -> DataFrame:
    """Category totals derived from each fact row's own description, when no product dimension is stored."""
    return olap.sales_by_category_from_wide_fact(_report_tables(spark, tables_dir, None, anchor)["SalesFact"])


def top_countries(
    spark: SparkSession, tables_dir: str, n: int = 12, anchor: datetime = star_a.DEFAULT_ANCHOR, root: str | None = None
) -> DataFrame:
    """The n countries with the largest sales-only totals."""
    return olap.top_countries(_report_tables(spark, tables_dir, root, anchor)["SalesFact"], n)


def star_a_etl(
    spark: SparkSession, tables_dir: str, root: str | None = None, anchor: datetime = star_a.DEFAULT_ANCHOR
) -> DataFrame:
    """Load and store the whole sales-only star; one row of counts.

    Without ``root`` the star goes to a fresh folder under the shared
    checkpoint folder.
    """
    root = root or scratch_path(spark, "sales-star")
    return warehouse.load_sales_star(read_raw_extract(spark, tables_dir), root, anchor)


def extract_folder_to_star(
    spark: SparkSession, folder: str, root: str | None = None, anchor: datetime = star_a.DEFAULT_ANCHOR
) -> DataFrame:
    """Load the workbooks and CSV files of a folder into the stored sales-only star; one row of counts.

    ``folder`` holds the extracts as shops export them. If one cannot be read
    or lacks a column, the star under ``root`` stays as it was.
    """
    root = root or scratch_path(spark, "sales-star")
    return warehouse.load_sales_star(read_extract_folder(spark, folder), root, anchor)


def _stored_sales_star(spark: SparkSession, tables_dir: str, root: str | None) -> dict:
    if root is None:
        root = scratch_path(spark, "sales-star")
        warehouse.load_sales_star(read_raw_extract(spark, tables_dir), root)
    return warehouse.read_sales_star(spark, root)


def star_a_key_coverage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orphaned foreign keys of the stored sales-only star (loading one when no root is given)."""
    return warehouse.sales_star_key_coverage(_stored_sales_star(spark, tables_dir, root))


def olap_sanity_checks(
    spark: SparkSession, tables_dir: str, root: str | None = None, country: str = "Veloria"
) -> DataFrame:
    """Pass/fail checks on the stored sales-only star: tables and reports non-empty, no negative category total."""
    return warehouse.sales_star_sanity_checks(spark, _stored_sales_star(spark, tables_dir, root), country)


def olap_report(spark: SparkSession, tables_dir: str, root: str | None = None, country: str = "Veloria") -> DataFrame:
    """The OLAP analysis over a stored sales-only star, one summary row per step."""
    return warehouse.sales_star_report(spark, _stored_sales_star(spark, tables_dir, root), country)


def sales_cube(
    spark: SparkSession, tables_dir: str, root: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Dashboard cube over the stored sales-only star (loading one when no root is given), stored as a table."""
    star = _stored_sales_star(spark, tables_dir, root)
    return _stored(cube.sales_cube(star["SalesFact"], star["ProductDim"], star["TimeDim"]), "SalesCube", out_dir)


def customer_rfm(spark: SparkSession, tables_dir: str, anchor: datetime = star_a.DEFAULT_ANCHOR) -> DataFrame:
    """Recency, frequency and monetary value of every customer in the sales-only fact, scored in fifths."""
    star = star_a.build_sales_star(read_raw_extract(spark, tables_dir), anchor, with_fact_id=False)
    return customer_scores.customer_rfm(star.fact)


# --------------------------------------------------------- returns-aware star


def star_b_clean_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Cleaned lines of the returns-aware warehouse; quarantined lines are written aside first."""
    raw = read_raw_extract(spark, tables_dir)
    target = quarantine_dir or scratch_path(spark, "returns-quarantine")
    star_b.quarantined_returns_lines(raw).write.parquet(target)
    return star_b.clean_returns_lines(raw)


def _returns_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_b.clean_returns_lines(read_raw_extract(spark, tables_dir))


def star_b_date_dim(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """DimDate: every day from the first to the last invoice day, with ISO week and weekday."""
    return _stored(star_b.date_dimension(_returns_lines(spark, tables_dir)), "DimDate", out_dir)


def star_b_geography_dim(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """DimGeography: distinct countries keyed in code-point order."""
    return _stored(star_b.geography_dimension(_returns_lines(spark, tables_dir)), "DimGeography", out_dir)


def star_b_customer_dim(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """DimCustomer: known customers keyed by id with their usual geography, plus the anonymous key 0."""
    lines = _returns_lines(spark, tables_dir)
    return _stored(star_b.customer_dimension(lines, star_b.geography_dimension(lines)), "DimCustomer", out_dir)


def star_b_product_dim(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """DimProduct: (code, description) pairs keyed in first-seen order, with the Mugs/Bags/Cards/Candles/Other category."""
    return _stored(star_b.product_dimension(_returns_lines(spark, tables_dir)), "DimProduct", out_dir)


def star_b_sales_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """FactSales: every cleaned line with a date and a country, with all four keys and one load time."""
    fact = star_b.build_returns_star(read_raw_extract(spark, tables_dir)).fact
    return _stored(fact, "FactSales", out_dir, month_of="date_key")


def star_b_etl(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load and store the whole returns-aware star; one row count per table."""
    root = root or scratch_path(spark, "returns-star")
    return warehouse.load_returns_star(read_raw_extract(spark, tables_dir), root)


def _returns_tables(spark: SparkSession, tables_dir: str, root: str | None) -> dict[str, DataFrame]:
    """The returns-aware star stored under ``root``, else one built for a report, whose fact is not numbered."""
    if root is not None:
        return _complete(warehouse.read_returns_star(spark, root), root)
    star = star_b.build_returns_star(read_raw_extract(spark, tables_dir), with_fact_key=False)
    return {
        "FactSales": star.fact,
        "DimDate": star.date_dim,
        "DimProduct": star.product_dim,
        "DimGeography": star.geography_dim,
    }


def fact_quality_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows of the returns-aware fact that break its own rules: amounts, missing keys, return flags."""
    return star_b.fact_quality_counts(_returns_tables(spark, tables_dir, root)["FactSales"])


def category_sales_by_quarter(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Returns-aware sales without returns, by year, quarter and category."""
    star = _returns_tables(spark, tables_dir, root)
    return olap.category_sales_by_quarter(star["FactSales"], star["DimDate"], star["DimProduct"])


def return_rate_by_category(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Units returned, units sold and the return rate per category; unknown rates last."""
    star = _returns_tables(spark, tables_dir, root)
    return olap.return_rate_by_category(star["FactSales"], star["DimProduct"])


def net_sales_by_geography(
    spark: SparkSession, tables_dir: str, limit: int | None = 20, root: str | None = None
) -> DataFrame:
    """Net sales, returns included, by country, year and quarter; the first ``limit`` rows."""
    star = _returns_tables(spark, tables_dir, root)
    return olap.net_sales_by_geography(star["FactSales"], star["DimDate"], star["DimGeography"], limit)


def return_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each returned line most likely undoes, with the delay and the difference in price."""
    checkpoint_root(spark)
    return returns.return_origins(_returns_lines(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and invoices per country, exact line counts."""
    return star_b.approx_distinct_by_country(_returns_lines(spark, tables_dir))


# ------------------------------------------------------------- feature tables


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specimen measurements with the species name as class."""
    return features.labelled_features(read_table(spark, tables_dir, "measurements"), read_table(spark, tables_dir, "species"))


def complete_specimens(spark: SparkSession, tables_dir: str, report: dict | None = None) -> DataFrame:
    """Specimens with every measurement and a class; ``report`` receives the dropped count."""
    return features.complete_specimens(labelled_features(spark, tables_dir), report)


def feature_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null or NaN) per column of the labelled feature table."""
    return features.missing_counts(labelled_features(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete specimens per class."""
    return features.class_distribution(complete_specimens(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete specimens with every measurement min-max scaled to [0, 1]."""
    return features.scale_features(complete_specimens(spark, tables_dir))


def feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of each scaled measurement, to three places."""
    return features.feature_ranges(scaled_features(spark, tables_dir))


def species_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column per class for every complete specimen, none dropped."""
    return features.one_hot(complete_specimens(spark, tables_dir))


def feature_summary_stats(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Summary statistics of the scaled measurements, also written as CSV with a header."""
    stats = features.summary_stats(scaled_features(spark, tables_dir)).checkpoint(eager=True)
    target = csv_dir or scratch_path(spark, "summary-stats")
    stats.coalesce(1).write.option("header", True).csv(target)
    return stats


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measurements over complete specimens."""
    return features.correlation_matrix(complete_specimens(spark, tables_dir))


def iqr_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, fences and the count of values outside them, per scaled measurement."""
    return features.iqr_outlier_counts(scaled_features(spark, tables_dir))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and whiskers (extreme values inside the fences) per scaled measurement."""
    return features.box_statistics(scaled_features(spark, tables_dir))


def pairplot_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per-class histogram and two-dimensional bin counts of the measurements."""
    return features.pairplot_bins(complete_specimens(spark, tables_dir), bins=bins)


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, non-stratified split of the complete specimens with exact sizes."""
    return features.train_test_split(complete_specimens(spark, tables_dir), test_size, seed)


def preprocessing_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dataset report of the preprocessing flow, written as JSON beside the summary statistics CSV."""
    complete = complete_specimens(spark, tables_dir)
    scaled = features.scale_features(complete)
    split = features.train_test_split(complete)
    report = features.preprocessing_report(spark, complete, split, features.iqr_outlier_counts(scaled))
    target = out_dir or scratch_path(spark, "preprocessing-report")
    report.coalesce(1).write.json(f"{target}/report")
    features.summary_stats(scaled).coalesce(1).write.option("header", True).csv(f"{target}/summary_stats")
    return report


# ----------------------------------------------------------------- clustering


def _scaled_persisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_features(spark, tables_dir).persist()


def kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Cluster of each scaled specimen in a k-means fixed point, clusters numbered by sorted centre."""
    scaled = _scaled_persisted(spark, tables_dir)
    return clustering.kmeans_clusters(scaled, fit_kmeans(scaled, features.MEASUREMENTS, k))


def kmeans_centres(spark: SparkSession, tables_dir: str, k: int = 3, csv_dir: str | None = None) -> DataFrame:
    """Centres, sizes and inertia of a k-means fit; the centres are also written as CSV."""
    fit = fit_kmeans(_scaled_persisted(spark, tables_dir), features.MEASUREMENTS, k)
    centres = clustering.kmeans_centres(spark, fit)
    target = csv_dir or scratch_path(spark, "kmeans-centres")
    centres.coalesce(1).write.option("header", True).csv(target)
    return centres


def cluster_scatter(
    spark: SparkSession, tables_dir: str, x_col: str = "petal_length_cm", y_col: str = "petal_width_cm", k: int = 3
) -> DataFrame:
    """Points and centres of a k-means fit on two chosen scaled measurements."""
    scaled = _scaled_persisted(spark, tables_dir)
    fit = fit_kmeans(scaled, features.MEASUREMENTS, k)
    return clustering.cluster_scatter(spark, scaled, fit, x_col, y_col)


def adjusted_rand_index_stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARI between the classes and a fixed three-way cut of scaled petal length."""
    assigned = clustering.stand_in_clusters(scaled_features(spark, tables_dir))
    return adjusted_rand_index(spark, assigned, features.LABEL, "cluster")


def silhouette_stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean silhouette of the fixed three-way cut of scaled petal length."""
    assigned = clustering.stand_in_clusters(scaled_features(spark, tables_dir))
    value, _ = silhouette(assigned, features.MEASUREMENTS, "cluster")
    return spark.createDataFrame([(value,)], "silhouette double")


def approx_silhouette(spark: SparkSession, tables_dir: str, sample_points: int = 10_000, seed: int = 42) -> DataFrame:
    """Silhouette estimated from a seeded sample of distinct points scored against all points.

    The sample has about ``sample_points`` points whatever the table size, so
    the work grows linearly with the data instead of quadratically.
    """
    assigned = clustering.stand_in_clusters(scaled_features(spark, tables_dir))
    value, scored = silhouette(assigned, features.MEASUREMENTS, "cluster", seed=seed, sample_points=sample_points)
    return spark.createDataFrame([(value, scored)], "silhouette double, scored_rows bigint")


def k_sweep(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (2, 3, 4), csv_dir: str | None = None) -> DataFrame:
    """ARI, silhouette and inertia per k; the table is also written as CSV."""
    sweep = clustering.k_sweep(spark, _scaled_persisted(spark, tables_dir), ks)
    target = csv_dir or scratch_path(spark, "k-sweep")
    sweep.coalesce(1).write.option("header", True).csv(target)
    return sweep


def elbow_inertia(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    """Inertia of k-means fits for each k, the numbers behind an elbow chart."""
    return clustering.elbow_inertia(spark, _scaled_persisted(spark, tables_dir), ks)


def clustering_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The k = 2, 3, 4 sweep summarised in one row, written as JSON beside the sweep CSV."""
    target = out_dir or scratch_path(spark, "clustering-report")
    sweep = clustering.k_sweep(spark, _scaled_persisted(spark, tables_dir), (2, 3, 4))
    sweep.coalesce(1).write.option("header", True).csv(f"{target}/sweep")
    report = clustering.clustering_report(spark, sweep)
    report.coalesce(1).write.json(f"{target}/report")
    return report


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred scaled specimens projected on their first two principal components."""
    return clustering.pca_projection(scaled_features(spark, tables_dir))


def pca_variance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of variance explained by the first two principal components."""
    return clustering.pca_variance_ratio(spark, scaled_features(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """k-means segments of warehouse customers on scaled quantity, sales and invoice count."""
    customers = star_a_customer_dim(spark, tables_dir)
    cols = ["customer_total_quantity", "customer_total_sales", "invoice_count"]
    typed = customers.select("CustomerKey", *[F.col(c).cast("double").alias(c) for c in cols])
    scaled = features.scale_features(typed, cols).persist()
    fit = fit_kmeans(scaled, cols, k)
    return fit.assign(scaled).select("CustomerKey", "cluster")


# ------------------------------------------------------------- classification


def _split_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scaled specimens (scaling before the split) divided into training and test rows."""
    tagged = features.with_split(scaled_features(spark, tables_dir)).persist()
    return tagged.where(F.col("split") == "train").drop("split"), tagged.where(F.col("split") == "test").drop("split")


def decision_tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-4 Gini tree trained on the training rows; its prediction for every test row."""
    train, test = _split_frames(spark, tables_dir)
    return classification.tree_predictions(classification.fit_decision_tree(train), test)


def decision_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted decision tree as a node table."""
    train, _ = _split_frames(spark, tables_dir)
    return classification.tree_nodes(spark, classification.fit_decision_tree(train))


def knn_predictions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact k-nearest-neighbour vote for every test row."""
    train, test = _split_frames(spark, tables_dir)
    return classification.knn_predictions(train, test, k=k)


def approx_knn_predictions(spark: SparkSession, tables_dir: str, k: int = 5, probes: int = 2) -> DataFrame:
    """k-NN predictions from an inverted-file approximate search, for very large training sets."""
    train, test = _split_frames(spark, tables_dir)
    return classification.approx_knn_predictions(train, test, k=k, probes=probes)


def macro_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro metrics of a fixed petal-length rule against the true classes."""
    complete = complete_specimens(spark, tables_dir)
    petal = F.col("petal_length_cm")
    rule = F.when(petal < 2.5, "montana").when(petal < 4.8, "palustris").otherwise("sylvestris")
    return macro_metrics(complete.withColumn("prediction", rule), features.LABEL, "prediction")


def classification_comparison(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Decision tree and k-NN test metrics, one row per model, also written as CSV."""
    train, test = _split_frames(spark, tables_dir)
    tree = classification.tree_predictions(classification.fit_decision_tree(train), test)
    knn = classification.knn_predictions(train, test)
    table = classification.compare_models(spark, {"decision_tree": tree, "knn": knn}).checkpoint(eager=True)
    target = csv_dir or scratch_path(spark, "classification-comparison")
    table.coalesce(1).write.option("header", True).csv(target)
    return table


# ------------------------------------------------------------- basket rules


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "baskets")


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket and distinct non-null item."""
    return itemsets.basket_items(_baskets(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.2) -> DataFrame:
    """Every itemset contained in at least ``min_support`` of the baskets."""
    sets, _ = itemsets.frequent_itemsets(_baskets(spark, tables_dir), min_support)
    return sets


def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.2, min_confidence: float = 0.5
) -> DataFrame:
    """Rules with antecedents and consequents of any size from the frequent itemsets."""
    return itemsets.association_rules(_baskets(spark, tables_dir), min_support, min_confidence)


def pair_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.2, min_confidence: float = 0.5) -> DataFrame:
    """Rules between single items only: frequent items, frequent pairs, both directions."""
    return itemsets.pair_rules(_baskets(spark, tables_dir), min_support, min_confidence)


def top_rules(spark: SparkSession, tables_dir: str, n: int = 5, csv_dir: str | None = None) -> DataFrame:
    """The highest-lift rules as text; also written as CSV."""
    top = itemsets.top_rules(association_rules(spark, tables_dir), n).checkpoint(eager=True)
    target = csv_dir or scratch_path(spark, "top-rules")
    top.coalesce(1).write.option("header", True).csv(target)
    return top


def rules_report(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.2,
    min_confidence: float = 0.5,
    n: int = 5,
    json_dir: str | None = None,
) -> DataFrame:
    """One row summarising a rule-mining run; also written as JSON."""
    baskets = _baskets(spark, tables_dir)
    rules = itemsets.association_rules(baskets, min_support, min_confidence).persist()
    found = rules.count()
    shown = itemsets.top_rules(rules, n).count()
    report = spark.createDataFrame(
        [(baskets.count(), float(min_support), float(min_confidence), found, shown)],
        "n_transactions bigint, min_support double, min_confidence double, rules_found bigint, top_rules_count bigint",
    )
    target = json_dir or scratch_path(spark, "rules-report")
    report.coalesce(1).write.json(target)
    return report


def invoice_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per invoice of the cleaned sales lines: its sorted distinct stock codes."""
    lines = star_a_clean_lines(spark, tables_dir)
    return lines.groupBy("invoice_no").agg(F.array_sort(F.collect_set("stock_code")).alias("items"))


def invoice_product_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_confidence: float = 0.3
) -> DataFrame:
    """Rules between products bought on the same invoice, over the whole sales history."""
    return itemsets.association_rules(invoice_baskets(spark, tables_dir), min_support, min_confidence)


def customer_recommendations(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Products each known customer never bought, by the invoice product rules that suggest them most strongly."""
    known = star_a_clean_lines(spark, tables_dir).where("customer_id <> -1")
    return recommending.recommend(known, invoice_product_rules(spark, tables_dir), top)


def product_affinity_by_country(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_confidence: float = 0.3, min_count: int = 5
) -> DataFrame:
    """Invoice product rules mined for each country alone, and how many countries keep the same rule.

    Lines without a country form one of their own.
    """
    lines = star_a_clean_lines(spark, tables_dir)
    # a mark before real names tells them from a missing one, as the mining joins on the group
    group = F.coalesce(F.concat(F.lit("="), "country"), F.lit(""))
    items = lines.select(group.alias("group"), F.col("invoice_no").alias("basket"), F.col("stock_code").alias("item"))
    rules = grouped_itemsets.grouped_rules(grouped_itemsets.grouped_itemsets(items, min_support, min_count), min_confidence)
    country = F.when(F.col("group") != "", F.expr("substring(group, 2)"))
    return rules.select(
        country.alias("country"), "antecedents", "consequents", "support", "confidence", "lift", F.col("groups").alias("markets")
    )


# ------------------------------------------------------------------ streaming

EXTRACT_FILES = "invoice_lines*.parquet"


def _stream_setup(spark: SparkSession, tables_dir: str, out_root: str | None, purpose: str):
    paths = streams.StreamPaths(out_root or scratch_path(spark, purpose))
    return paths, streams.read_extract_stream(spark, tables_dir, EXTRACT_FILES)


def stream_net_sales_by_country_quarter(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Running net sales per country and quarter, fed by the extract as a stream.

    Runs until every file present has been read, then returns the totals.
    Restarting with the same ``out_root`` resumes from the checkpoint.
    """
    paths, source = _stream_setup(spark, tables_dir, out_root, "stream-country-quarter")
    streams.run_to_completion(
        streams.start_quarantine(source, paths), streams.net_sales_by_country_quarter_stream(source, paths)
    )
    return streams.net_sales_by_country_quarter_report(spark, paths)


def stream_return_rate_by_category(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Running units sold, units returned and return rate per category, fed by the extract as a stream."""
    paths, source = _stream_setup(spark, tables_dir, out_root, "stream-return-rate")
    streams.run_to_completion(
        streams.start_quarantine(source, paths), streams.return_rate_by_category_stream(source, paths)
    )
    return streams.return_rate_by_category_report(spark, paths)


def stream_daily_sales(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Running daily lines, invoices, units, net sales and returns, late lines added to their own day."""
    paths, source = _stream_setup(spark, tables_dir, out_root, "stream-daily-sales")
    streams.run_to_completion(streams.start_quarantine(source, paths), streams.daily_sales_stream(source, paths))
    return streams.daily_sales_report(spark, paths)


def stream_fact_append(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Append the extract, as it arrives, to a returns-aware fact whose dimensions grow with it.

    Returns one row count per appended table once every file present is read.
    """
    paths, source = _stream_setup(spark, tables_dir, out_root, "stream-fact-append")
    streams.run_to_completion(fact_append.start_fact_append(source, paths))
    tables = {name: fact_append.read_appended(spark, paths, name) for name in fact_append.TABLES}
    counts = [(name, 0 if df is None else df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stream_hourly_sales_watermarked(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, delay: str = "2 hours"
) -> DataFrame:
    """Closed hourly windows of net sales; lines behind the watermark go to the late folder."""
    paths, source = _stream_setup(spark, tables_dir, out_root, "stream-hourly")
    streams.run_to_completion(streams.start_hourly_watermarked(source, paths, delay))
    return streams.hourly_sales_report(spark, paths, delay)


# ------------------------------------------------- approximations, generators


def approx_feature_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of every raw measurement, for tables too large to sort."""
    return approx_quartiles(read_table(spark, tables_dir, "measurements"), features.MEASUREMENTS, accuracy)


def generate_specimens(spark: SparkSession, tables_dir: str, rows: int | None = None, seed: int = 42) -> DataFrame:
    """A synthetic specimen table shaped like the real one.

    Per-class means and deviations are estimated from the complete specimens;
    the class sizes follow the real ones, scaled to ``rows`` when given.
    """
    complete = complete_specimens(spark, tables_dir)
    cols = list(features.MEASUREMENTS)
    stats = complete.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"s_{c}") for c in cols],
    ).collect()
    stats.sort(key=lambda r: r["class"])
    ends = list(accumulate(r["n"] for r in stats))
    if rows is not None and ends:
        ends = [rows * end // ends[-1] for end in ends]
    sizes = [end - start for start, end in zip([0, *ends], ends)]
    specs = [
        generate.ClassSpec(
            r["class"],
            tuple(float(r[f"m_{c}"]) for c in cols),
            tuple(float(r[f"s_{c}"]) for c in cols),
            size,
        )
        for r, size in zip(stats, sizes)
    ]
    return generate.generate_specimens(spark, specs, cols, seed)


def generate_baskets(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Synthetic baskets shaped like the real ones.

    The item pool is the set of items seen, the basket count that of the
    source (or ``n``), and the three most frequent item pairs are added as
    groups with their observed support as probability.
    """
    baskets = _baskets(spark, tables_dir)
    rows = itemsets.basket_items(baskets)
    pool = sorted(r["item"] for r in rows.select("item").distinct().limit(100_001).collect())
    if len(pool) > 100_000:
        raise ValueError("item pool too large to generate from")
    pairs = itemsets.pair_rules(baskets, 0.0, 0.0)
    top = (
        pairs.where(F.col("antecedents")[0] < F.col("consequents")[0])
        .orderBy(F.desc("support"), "antecedents", "consequents")
        .limit(3)
        .collect()
    )
    groups = [((r["antecedents"][0], r["consequents"][0]), float(r["support"])) for r in top]
    count = baskets.count() if n is None else n
    return generate.generate_baskets(spark, count, pool, groups, 3, min(8, len(pool)), seed)
