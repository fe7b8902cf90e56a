"""Feature preparation written as plain SQL (DuckDB dialect).

A second statement of the rules in ``features``, over views named
``measurements`` and ``species``; the test suite compares both. Quartiles use
explicit positions p * (n - 1) and linear interpolation between neighbours.
"""

_M = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")


def _scaled_select() -> str:
    parts = []
    for c in _M:
        parts.append(f"CASE WHEN b.hi_{c} = b.lo_{c} THEN 0.0 ELSE (c.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) END AS {c}")
    return ",\n    ".join(parts)


def _bounds_select() -> str:
    return ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _M)


def _long_union(source: str) -> str:
    return "\n  UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM {source}" for c in _M)


FEATURES_CTES = f"""
WITH labelled AS (
  SELECT m.specimen_id AS id, m.sepal_length_cm, m.sepal_width_cm, m.petal_length_cm, m.petal_width_cm,
         s.species_name AS class
  FROM measurements m LEFT JOIN species s ON s.species_id = m.species_id
), complete AS (
  SELECT * FROM labelled
  WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _M)} AND class IS NOT NULL
), bounds AS (
  SELECT {_bounds_select()} FROM complete
), scaled AS (
  SELECT c.id,
    {_scaled_select()},
    c.class
  FROM complete c, bounds b
), scaled_long AS (
  {_long_union("scaled")}
), ranked AS (
  SELECT feature, value,
    row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS r,
    count(*) OVER (PARTITION BY feature) AS n
  FROM scaled_long
), probs AS (
  SELECT unnest([0.25, 0.5, 0.75]) AS p
), targets AS (
  SELECT DISTINCT feature, n, p, p * (n - 1) AS pos,
    CAST(floor(p * (n - 1)) AS BIGINT) AS lo, CAST(ceil(p * (n - 1)) AS BIGINT) AS hi
  FROM ranked, probs
), quartiles AS (
  SELECT t.feature, t.p,
    max(CASE WHEN r.r = t.lo THEN r.value END)
      + (t.pos - t.lo) * (max(CASE WHEN r.r = t.hi THEN r.value END) - max(CASE WHEN r.r = t.lo THEN r.value END)) AS q
  FROM targets t JOIN ranked r ON r.feature = t.feature AND (r.r = t.lo OR r.r = t.hi)
  GROUP BY t.feature, t.p, t.pos, t.lo
), fences AS (
  SELECT feature,
    max(CASE WHEN p = 0.25 THEN q END) AS q1,
    max(CASE WHEN p = 0.5 THEN q END) AS median,
    max(CASE WHEN p = 0.75 THEN q END) AS q3
  FROM quartiles GROUP BY feature
), fenced AS (
  SELECT feature, q1, median, q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM fences
)
"""

LABELLED_FEATURES_SQL = FEATURES_CTES + "SELECT * FROM labelled"

COMPLETE_SPECIMENS_SQL = FEATURES_CTES + "SELECT * FROM complete"

FEATURE_MISSING_COUNTS_SQL = FEATURES_CTES + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _M else "")
    + ") AS BIGINT) AS missing FROM labelled"
    for c in ("id", *_M, "class")
)

CLASS_DISTRIBUTION_SQL = FEATURES_CTES + "SELECT class, CAST(count(*) AS BIGINT) AS n FROM complete GROUP BY class"

SCALED_FEATURES_SQL = FEATURES_CTES + "SELECT * FROM scaled"

FEATURE_RANGES_SQL = FEATURES_CTES + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, round_even(min({c}), 3) AS min_value, round_even(max({c}), 3) AS max_value FROM scaled"
    for c in _M
)

SPECIES_ONE_HOT_SQL = (
    FEATURES_CTES
    + """SELECT id,
  CAST(class = 'montana' AS DOUBLE) AS class_montana,
  CAST(class = 'palustris' AS DOUBLE) AS class_palustris,
  CAST(class = 'sylvestris' AS DOUBLE) AS class_sylvestris
FROM complete"""
)

FEATURE_SUMMARY_STATS_SQL = (
    FEATURES_CTES
    + """SELECT s.feature, CAST(count(*) AS BIGINT) AS count, avg(s.value) AS mean, stddev_samp(s.value) AS std,
  min(s.value) AS min, f.q1 AS q25, f.median AS q50, f.q3 AS q75, max(s.value) AS max
FROM scaled_long s JOIN fences f ON f.feature = s.feature
GROUP BY s.feature, f.q1, f.median, f.q3"""
)

FEATURE_CORRELATION_SQL = FEATURES_CTES + "\nUNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN var_samp({a}) = 0 OR var_samp({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS correlation FROM complete"
    for a in _M
    for b in _M
)

IQR_OUTLIER_COUNTS_SQL = (
    FEATURES_CTES
    + """SELECT f.feature, f.q1, f.q3, f.lower_fence, f.upper_fence,
  CAST(count(*) FILTER (WHERE s.value < f.lower_fence OR s.value > f.upper_fence) AS BIGINT) AS outliers
FROM fenced f JOIN scaled_long s ON s.feature = f.feature
GROUP BY f.feature, f.q1, f.q3, f.lower_fence, f.upper_fence"""
)

BOX_STATISTICS_SQL = (
    FEATURES_CTES
    + """SELECT f.feature, f.q1, f.median, f.q3,
  min(s.value) FILTER (WHERE s.value >= f.lower_fence) AS whisker_low,
  max(s.value) FILTER (WHERE s.value <= f.upper_fence) AS whisker_high
FROM fenced f JOIN scaled_long s ON s.feature = f.feature
GROUP BY f.feature, f.q1, f.median, f.q3"""
)


def _pair_cells() -> str:
    def bin_expr(c: str) -> str:
        return (
            f"CASE WHEN b.hi_{c} = b.lo_{c} THEN 1 ELSE least(CAST(floor((c.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) * 10) AS INTEGER) + 1, 10) END"
        )

    parts = []
    for i, a in enumerate(_M):
        for b in _M[i:]:
            parts.append(
                f"SELECT c.class, '{a}' AS feature_x, '{b}' AS feature_y, {bin_expr(a)} AS bin_x, {bin_expr(b)} AS bin_y "
                "FROM complete c, bounds b"
            )
    return "\n  UNION ALL ".join(parts)


PAIRPLOT_BINS_SQL = (
    FEATURES_CTES
    + f""", cells AS (
  {_pair_cells()}
)
SELECT class, feature_x, feature_y, bin_x, bin_y, CAST(count(*) AS BIGINT) AS n
FROM cells GROUP BY ALL"""
)

MACRO_METRICS_STAND_IN_SQL = (
    FEATURES_CTES
    + """, predicted AS (
  SELECT class AS truth,
    CASE WHEN petal_length_cm < 2.5 THEN 'montana' WHEN petal_length_cm < 4.8 THEN 'palustris'
         ELSE 'sylvestris' END AS pred
  FROM complete
), labels AS (
  SELECT truth AS label FROM predicted UNION SELECT pred FROM predicted
), per_label AS (
  SELECT l.label,
    count(*) FILTER (WHERE p.truth = l.label AND p.pred = l.label) AS tp,
    count(*) FILTER (WHERE p.pred = l.label) AS predicted,
    count(*) FILTER (WHERE p.truth = l.label) AS actual
  FROM labels l, predicted p GROUP BY l.label
), scores AS (
  SELECT label,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS prec,
    CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS rec
  FROM per_label
)
SELECT (SELECT avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) FROM predicted) AS accuracy,
  avg(prec) AS precision, avg(rec) AS recall,
  avg(CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END) AS f1
FROM scores"""
)

ADJUSTED_RAND_INDEX_STAND_IN_SQL = (
    FEATURES_CTES
    + """, labelled_clusters AS (
  SELECT class, CASE WHEN petal_length_cm < 1.0 / 3 THEN 0 WHEN petal_length_cm < 2.0 / 3 THEN 1 ELSE 2 END AS cluster
  FROM scaled
), cells AS (SELECT count(*) AS m FROM labelled_clusters GROUP BY class, cluster),
classes AS (SELECT count(*) AS m FROM labelled_clusters GROUP BY class),
clusters AS (SELECT count(*) AS m FROM labelled_clusters GROUP BY cluster),
sums AS (
  SELECT (SELECT sum(m * (m - 1) / 2.0) FROM cells) AS i,
         (SELECT sum(m * (m - 1) / 2.0) FROM classes) AS a,
         (SELECT sum(m * (m - 1) / 2.0) FROM clusters) AS b,
         (SELECT count(*) * (count(*) - 1) / 2.0 FROM labelled_clusters) AS pairs
), e AS (SELECT i, a, b, a * b / pairs AS expected FROM sums)
SELECT CASE WHEN (a + b) / 2 - expected = 0 THEN 1.0 ELSE (i - expected) / ((a + b) / 2 - expected) END AS ari FROM e"""
)
