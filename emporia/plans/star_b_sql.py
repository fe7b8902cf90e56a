"""The returns-aware star and its reports written as plain SQL (DuckDB dialect).

A second, independent statement of the rules in ``star_b`` and the
returns-aware reports of ``olap``; the test suite compares both. They read a
view named ``invoice_lines``.
"""

STAR_B_CTES = r"""
WITH keyed AS (
  SELECT *,
    regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q_txt,
    regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS p_txt
  FROM invoice_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(q_txt, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(q_txt, '^(-?[0-9]+)', 1) AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(p_txt, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(p_txt AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM keyed
), judged AS (
  SELECT *,
    CASE WHEN quantity IS NOT NULL AND qty IS NULL THEN 'bad_quantity'
         WHEN unit_price IS NOT NULL AND price IS NULL THEN 'bad_price'
         WHEN invoice_date IS NOT NULL AND ts IS NULL THEN 'bad_date' END AS reason
  FROM parsed
), lines AS (
  SELECT line_no,
    regexp_replace(invoice_no, '^\s+|\s+$', '', 'g') AS invoice_no,
    regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
    COALESCE(regexp_replace(description, '^\s+|\s+$', '', 'g'), 'Unknown') AS description,
    qty AS quantity,
    ts AS invoice_ts,
    price AS unit_price,
    customer_id,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country,
    CASE WHEN qty < 0 THEN 1 ELSE 0 END AS is_return,
    CAST(qty * price AS DECIMAL(18,4)) AS sales_amount,
    CAST(abs(qty * price) AS DECIMAL(18,4)) AS sales_amount_abs
  FROM judged WHERE reason IS NULL
), date_dim AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
    d AS full_date,
    CAST(day(d) AS INTEGER) AS day,
    CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%B') AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(year(d) AS INTEGER) AS year,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    CAST(isodow(d) AS INTEGER) AS day_of_week,
    CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT min(CAST(invoice_ts AS DATE)) AS lo, max(CAST(invoice_ts AS DATE)) AS hi
          FROM lines WHERE invoice_ts IS NOT NULL)
    WHERE lo IS NOT NULL
  )
), geography_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY country) AS BIGINT) AS geography_key,
    country, CAST(NULL AS VARCHAR) AS region
  FROM (SELECT DISTINCT country FROM lines WHERE country IS NOT NULL)
), customer_country AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country,
      row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM (SELECT customer_id, country, count(*) AS n FROM lines
          WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY customer_id, country)
  ) WHERE rn = 1
), customer_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY ids.customer_id) AS BIGINT) AS customer_key,
    ids.customer_id,
    CAST(NULL AS VARCHAR) AS customer_name,
    CAST(NULL AS VARCHAR) AS gender,
    CAST(NULL AS INTEGER) AS birth_year,
    g.geography_key,
    CAST(NULL AS INTEGER) AS customer_since_date_key,
    'Retail' AS segment
  FROM (SELECT DISTINCT customer_id FROM lines WHERE customer_id IS NOT NULL) ids
  LEFT JOIN customer_country cc ON cc.customer_id = ids.customer_id
  LEFT JOIN geography_dim g ON g.country = cc.country
  UNION ALL
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), 'Anonymous', CAST(NULL AS VARCHAR),
    CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), 'Retail'
), product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS product_key,
    stock_code, description,
    CASE WHEN contains(lower(description), 'mug') THEN 'Mugs'
         WHEN contains(lower(description), 'bag') THEN 'Bags'
         WHEN contains(lower(description), 'card') THEN 'Cards'
         WHEN contains(lower(description), 'candle') THEN 'Candles'
         ELSE 'Other' END AS category,
    CAST(NULL AS VARCHAR) AS subcategory,
    'each' AS unit_of_measure,
    CAST(NULL AS INTEGER) AS first_sale_date_key,
    1 AS is_active
  FROM (SELECT stock_code, description, min(line_no) AS first_line FROM lines
        GROUP BY stock_code, description)
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY l.line_no) AS BIGINT) AS fact_sales_key,
    CAST(year(l.invoice_ts) * 10000 + month(l.invoice_ts) * 100 + day(l.invoice_ts) AS INTEGER) AS date_key,
    lp.product_key,
    COALESCE(c.customer_key, 0) AS customer_key,
    g.geography_key,
    l.invoice_no, l.quantity, l.unit_price, l.sales_amount, l.sales_amount_abs, l.is_return
  FROM lines l
  JOIN (SELECT stock_code, max(product_key) AS product_key FROM product_dim GROUP BY stock_code) lp
    ON lp.stock_code = l.stock_code
  JOIN geography_dim g ON g.country = l.country
  LEFT JOIN customer_dim c ON c.customer_id = l.customer_id AND c.customer_key <> 0
  WHERE l.invoice_ts IS NOT NULL AND l.country IS NOT NULL
)
"""

STAR_B_CLEAN_LINES_SQL = STAR_B_CTES + "SELECT * FROM lines"

STAR_B_DATE_DIM_SQL = STAR_B_CTES + "SELECT * FROM date_dim"

STAR_B_GEOGRAPHY_DIM_SQL = STAR_B_CTES + "SELECT * FROM geography_dim"

STAR_B_CUSTOMER_DIM_SQL = STAR_B_CTES + "SELECT * FROM customer_dim"

STAR_B_PRODUCT_DIM_SQL = STAR_B_CTES + "SELECT * FROM product_dim"

# The fact without its load time, which is the time of each run.
STAR_B_SALES_FACT_WITHOUT_LOAD_TIME_SQL = STAR_B_CTES + "SELECT * FROM fact"

STAR_B_ETL_SQL = (
    STAR_B_CTES
    + """SELECT 'DimDate' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
UNION ALL SELECT 'DimGeography', CAST(count(*) AS BIGINT) FROM geography_dim
UNION ALL SELECT 'DimProduct', CAST(count(*) AS BIGINT) FROM product_dim
UNION ALL SELECT 'DimCustomer', CAST(count(*) AS BIGINT) FROM customer_dim
UNION ALL SELECT 'FactSales', CAST(count(*) AS BIGINT) FROM fact"""
)

FACT_QUALITY_COUNTS_SQL = (
    STAR_B_CTES
    + """SELECT
  CAST(count(*) FILTER (WHERE sales_amount <> CAST(quantity * unit_price AS DECIMAL(18,4))) AS BIGINT) AS amount_consistency,
  CAST(count(*) FILTER (WHERE date_key IS NULL OR product_key IS NULL OR customer_key IS NULL
                          OR geography_key IS NULL) AS BIGINT) AS null_fks,
  CAST(count(*) FILTER (WHERE (quantity < 0 AND is_return = 0) OR (quantity > 0 AND is_return = 1)) AS BIGINT)
    AS return_flag
FROM fact"""
)

CATEGORY_SALES_BY_QUARTER_SQL = (
    STAR_B_CTES
    + """SELECT d.year, d.quarter, p.category, CAST(round(sum(f.sales_amount), 2) AS DOUBLE) AS total_sales
FROM fact f JOIN date_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_key = p.product_key
WHERE f.is_return = 0
GROUP BY d.year, d.quarter, p.category ORDER BY d.year, d.quarter, p.category"""
)

RETURN_RATE_BY_CATEGORY_SQL = (
    STAR_B_CTES
    + """SELECT category, units_returned, units_sold,
  CASE WHEN units_sold <> 0
       THEN CAST(round(CAST(units_returned AS DECIMAL(38,6)) / units_sold, 4) AS DOUBLE) END AS return_rate
FROM (
  SELECT p.category,
    CAST(COALESCE(sum(CASE WHEN f.is_return = 1 THEN -f.quantity END), 0) AS BIGINT) AS units_returned,
    CAST(COALESCE(sum(CASE WHEN f.is_return = 0 THEN f.quantity END), 0) AS BIGINT) AS units_sold
  FROM fact f JOIN product_dim p ON f.product_key = p.product_key
  GROUP BY p.category
) ORDER BY return_rate DESC NULLS LAST, category"""
)

NET_SALES_BY_GEOGRAPHY_SQL = (
    STAR_B_CTES
    + """SELECT g.country, d.year, d.quarter, CAST(round(sum(f.sales_amount), 2) AS DOUBLE) AS net_sales
FROM fact f JOIN date_dim d ON f.date_key = d.date_key JOIN geography_dim g ON f.geography_key = g.geography_key
GROUP BY g.country, d.year, d.quarter ORDER BY g.country, d.year, d.quarter LIMIT 20"""
)

# Running totals a stream keeps: the same groups without the limit, with line counts.
NET_SALES_BY_COUNTRY_QUARTER_ALL_SQL = (
    STAR_B_CTES
    + """SELECT country, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(quarter(invoice_ts) AS INTEGER) AS quarter,
  CAST(round(sum(sales_amount), 2) AS DOUBLE) AS net_sales, CAST(count(*) AS BIGINT) AS lines
FROM lines WHERE country IS NOT NULL AND invoice_ts IS NOT NULL
GROUP BY 1, 2, 3"""
)

RETURN_RATE_BY_LINE_CATEGORY_SQL = (
    STAR_B_CTES
    + """SELECT category, units_returned, units_sold,
  CASE WHEN units_sold <> 0
       THEN CAST(round(CAST(units_returned AS DECIMAL(38,6)) / units_sold, 4) AS DOUBLE) END AS return_rate
FROM (
  SELECT CASE WHEN contains(lower(description), 'mug') THEN 'Mugs'
              WHEN contains(lower(description), 'bag') THEN 'Bags'
              WHEN contains(lower(description), 'card') THEN 'Cards'
              WHEN contains(lower(description), 'candle') THEN 'Candles'
              ELSE 'Other' END AS category,
    CAST(COALESCE(sum(CASE WHEN is_return = 1 THEN -quantity END), 0) AS BIGINT) AS units_returned,
    CAST(COALESCE(sum(CASE WHEN is_return = 0 THEN quantity END), 0) AS BIGINT) AS units_sold
  FROM lines GROUP BY 1
)"""
)

DAILY_SALES_SQL = (
    STAR_B_CTES
    + """SELECT CAST(invoice_ts AS DATE) AS sales_date,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
  CAST(sum(quantity) AS BIGINT) AS units,
  CAST(round(sum(sales_amount), 2) AS DOUBLE) AS net_sales,
  CAST(count(*) FILTER (WHERE is_return = 1) AS BIGINT) AS returns
FROM lines WHERE invoice_ts IS NOT NULL GROUP BY 1"""
)
