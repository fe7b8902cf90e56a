"""The sales-only star and its reports written as plain SQL (DuckDB dialect).

These statements state the same rules as the DataFrame plans in
``star_a`` and ``olap`` in a second, independent form. The test suite runs
them in DuckDB over the same tables and compares the results. They read a
view named ``invoice_lines`` and use the default anchor 2025-08-12.
"""

# Cleaning, rejection reasons, the trailing-year window, the three dimensions
# and the fact, as common table expressions shared by the statements below.
STAR_A_CTES = r"""
WITH raw_txt AS (
  SELECT *,
    regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q_txt,
    regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS p_txt
  FROM invoice_lines
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts,
    COALESCE(CASE WHEN regexp_full_match(q_txt, '-?[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(regexp_extract(q_txt, '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS qty,
    COALESCE(CASE WHEN regexp_full_match(p_txt, '-?[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(p_txt AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS price
  FROM raw_txt
), judged AS (
  SELECT *,
    CASE WHEN invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL
              OR unit_price IS NULL OR invoice_date IS NULL THEN 'missing_field'
         WHEN ts IS NULL THEN 'bad_date'
         WHEN qty < 0 THEN 'negative_quantity'
         WHEN price <= 0 THEN 'nonpositive_price' END AS reason
  FROM parsed
), clean AS (
  SELECT line_no,
    regexp_replace(invoice_no, '^\s+|\s+$', '', 'g') AS invoice_no,
    regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS stock_code,
    regexp_replace(description, '^\s+|\s+$', '', 'g') AS description,
    qty AS quantity,
    ts AS invoice_ts,
    price AS unit_price,
    COALESCE(customer_id, -1) AS customer_id,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country,
    CAST(qty * price AS DECIMAL(18,4)) AS total_sales
  FROM judged WHERE reason IS NULL
), bounds AS (
  SELECT max(invoice_ts) AS newest, min(invoice_ts) AS oldest, count(*) AS total FROM clean
), anchored AS (
  SELECT CASE WHEN newest < TIMESTAMP '2025-08-12 00:00:00' - INTERVAL 30 DAY
              THEN CAST(CAST(newest AS DATE) AS TIMESTAMP)
              ELSE TIMESTAMP '2025-08-12 00:00:00' END AS wend,
         oldest, total
  FROM bounds
), counted AS (
  SELECT wend, wend - INTERVAL 365 DAY AS wstart0, oldest, total,
    (SELECT count(*) FROM clean c
      WHERE c.invoice_ts BETWEEN anchored.wend - INTERVAL 365 DAY AND anchored.wend) AS n_in
  FROM anchored
), win_bounds AS (
  SELECT wend,
    CASE WHEN n_in = 0 THEN CAST(CAST(oldest AS DATE) AS TIMESTAMP) ELSE wstart0 END AS wstart,
    CASE WHEN n_in = 0 THEN total ELSE n_in END AS lines_in_window,
    total, n_in
  FROM counted
), win AS (
  SELECT clean.* FROM clean, win_bounds
  WHERE win_bounds.n_in = 0 OR clean.invoice_ts BETWEEN win_bounds.wstart AND win_bounds.wend
), known AS (
  SELECT * FROM win WHERE customer_id <> -1
), customer_country AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country,
      row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM (SELECT customer_id, country, count(*) AS n FROM known
          WHERE country IS NOT NULL GROUP BY customer_id, country)
  ) WHERE rn = 1
), customer_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY t.customer_id) AS BIGINT) AS CustomerKey,
    t.customer_id AS CustomerIDOriginal,
    cc.country AS Country,
    CAST(t.q AS BIGINT) AS customer_total_quantity,
    CAST(t.s AS DECIMAL(18,4)) AS customer_total_sales,
    CAST(t.inv AS BIGINT) AS invoice_count,
    t.f AS first_purchase_date,
    t.l AS last_purchase_date
  FROM (SELECT customer_id, sum(quantity) AS q, sum(total_sales) AS s,
               count(DISTINCT invoice_no) AS inv, min(invoice_ts) AS f, max(invoice_ts) AS l
        FROM known GROUP BY customer_id) t
  LEFT JOIN customer_country cc ON cc.customer_id = t.customer_id
), product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code, description NULLS LAST) AS BIGINT) AS ProductKey,
    stock_code AS StockCode,
    description AS Description,
    CASE WHEN regexp_matches(upper(description), 'LED|LIGHT|LAMP|ELECTRIC|BATTERY')
         THEN 'Electronics' ELSE 'Other' END AS Category,
    CAST(sum(quantity) AS BIGINT) AS product_total_quantity,
    CAST(sum(total_sales) AS DECIMAL(18,4)) AS product_total_sales,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS distinct_invoices,
    min(invoice_ts) AS first_sale_date,
    max(invoice_ts) AS last_sale_date
  FROM win GROUP BY stock_code, description
), time_dim AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey,
    d AS Date,
    CAST(year(d) AS INTEGER) AS Year,
    CAST(quarter(d) AS INTEGER) AS Quarter,
    CAST(month(d) AS INTEGER) AS Month,
    strftime(d, '%b') AS MonthName,
    CAST(day(d) AS INTEGER) AS Day,
    CAST(isodow(d) AS INTEGER) AS DayOfWeek,
    CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS IsWeekend
  FROM (SELECT DISTINCT CAST(invoice_ts AS DATE) AS d FROM win)
), fact_lines AS (
  SELECT w.line_no,
    w.invoice_no AS InvoiceNo,
    p.ProductKey,
    c.CustomerKey,
    CAST(strftime(w.invoice_ts, '%Y%m%d') AS INTEGER) AS DateKey,
    w.quantity AS Quantity,
    w.unit_price AS UnitPrice,
    w.total_sales AS TotalSales,
    w.country AS Country,
    w.stock_code AS StockCode,
    w.description AS Description
  FROM known w
  JOIN customer_dim c ON w.customer_id = c.CustomerIDOriginal
  JOIN product_dim p ON w.stock_code = p.StockCode AND w.description IS NOT DISTINCT FROM p.Description
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS FactID, * EXCLUDE (line_no)
  FROM fact_lines
)
"""

STAR_A_CLEAN_LINES_SQL = STAR_A_CTES + "SELECT * FROM clean"

INVOICE_LINE_REJECTS_SQL = STAR_A_CTES + "SELECT line_no, reason FROM judged WHERE reason IS NOT NULL"

STAR_A_WINDOW_SQL = (
    STAR_A_CTES
    + "SELECT wstart AS window_start, wend AS window_end, CAST(lines_in_window AS BIGINT) AS lines_in_window, "
    "CAST(total AS BIGINT) AS lines_total FROM win_bounds"
)

STAR_A_CUSTOMER_DIM_SQL = STAR_A_CTES + "SELECT * FROM customer_dim"

STAR_A_PRODUCT_DIM_SQL = STAR_A_CTES + "SELECT * FROM product_dim"

STAR_A_TIME_DIM_SQL = STAR_A_CTES + "SELECT * FROM time_dim"

STAR_A_SALES_FACT_SQL = STAR_A_CTES + "SELECT * EXCLUDE (StockCode, Description) FROM fact"

SALES_BY_COUNTRY_QUARTER_SQL = (
    STAR_A_CTES
    + """SELECT f.Country, t.Year, t.Quarter, CAST(round(sum(f.TotalSales), 2) AS DOUBLE) AS total_sales
FROM fact f JOIN time_dim t ON f.DateKey = t.DateKey
GROUP BY f.Country, t.Year, t.Quarter
ORDER BY total_sales DESC, f.Country NULLS LAST, t.Year, t.Quarter"""
)

COUNTRY_MONTHLY_SALES_SQL = (
    STAR_A_CTES
    + """SELECT t.Year, t.Month, CAST(sum(f.TotalSales) AS DOUBLE) AS monthly_sales
FROM fact f JOIN time_dim t ON f.DateKey = t.DateKey
WHERE f.Country = 'Veloria'
GROUP BY t.Year, t.Month ORDER BY t.Year, t.Month"""
)

SALES_BY_CATEGORY_SQL = (
    STAR_A_CTES
    + """SELECT p.Category AS category, CAST(round(sum(f.TotalSales), 2) AS DOUBLE) AS total_sales
FROM fact f JOIN product_dim p ON f.ProductKey = p.ProductKey
GROUP BY p.Category ORDER BY total_sales DESC, category"""
)

SALES_BY_CATEGORY_FROM_FACT_SQL = (
    STAR_A_CTES
    + """SELECT CASE WHEN regexp_matches(upper(Description), 'LED|LIGHT|LAMP|ELECTRIC|BATTERY')
            THEN 'Electronics' ELSE 'Other' END AS category,
       CAST(round(sum(TotalSales), 2) AS DOUBLE) AS total_sales
FROM fact GROUP BY 1 ORDER BY total_sales DESC, category"""
)

TOP_COUNTRIES_SQL = (
    STAR_A_CTES
    + """SELECT Country, CAST(round(sum(TotalSales), 2) AS DOUBLE) AS total_sales
FROM fact GROUP BY Country ORDER BY total_sales DESC, Country NULLS LAST LIMIT 12"""
)

STAR_A_KEY_COVERAGE_SQL = (
    STAR_A_CTES
    + """SELECT 'CustomerKey' AS key_name,
       CAST(count(*) FILTER (WHERE c.CustomerKey IS NULL) AS BIGINT) AS orphan_rows
FROM fact f LEFT JOIN customer_dim c ON f.CustomerKey = c.CustomerKey
UNION ALL
SELECT 'ProductKey', CAST(count(*) FILTER (WHERE p.ProductKey IS NULL) AS BIGINT)
FROM fact f LEFT JOIN product_dim p ON f.ProductKey = p.ProductKey
UNION ALL
SELECT 'DateKey', CAST(count(*) FILTER (WHERE t.DateKey IS NULL) AS BIGINT)
FROM fact f LEFT JOIN time_dim t ON f.DateKey = t.DateKey"""
)

STAR_A_ETL_SQL = (
    STAR_A_CTES
    + """SELECT (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines) AS raw,
       (SELECT CAST(count(*) AS BIGINT) FROM clean) AS cleaned,
       (SELECT CAST(count(*) AS BIGINT) FROM win) AS last_year,
       (SELECT CAST(count(*) AS BIGINT) FROM customer_dim) AS customers,
       (SELECT CAST(count(*) AS BIGINT) FROM product_dim) AS products,
       (SELECT CAST(count(*) AS BIGINT) FROM time_dim) AS dates,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact"""
)

INVOICE_BASKETS_SQL = (
    STAR_A_CTES
    + """SELECT invoice_no, list_sort(list_distinct(list(stock_code))) AS items
FROM clean GROUP BY invoice_no"""
)
