"""Retail warehousing and data mining as Spark DataFrame jobs.

Subpackages:
  sources    - reading raw extracts and source tables, generators, sinks
  functions  - Column expressions for parsing, calendars, categories, money
  operators  - reusable distributed building blocks (dense keys, modes,
               quantiles, blocked pair kernels, k-means, trees, itemsets)
  plans      - the warehouse loads, OLAP reports and mining flows
  streaming  - Structured Streaming versions of the sales reports
  jobs       - one runnable job per report, reading a folder of tables
"""

__version__ = "0.1.0"
