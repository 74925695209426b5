"""touchline: football club, player, game and transfer analytics on Spark DataFrames.

Subpackages:
  functions  - native column expressions (text rules, parsing, dates)
  operators  - reusable DataFrame operators (ranking, pairs, containment)
  sources    - feeds in row order, Parquet tables, CSV and JSON
  plans      - the analytics, loads and change sets, as DataFrame functions
  streaming  - incremental loads and running totals with Structured Streaming
  jobs       - runnable (spark, data_folder) -> DataFrame entry points
"""

__version__ = "0.1.0"
