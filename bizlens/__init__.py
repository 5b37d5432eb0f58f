"""bizlens: Spark-native analytics over small-business spreadsheet exports and ledgers.

Every job is a function that takes DataFrames (or a folder of parquet tables) and
returns a DataFrame.  All work is expressed with Spark SQL / DataFrame operators so the
same code runs on a laptop and on a cluster; Python runs only inside Arrow-batched
pandas functions where built-in expressions cannot express the logic.
"""

__version__ = "0.1.0"
