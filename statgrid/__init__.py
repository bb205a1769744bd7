"""statgrid: Spark-native analytics over collections of published statistical tables.

Raw published CSV files (with preambles, buried headers, footers and grouped
numbers) are cleaned into a canonical long table of provider cells plus a
searchable catalogue; questions are parsed into years, provider names and
topics; catalogue entries are ranked, rows are fetched with tiered name
matching, reshaped, profiled and correlated; service logs (query timings,
result cache, feedback) are rolled up in batch or with Structured Streaming.

Everything is expressed with DataFrames and built-in Spark SQL expressions so
that Catalyst plans it and whole-stage code generation runs it.
"""

__version__ = "0.1.0"
