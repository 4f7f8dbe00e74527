"""panelcraft: panel-data analytics on Spark.

Panel data are measures reported per entity and period, such as monthly milk
output per state. The library cleans published statistical extracts, aligns
several series on a shared grain, rolls months up to years, computes
year-over-year change, trailing totals and baseline indexes, scores entities
against their peers, and checks results with data-quality rules. Every
operator is a DataFrame -> DataFrame function that takes column names as
arguments, so it composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
