"""martcube: a retail data warehouse and OLAP toolkit on Spark DataFrames.

Layers: raw sources -> integrated layer (validated, with a quarantine) ->
star schema (five dimensions, two facts) -> stored aggregates -> questions,
reports and time-hierarchy analyses.
"""

__version__ = "0.1.0"
