"""ambulo: a PySpark library that turns raw delimited encounter files into an
analytics warehouse.

Layers:

* bronze  - delivered lines landed as untyped text with lineage
  (:mod:`ambulo.sources.landing`, :mod:`ambulo.operators.bronze`)
* silver  - cleaned, typed, validated and de-duplicated rows
  (:mod:`ambulo.operators.silver`)
* gold    - a star schema with stable keys and daily summaries
  (:mod:`ambulo.operators.dimensions`, :mod:`ambulo.operators.facts`)

Every operator is a plain function from DataFrames to DataFrames built from
Spark's own column expressions; :mod:`ambulo.plans` wires them into jobs that
read tables, and :mod:`ambulo.streaming` runs the same work as Structured
Streaming queries.
"""

__version__ = "0.1.0"
