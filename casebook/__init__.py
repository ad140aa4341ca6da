"""casebook: business-table cleaning and analysis on Spark DataFrames.

Layers:

* ``casebook.sources``   declared schemas, table reads, typed text loads, versioned table writes
* ``casebook.functions`` column expressions (text normalisation, calendar labels, exact integer division)
* ``casebook.operators`` reusable table operators (ranking, shares, percentiles, transitions, cleaning, trees)
* ``casebook.plans``     ready-made analyses per business domain, each a lazy DataFrame
* ``casebook.streaming`` incremental jobs that keep result tables current as rows arrive
"""

__version__ = "0.1.0"
