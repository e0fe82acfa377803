"""parity: data reconciliation and data-quality checks on Spark.

Given a source and a target dataset, parity answers five questions with lazy
DataFrame-in / DataFrame-out operators:

1. Do the two sides hold the same data (counts, keys, NULLs, cells, checksums)?
2. Was the target derived from the source as a declared column mapping says?
3. Do the two sides have the same schema?
4. Does a dataset meet a list of quality rules, and what does it look like?
5. How have those verdicts moved over past runs?

Subpackages:
    functions  column-expression helpers (equality, hashing, labels, types)
    sources    dataset readers and the evidence / history / sample sinks
    operators  the checks themselves, each returning a DataFrame
    plans      check jobs, the suite runner and the named-query catalog
    streaming  Structured Streaming intake and monitors
"""

__version__ = "0.1.0"
