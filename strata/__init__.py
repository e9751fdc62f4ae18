"""strata: batch loading and reporting jobs on Spark DataFrames.

The package rolls viewing logs up into per-user monthly and yearly totals, turns
sectioned host-audit reports into keyed lines, loads CSV records while setting bad
ones aside with a reason, applies table changes (append, replace-by-key, merge,
delete, update), verifies and decrypts Fernet tokens held in a column, and runs
saved SQL jobs from a registry table.

Every job is a function from DataFrames to a DataFrame; reading and writing happen
at the edges (``strata.sources`` and ``strata.sinks``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
