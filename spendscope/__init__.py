"""spendscope: a Spark review engine for published budget-and-spend returns.

It reads landed yearly files whose headers drift, turns their money text into a
typed ledger with source lineage, reports on data quality, compares every
record with its peer group (exact percentiles and z-scores) and applies
explainable rules to produce a ranked review queue. Flags point to where a
person should look first; they are not findings of wrongdoing.
"""
