"""arenastat: a Spark-native match-statistics lakehouse.

Raw, versioned JSON documents about matches, timelines, players and static
catalogs are landed with content-hash versioning and an observation ledger,
strictly typed, quarantined when malformed, normalised into keyed tables,
aggregated into additive cohort counters, validated and published as an
immutable snapshot, and served as rates, thresholds and per-group top-N
tables.  Every step is a DataFrame job; no Python UDF runs in a hot path.
"""

__version__ = "0.1.0"
