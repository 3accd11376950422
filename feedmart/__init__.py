"""feedmart: restaurant-listing feeds to partitioned analytics tables, on Spark.

The package turns daily feeds of nested restaurant listings into clean,
partitioned tables in three stages:

1. JSON feed pages are flattened into 20-column listing rows and published as one
   tab-separated export per file date (:mod:`feedmart.plans.stages`).
2. Delivered exports are loaded into date partitions of the raw listing table.
3. The raw table is joined to the country dimension, cleaned, classified and written
   as an ORC summary partitioned by file date and country name.

Every stage is a DataFrame plan; column rules live in :mod:`feedmart.functions`,
row-set operators in :mod:`feedmart.operators`, readers and writers in
:mod:`feedmart.sources`, composed loads in :mod:`feedmart.plans` and the
incremental, restartable variants in :mod:`feedmart.streaming`.
"""

__version__ = "0.1.0"
