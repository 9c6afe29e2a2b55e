"""qualnet: multi-site data-quality post-processing on Spark.

Each contributing site has its clinical data checked every data cycle. The
checker leaves one result table per check type; this library turns those
tables into dashboard-ready tables (totals, proportions, cycle change,
seasonal heuristics, anomaly flags), per-site thresholds and violation
lists, masked site identifiers, cross-site summaries and report tables.
It also carries cohort utilities (de-identification, lookback windows) and
concept-set expansion over a vocabulary.

Every operator is a function from DataFrames to DataFrames built on Spark
SQL built-ins, so the work stays lazy, distributed and inside whole-stage
codegen. Jobs in :mod:`qualnet.plans` read whole tables from a folder and
assemble the operators.
"""

from qualnet.config import CycleConfig

__all__ = ["CycleConfig"]
