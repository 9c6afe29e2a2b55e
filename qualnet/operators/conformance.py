"""Value-set (vs) and vocabulary (vc) conformance proportions and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import na_sum, ratio, with_app

GROUP = ["site", "table_application", "measurement_column", "vocabulary_id",
         "check_type", "check_name", "total_denom_ct"]
ROLLUP = ["site", "table_application", "measurement_column", "check_type",
          "check_name", "total_denom_ct"]


def value_set_props(vc_output: DataFrame, check_type: str = "vs") -> DataFrame:
    """Summed violations and violation proportions per vocabulary and flag.

    The per-row proportion is violations / denominator, 0 when the
    denominator is 0. A NULL vocabulary is one group.
    """
    rows = vc_output.filter(F.col("check_type") == check_type)
    prop = F.when(F.col("total_denom_ct") == 0, F.lit(0.0)).otherwise(
        ratio("total_viol_ct", "total_denom_ct"))
    return (rows.groupBy(*GROUP, "accepted_value")
            .agg(F.sum("total_viol_ct").alias("tot_ct"), F.sum(prop).alias("tot_prop")))


def vocabulary_props(vc_output: DataFrame, check_type: str = "vc") -> DataFrame:
    """As :func:`value_set_props`, plus distinct violating concepts and their share.

    Here a zero denominator gives a NULL proportion, which the sum skips.
    """
    rows = vc_output.filter(F.col("check_type") == check_type)
    out = (rows.groupBy(*GROUP, "total_concept_ct", "accepted_value")
           .agg(F.sum("total_viol_ct").alias("tot_ct"),
                F.sum(ratio("total_viol_ct", "total_denom_ct")).alias("tot_prop"),
                F.sum("total_viol_concept_ct").alias("tot_dist_concept_ct")))
    return out.withColumn("tot_dist_concept_prop", ratio("tot_dist_concept_ct", "total_concept_ct"))


def violation_rollup(props: DataFrame) -> DataFrame:
    """Per check, violations over the non-accepted values; NULL if any part is NULL."""
    viol = props.filter(~F.col("accepted_value"))
    out = viol.groupBy(*ROLLUP).agg(na_sum("tot_ct").alias("tot_ct"),
                                    na_sum("tot_prop").alias("tot_prop"))
    return with_app(out, "_rows")
