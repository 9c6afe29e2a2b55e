select site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, total_concept_ct,
  accepted_value, sum(total_viol_ct) tot_ct, sum(total_viol_ct::double / nullif(total_denom_ct, 0)) tot_prop,
  sum(total_viol_concept_ct) tot_dist_concept_ct, sum(total_viol_concept_ct)::double / nullif(total_concept_ct, 0) tot_dist_concept_prop
from vc_output where check_type = 'vc'
group by site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, total_concept_ct, accepted_value
