select site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, accepted_value,
  sum(total_viol_ct) tot_ct, sum(case when total_denom_ct = 0 then 0 else total_viol_ct::double / total_denom_ct end) tot_prop
from vc_output where check_type = 'vs'
group by site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, accepted_value
