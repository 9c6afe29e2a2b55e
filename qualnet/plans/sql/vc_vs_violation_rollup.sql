with g as (select site, table_application, measurement_column, check_type, check_name, total_denom_ct, accepted_value, tot_ct, tot_prop from (select site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, accepted_value,
  sum(total_viol_ct) tot_ct, sum(case when total_denom_ct = 0 then 0 else total_viol_ct::double / total_denom_ct end) tot_prop
from vc_output where check_type = 'vs'
group by site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, accepted_value) a
  union all select site, table_application, measurement_column, check_type, check_name, total_denom_ct, accepted_value, tot_ct, tot_prop from (select site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, total_concept_ct,
  accepted_value, sum(total_viol_ct) tot_ct, sum(total_viol_ct::double / nullif(total_denom_ct, 0)) tot_prop,
  sum(total_viol_concept_ct) tot_dist_concept_ct, sum(total_viol_concept_ct)::double / nullif(total_concept_ct, 0) tot_dist_concept_prop
from vc_output where check_type = 'vc'
group by site, table_application, measurement_column, vocabulary_id, check_type, check_name, total_denom_ct, total_concept_ct, accepted_value) b)
select site, table_application, measurement_column, check_type, check_name, total_denom_ct,
  case when count(*) = count(tot_ct) then sum(tot_ct) end tot_ct, case when count(*) = count(tot_prop) then sum(tot_prop) end tot_prop,
  check_name || '_rows' check_name_app
from g where not accepted_value group by site, table_application, measurement_column, check_type, check_name, total_denom_ct
