with st as (select measure, check_name, check_type, max(unmapped_prop) max_val, min(unmapped_prop) min_val,
    quantile_cont(unmapped_prop, 0.25) q1, quantile_cont(unmapped_prop, 0.75) q3, avg(unmapped_prop) mean_val,
    quantile_cont(unmapped_prop, 0.5) median_val from uc_output group by measure, check_name, check_type)
select site, measure, check_name, check_type, unmapped_prop from uc_output
union all select s, measure, check_name, check_type, v from (
  select measure, check_name, check_type, 'max_val' s, max_val v from st union all
  select measure, check_name, check_type, 'min_val', min_val from st union all
  select measure, check_name, check_type, 'q1', q1 from st union all
  select measure, check_name, check_type, 'q3', q3 from st union all
  select measure, check_name, check_type, 'mean_val', mean_val from st union all
  select measure, check_name, check_type, 'median_val', median_val from st) z
