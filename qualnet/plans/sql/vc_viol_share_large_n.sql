with dn as (select distinct site, table_application, measurement_column, check_type, check_name, total_denom_ct from vc_output),
vi as (select site, table_application, measurement_column, check_type, check_name, total_denom_ct, sum(total_viol_ct) v
  from vc_output where not accepted_value group by site, table_application, measurement_column, check_type, check_name, total_denom_ct),
r as (select dn.*, coalesce(vi.v, 0) tot_viol_ct, coalesce(coalesce(vi.v, 0)::double / nullif(dn.total_denom_ct, 0), 0) prop_viol,
    'no violation rows' accepted_value
  from dn left join vi on dn.site is not distinct from vi.site and dn.table_application is not distinct from vi.table_application and dn.measurement_column is not distinct from vi.measurement_column and dn.check_type is not distinct from vi.check_type and dn.check_name is not distinct from vi.check_name and dn.total_denom_ct is not distinct from vi.total_denom_ct),
st as (select table_application, measurement_column, check_type, check_name, max(prop_viol) max_val, min(prop_viol) min_val, quantile_cont(prop_viol, 0.25) q1, quantile_cont(prop_viol, 0.75) q3, avg(prop_viol) mean_val, quantile_cont(prop_viol, 0.5) median_val from r group by table_application, measurement_column, check_type, check_name)
select r.*, st.max_val, st.min_val, st.q1, st.q3, st.mean_val, st.median_val from r join st on r.table_application is not distinct from st.table_application and r.measurement_column is not distinct from st.measurement_column and r.check_type is not distinct from st.check_type and r.check_name is not distinct from st.check_name
