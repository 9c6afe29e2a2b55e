with dc_rows as (select distinct site, domain, check_name, check_type, database_version, total_ct, total_pt_ct from dc_output),
dc_wide as (select site, domain, check_name, check_type,
    max(case when database_version = 'v58' then total_ct end) r58, max(case when database_version = 'v59' then total_ct end) r59,
    max(case when database_version = 'v58' then total_pt_ct end) p58, max(case when database_version = 'v59' then total_pt_ct end) p59
  from dc_rows group by site, domain, check_name, check_type),
dc_long as (select site, domain, check_name, check_type, 'rows' application, r58 v58, r59 v59 from dc_wide
  union all select site, domain, check_name, check_type, 'person', p58, p59 from dc_wide),
dc_all as (select site, domain, check_name, check_type, application, v58, v59 from dc_long
  union all select 'total', domain, check_name, check_type, application,
    case when count(*) = count(v58) then sum(v58) end, case when count(*) = count(v59) then sum(v59) end
  from dc_long group by domain, check_name, check_type, application),
dc as (select site, domain, check_name, check_type, application, v58::bigint total_ct_v58, v59::bigint total_ct_v59,
    coalesce(round(cast(cast(((v59 - v58)::double / nullif(v58, 0))::double as varchar) as decimal(38,18)), 2)::double, 0) prop_total_change,
    check_name || '_' || application check_name_app from dc_all),
b as (select site, check_type, application, check_name, prop_total_change from dc where site <> 'total'),
sites as (select distinct site from b),
grps as (select distinct check_type, application from b),
c as (select st.site, g.check_type, g.application, b.check_name, coalesce(b.prop_total_change, 0) prop_total_change
  from sites st cross join grps g left join b on b.site = st.site and g.check_type is not distinct from b.check_type and g.application is not distinct from b.application),
s as (select check_type, application, avg(prop_total_change) mean_val, quantile_cont(prop_total_change, 0.5) median_val, stddev_samp(prop_total_change) sd_val, max(prop_total_change) max_val,
    min(prop_total_change) min_val, count(*) total_ct from c group by check_type, application),
m as (select c.check_type, c.application, 1.4826 * quantile_cont(abs(c.prop_total_change - s.median_val), 0.5) mad_val
  from c join s on c.check_type = s.check_type and c.application = s.application group by c.check_type, c.application),
z as (select c.site, c.check_type, c.application, c.check_name, c.prop_total_change, s.mean_val, s.median_val,
    s.sd_val, m.mad_val, s.sd_val / nullif(s.mean_val, 0) cov_val, s.max_val, s.min_val, s.max_val - s.min_val range_val, s.total_ct
  from c join s on c.check_type = s.check_type and c.application = s.application join m on c.check_type = m.check_type and c.application = m.application)
select *, case when coalesce(mean_val < 0.02, false) or coalesce(median_val < 0.01, false)
    or coalesce(mean_val < 0.05 and range_val < 0.1, false) or coalesce(cov_val < 0.05 and total_ct < 11, false)
  then 'no' else 'yes' end analysis_eligible from z
