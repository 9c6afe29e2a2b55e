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
    check_name || '_' || application check_name_app from dc_all)
select * from dc
