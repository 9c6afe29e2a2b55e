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
ucw as (select site, measure, check_type, database_version, check_name, total_rows, unmapped_rows, unmapped_prop,
    check_name || '_rows' check_name_app from uc_output
  union all select 'total', measure, check_type, database_version, check_name, coalesce(sum(total_rows), 0),
    coalesce(sum(unmapped_rows), 0), coalesce(coalesce(sum(unmapped_rows), 0)::double / nullif(coalesce(sum(total_rows), 0), 0), 0),
    check_name || '_rows' from uc_output group by measure, check_type, database_version, check_name),
d as (select check_type, check_name || '_' || application check_name_app, check_name, threshold::double threshold,
    threshold_operator, 'v59' database_version, 'default' site from threshold_limits),
sites as (select site from dc_output union select site from uc_output),
nr as (select *, case when threshop = 'greater than' then 'gt' when threshop = 'less than' then 'lt' end threshold_operator,
    case when finalflag = 'Continue to flag' then 1 when finalflag = 'Stop flagging' then 2
         when finalflag = 'Continue flagging with new threshold' then 3 when finalflag = 'Other' then 4 end rc_finalflag
  from issue_review),
nk as (select * from nr where rc_finalflag in (2, 3) or (rc_finalflag = 1 and app = 'studyqa')),
n as (select distinct site, check_name_app, threshold_operator, rc_finalflag n_flag,
    case when rc_finalflag = 3 then try_cast(trim(newthreshold) as double) end n_value from nk),
h as (select site, check_name_app, threshold_operator, rc_finalflag h_flag, threshold h_value
  from (select *, max(database_version) over (partition by site, check_name_app, threshold_operator) top from thresholds_history) x
  where database_version = top),
j as (select d.check_type, d.check_name_app, d.check_name, d.threshold_operator, d.database_version, s.site, d.threshold,
    coalesce(n.n_flag, h.h_flag) flag, coalesce(n.n_value, h.h_value) rc
  from d cross join sites s
  left join n on n.site = s.site and n.check_name_app = d.check_name_app and n.threshold_operator = d.threshold_operator
  left join h on h.site = s.site and h.check_name_app = d.check_name_app and h.threshold_operator = d.threshold_operator),
dt as (select distinct check_type, check_name_app, check_name, threshold_operator, database_version, site,
    case when flag = 3 then case when coalesce((threshold_operator = 'lt' and threshold < rc)
      or (threshold_operator = 'gt' and threshold > rc), false) then threshold else rc end else threshold end threshold,
    flag::int rc_finalflag from j
  union all select check_type, check_name_app, check_name, threshold_operator, database_version, site, threshold, null::int from d),
bt as (select dt.check_type, dt.check_name_app, dt.check_name, dt.threshold_operator, dt.database_version, dt.site,
    case when dt.check_name_app = 'uc_procedures_srcid_rows' then src.threshold else dt.threshold end threshold, dt.rc_finalflag
  from dt left join (select site, threshold from dt where check_name_app = 'uc_procedures_rows') src
    on dt.check_name_app = 'uc_procedures_srcid_rows' and src.site = dt.site),
au as (select u.site, b.threshold, b.threshold_operator, u.check_name, u.check_name_app, u.unmapped_prop value_output,
    coalesce((b.threshold_operator = 'gt' and u.unmapped_prop > b.threshold) or (b.threshold_operator = 'lt' and u.unmapped_prop < b.threshold), false) violation, b.rc_finalflag
  from ucw u left join bt b on b.site = u.site and b.check_name_app = u.check_name_app and b.check_name = u.check_name),
ad as (select x.application check_app, x.site, b.threshold, b.threshold_operator, x.check_name, x.check_name_app,
    x.prop_total_change value_output, coalesce((b.threshold_operator = 'gt' and x.prop_total_change > b.threshold) or (b.threshold_operator = 'lt' and x.prop_total_change < b.threshold), false) violation, b.rc_finalflag
  from dc x left join bt b on b.site = x.site and b.check_name_app = x.check_name_app and b.check_name = x.check_name
  where x.application in ('rows', 'person')),
vl as (select * from (select 'rows' check_app, * from au union all select * from ad) a
  where violation and (rc_finalflag is null or rc_finalflag <> 2)),
vwm as (select v.site, m.check_type, v.check_name, v.check_name_app, v.threshold, v.threshold_operator,
    round(cast(cast((v.value_output)::double as varchar) as decimal(38,18)), 2)::double value_output
  from vl v left join (select distinct check_name, check_type from threshold_limits) m on m.check_name = v.check_name)
select * from ad
