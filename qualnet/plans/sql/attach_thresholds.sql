with d as (select check_type, check_name || '_' || application check_name_app, check_name, threshold::double threshold,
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
    on dt.check_name_app = 'uc_procedures_srcid_rows' and src.site = dt.site)
select u.site, u.measure, u.check_type, u.check_name, u.total_rows, u.unmapped_rows, u.unmapped_prop, b.threshold, b.threshold_operator
from uc_output u left join (select * from bt where check_type = 'uc') b
  on b.site = u.site and b.check_type = u.check_type and b.check_name = u.check_name
