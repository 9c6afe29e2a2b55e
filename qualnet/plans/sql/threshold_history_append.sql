select distinct * from (
  select site, check_type, check_name, check_name_app, threshold_operator, threshold, database_version, rc_finalflag from thresholds_history
  union all select s.site, t.check_type, t.check_name, t.check_name || '_' || t.application, t.threshold_operator, t.threshold::double,
    'v59', null::int from (select distinct site from thresholds_history) s cross join threshold_limits t) z
