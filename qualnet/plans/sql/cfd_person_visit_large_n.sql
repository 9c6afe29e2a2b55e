with cfd_t as (select 'total' site, 'cfd' check_type, 'v59' database_version, check_desc, check_name, visit_type,
    sum(fact_visits) fact_visits, sum(fact_pts) fact_pts, sum(no_fact_visits) no_fact_visits, sum(no_fact_pts) no_fact_pts,
    sum(total_visits) total_visits, sum(total_pts) total_pts
  from cfd_output group by check_desc, check_name, visit_type),
cfd_tp as (select *, round(cast(cast((no_fact_visits::double / nullif(total_visits, 0))::double as varchar) as decimal(38,18)), 2)::double nfv,
    round(cast(cast((no_fact_pts::double / nullif(total_pts, 0))::double as varchar) as decimal(38,18)), 2)::double nfp from cfd_t),
cfd_a as (select site, check_type, database_version, check_desc, check_name, visit_type, fact_visits, fact_pts, no_fact_visits,
    no_fact_pts, total_visits, total_pts, fact_visits_prop, no_fact_visits_prop, fact_pts_prop, no_fact_pts_prop from cfd_output
  union all select site, check_type, database_version, check_desc, check_name, visit_type, fact_visits, fact_pts, no_fact_visits,
    no_fact_pts, total_visits, total_pts, 1 - nfv, nfv, 1 - nfp, nfp from cfd_tp),
cfd as (select *, check_name || '_visits' check_name_app,
    case when strpos(check_desc, 'visits_with_') = 0 and strpos(check_desc, '_visits') = 0 then check_desc
         when strpos(check_desc, '_visits') = 0
           or (strpos(check_desc, 'visits_with_') > 0 and strpos(check_desc, 'visits_with_') < strpos(check_desc, '_visits'))
         then substr(check_desc, 1, strpos(check_desc, 'visits_with_') - 1) || substr(check_desc, strpos(check_desc, 'visits_with_') + 12)
         else substr(check_desc, 1, strpos(check_desc, '_visits') - 1) || substr(check_desc, strpos(check_desc, '_visits') + 7)
    end check_desc_neat from cfd_a),
sp as (select check_desc, check_name, visit_type, max(fact_pts_prop) max_val_pts, min(fact_pts_prop) min_val_pts, quantile_cont(fact_pts_prop, 0.25) q1_pts, quantile_cont(fact_pts_prop, 0.75) q3_pts, avg(fact_pts_prop) mean_val_pts, quantile_cont(fact_pts_prop, 0.5) median_val_pts from cfd where site <> 'total' group by check_desc, check_name, visit_type),
sv as (select check_desc, check_name, visit_type, max(fact_visits_prop) max_val_visits, min(fact_visits_prop) min_val_visits, quantile_cont(fact_visits_prop, 0.25) q1_visits, quantile_cont(fact_visits_prop, 0.75) q3_visits, avg(fact_visits_prop) mean_val_visits, quantile_cont(fact_visits_prop, 0.5) median_val_visits from cfd where site <> 'total' group by check_desc, check_name, visit_type)
select c.site, c.check_desc, c.check_name, c.visit_type, c.fact_pts_prop, c.fact_visits_prop,
  sp.median_val_pts, sp.mean_val_pts, sp.q1_pts, sp.q3_pts, sp.max_val_pts, sp.min_val_pts,
  sv.median_val_visits, sv.mean_val_visits, sv.q1_visits, sv.q3_visits, sv.max_val_visits, sv.min_val_visits
from cfd c left join sp on c.site <> 'total' and c.check_desc is not distinct from sp.check_desc and c.check_name is not distinct from sp.check_name and c.visit_type is not distinct from sp.visit_type
left join sv on c.site <> 'total' and c.check_desc is not distinct from sv.check_desc and c.check_name is not distinct from sv.check_name and c.visit_type is not distinct from sv.visit_type
