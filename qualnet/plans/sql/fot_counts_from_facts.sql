with f as (select distinct * from condition_facts)
select site, 'fot_conditions' check_name, last_day(condition_start_date) month_end, count(*) row_cts,
  count(distinct person_id) row_pts, count(distinct person_id) total_pt
from f group by site, last_day(condition_start_date)
