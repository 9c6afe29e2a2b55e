with f as (select distinct * from condition_facts),
m as (select site, 'all conditions' measure, cast(null as varchar) domain, person_id, visit_occurrence_id from f
  union all select site, 'conditions excluding problem list', 'condition_occurrence', person_id, visit_occurrence_id from f
  where lower(trim(condition_type)) <> 'ehr problem list'),
s as (select site, measure, domain, count(*) total_ct, count(distinct person_id) total_id, count(visit_occurrence_id) total_visits,
    count(*) - count(visit_occurrence_id) missing_visits_total,
    count(distinct case when visit_occurrence_id is null then person_id end) missing_visits_distinct
  from m group by site, measure, domain),
a as (select * from s union all select 'total', measure, domain, sum(total_ct), sum(total_id), sum(total_visits),
    sum(missing_visits_total), sum(missing_visits_distinct) from s group by measure, domain)
select site, measure, domain, 'mf_' || split_part(measure, ' ', 1) check_name, total_ct, total_id, total_visits,
  missing_visits_total, missing_visits_distinct, round(cast(cast((total_visits::double / total_ct)::double as varchar) as decimal(38,18)), 2)::double prop_total_visits,
  round(cast(cast((missing_visits_total::double / total_ct)::double as varchar) as decimal(38,18)), 2)::double prop_missing_visits_total, 'mf_' || split_part(measure, ' ', 1) || '_rows' check_name_app
from a where total_ct <> 0
