with f as (select distinct * from condition_facts)
select site, 'uc' check_type, 'v59' database_version, year(condition_start_date)::int year_date, 'uc_conditions' check_name,
  count(*) total_row_ct, count(*) filter (where condition_concept_id = 0) total_unmapped_row_ct,
  (count(*) filter (where condition_concept_id = 0))::double / count(*) prop_total
from f group by site, year(condition_start_date)
