with f as (select distinct * from condition_facts),
s as (select site, count(*) total_rows, count(*) filter (where condition_concept_id = 0) unmapped_rows from f group by site),
a as (select * from s union all select 'total', sum(total_rows), sum(unmapped_rows) from s)
select site, 'conditions' measure, 'uc_conditions' check_name, total_rows, unmapped_rows,
  unmapped_rows::double / nullif(total_rows, 0) unmapped_prop, 'uc_conditions_rows' check_name_app from a
