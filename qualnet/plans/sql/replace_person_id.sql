with x as (select person_id, row_number() over (order by person_id) person_seq
  from (select distinct person_id from person where person_id is not null) p)
select f.condition_occurrence_id, x.person_seq person_id, f.site, f.condition_concept_id, f.condition_start_date,
  f.condition_end_date, f.visit_occurrence_id
from condition_facts f left join x on f.person_id = x.person_id
