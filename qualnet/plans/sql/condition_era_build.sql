with facts as (
  select distinct condition_occurrence_id, person_id, condition_concept_id, condition_start_date as a,
         greatest(condition_start_date, coalesce(condition_end_date, condition_start_date)) as b
  from condition_facts where condition_concept_id <> 0),
marked as (
  select *, coalesce(a - max(b) over (partition by person_id, condition_concept_id order by a, condition_occurrence_id
                                      rows between unbounded preceding and 1 preceding) > 30, true)::int as new from facts),
eras as (select *, sum(new) over (partition by person_id, condition_concept_id order by a, condition_occurrence_id) as era from marked)
select person_id, condition_concept_id, min(a) as condition_era_start_date, max(b) as condition_era_end_date, count(*) as condition_occurrence_count
from eras group by person_id, condition_concept_id, era
