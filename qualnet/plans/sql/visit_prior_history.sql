with facts as (select distinct condition_occurrence_id, person_id, visit_occurrence_id, condition_concept_id, condition_start_date from condition_facts),
visits as (select person_id, visit_occurrence_id, min(condition_start_date) as visit_date from facts where visit_occurrence_id is not null group by all)
select v.person_id, v.visit_occurrence_id, v.visit_date, count(f.condition_occurrence_id) as prior_facts,
       count(distinct nullif(f.condition_concept_id, 0)) as prior_concepts, min(v.visit_date - f.condition_start_date) as days_since_last
from visits v left join facts f on f.person_id = v.person_id and v.visit_date - f.condition_start_date between 0 and 365
     and f.visit_occurrence_id is distinct from v.visit_occurrence_id
group by all
