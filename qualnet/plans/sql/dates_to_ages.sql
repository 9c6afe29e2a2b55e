with ages as (select f.condition_occurrence_id, f.person_id, f.site, f.condition_concept_id, f.visit_occurrence_id,
    date_diff('day', cast(timezone('UTC', p.birth_datetime) as date), f.condition_start_date)::int condition_start_age,
    date_diff('day', cast(timezone('UTC', p.birth_datetime) as date), f.condition_end_date)::int condition_end_age
  from condition_facts f join person p on f.person_id = p.person_id)
select * from ages
