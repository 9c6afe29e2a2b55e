with ages as (select f.condition_occurrence_id, f.person_id, f.site, f.condition_concept_id, f.visit_occurrence_id,
    date_diff('day', cast(timezone('UTC', p.birth_datetime) as date), f.condition_start_date)::int condition_start_age,
    date_diff('day', cast(timezone('UTC', p.birth_datetime) as date), f.condition_end_date)::int condition_end_age
  from condition_facts f join person p on f.person_id = p.person_id), x as (select person_id, row_number() over (order by person_id) person_seq
  from (select distinct person_id from person where person_id is not null) p)
select a.condition_occurrence_id, x.person_seq person_id, a.site, a.condition_concept_id, a.visit_occurrence_id,
  a.condition_start_age, a.condition_end_age from ages a left join x on a.person_id = x.person_id
