with f as (select distinct * from condition_facts)
select f.* from f left join person p on f.person_id = p.person_id
where not coalesce(f.condition_end_date < f.condition_start_date, false)
  and not (f.person_id is not null and p.person_id is null)
  and not coalesce(f.condition_start_date < cast(timezone('UTC', p.birth_datetime) as date), false)
