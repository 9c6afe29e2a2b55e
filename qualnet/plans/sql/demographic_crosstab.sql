with p as (select coalesce(race_source_value, 'missing') race,
    case when upper(trim(gender_source_value)) in ('F', 'M') then upper(trim(gender_source_value)) else 'other' end sex
  from person where person_id in (select person_id from condition_facts)),
c as (select race, count(*) filter (where sex = 'F') f, count(*) filter (where sex = 'M') m, count(*) filter (where sex = 'other') o
  from p group by race)
select race, case when f between 1 and 10 then null else f end f, case when m between 1 and 10 then null else m end m,
  case when o between 1 and 10 then null else o end other from c
