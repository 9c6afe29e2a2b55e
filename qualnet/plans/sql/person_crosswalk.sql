with x as (select person_id, row_number() over (order by person_id) person_seq
  from (select distinct person_id from person where person_id is not null) p)
select person_id, person_seq from x
