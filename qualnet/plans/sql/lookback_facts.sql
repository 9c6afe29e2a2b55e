with i as (select person_id, max(condition_start_date) index_date from condition_facts group by person_id)
select f.condition_occurrence_id, f.person_id, f.condition_start_date, i.index_date
from condition_facts f join i on f.person_id = i.person_id
where date_diff('day', f.condition_start_date, i.index_date) between 0 and 365
