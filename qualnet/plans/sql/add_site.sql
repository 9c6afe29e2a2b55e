select f.condition_occurrence_id, f.person_id, p.site person_site
from condition_facts f left join person p on f.person_id = p.person_id
