select count(distinct person_id) + max(case when person_id is null then 1 else 0 end) n from condition_facts
