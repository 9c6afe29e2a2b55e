with named as (
    select codeset, regexp_extract(description, '\((\w+)\)\s*$', 1) as vocabulary_id from source_codes
), allowed as (
    select codeset, vocabulary_id from named where vocabulary_id <> ''
    union select codeset, 'ICD10' from named where vocabulary_id = 'ICD10CM'
), links as (
    select s.codeset, unnest(c.relationships) as link
    from source_codes s join allowed a on a.codeset = s.codeset
    join concept c on c.concept_code = s.code and c.vocabulary_id = a.vocabulary_id
    where c.invalid_reason is null
), targets as (
    select distinct l.codeset, c.concept_id, c.concept_code, c.vocabulary_id
    from links l join concept c on c.vocabulary_id = l.link.vocabulary_id and c.concept_code = l.link.concept_code
    where l.link.relationship_id = 'Maps to' and l.link.invalid_reason is null
), lines as (
    select concept_id, vocabulary_id, unnest(ancestor_codes) as above from concept
), members as (
    select codeset, concept_id from targets
    union select t.codeset, l.concept_id
    from targets t join lines l on l.vocabulary_id = t.vocabulary_id and l.above = t.concept_code
), flags as (
    select p.person_id, p.site, d.cohort_denominator
    from person p cross join (values ('all patients'), ('patients with a visit')) d(cohort_denominator)
    where d.cohort_denominator = 'all patients'
       or p.person_id in (select person_id from condition_facts where visit_occurrence_id is not null)
), having_group as (
    select distinct f.person_id, m.codeset
    from condition_facts f join members m on m.concept_id = f.condition_concept_id
), grid as (
    select * from (select distinct site from person)
    cross join (select distinct codeset from source_codes)
    cross join (values ('all patients'), ('patients with a visit')) d(cohort_denominator)
), counts as (
    select g.site, g.codeset, g.cohort_denominator, count(distinct f.person_id) as persons,
           count(distinct h.person_id) as persons_with_concept
    from grid g
    left join flags f on f.site = g.site and f.cohort_denominator = g.cohort_denominator
    left join having_group h on h.person_id = f.person_id and h.codeset = g.codeset
    group by all
)
select site, 'ecp' as check_type, 'v59' as database_version, 'ecp_' || codeset as check_name,
       codeset as concept_group, cohort_denominator, persons, persons_with_concept,
       persons_with_concept / nullif(persons, 0) as prop_with_concept
from counts
