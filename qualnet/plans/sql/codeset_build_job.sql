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
)
select distinct m.codeset, c.concept_id, c.concept_name, c.concept_code, c.vocabulary_id
from members m join concept c using (concept_id)
