with named as (
  select codeset, regexp_extract(description, '\((\w+)\)\s*$', 1) as vocabulary_id from source_codes),
allowed as (
  select codeset, vocabulary_id from named where vocabulary_id <> '' union select codeset, 'ICD10' from named where vocabulary_id = 'ICD10CM'),
links as (
  select s.codeset, unnest(c.relationships) as link from source_codes s join allowed a using (codeset)
  join concept c on c.concept_code = s.code and c.vocabulary_id = a.vocabulary_id where c.invalid_reason is null),
targets as (
  select distinct l.codeset, c.vocabulary_id, c.concept_code from links l join concept c
  on c.vocabulary_id = l.link.vocabulary_id and c.concept_code = l.link.concept_code
  where l.link.relationship_id = 'Maps to' and l.link.invalid_reason is null),
sets as (
  select distinct t.codeset, c.concept_id from targets t join concept c
  on c.vocabulary_id = t.vocabulary_id and (c.concept_code = t.concept_code or list_contains(c.ancestor_codes, t.concept_code))),
members as (
  select distinct p.person_id, p.site, s.codeset from condition_facts f join sets s on f.condition_concept_id = s.concept_id join person p using (person_id)),
placed as (select * from members union all select person_id, 'total', codeset from members),
grid as (
  select sites.site, a.codeset as c1, b.codeset as c2 from (select distinct site from person union all select 'total') sites,
  (select distinct codeset from source_codes) a, (select distinct codeset from source_codes) b where a.codeset < b.codeset),
counts as (
  select g.*, (select count(*) from placed m where m.site = g.site and m.codeset = c1) as n1,
         (select count(*) from placed m where m.site = g.site and m.codeset = c2) as n2,
         (select count(*) from placed m join placed o using (site, person_id) where m.site = g.site and m.codeset = c1 and o.codeset = c2) as n
  from grid g)
select site, c1 as cohort_1, c2 as cohort_2, n1 as cohort_1_pts, n2 as cohort_2_pts, n as combined_pts,
       case when n1 + n2 - n = 0 then 0.0 else n::double / (n1 + n2 - n) end as prop_combined,
       case when n1 = 0 then 0.0 else n::double / n1 end as prop_2_in_1, case when n2 = 0 then 0.0 else n::double / n2 end as prop_1_in_2
from counts
