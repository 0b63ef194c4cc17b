-- The standard name of every known spelling, per scope.
with official as (
    select num_ligne, trim(nom_ville_standard, $white_space) as ville, lower(trim(code_ville, $white_space)) as code
    from src_cities
),
spellings as (
    select portee, alias_ville as saisie, ville, 1 as priority, num_ligne from city_aliases
    union all
    select 'clients', unnest([lower(ville), code]), ville, 0, num_ligne from official
    union all
    select 'commandes', unnest([lower(ville), code, translate(lower(ville), 'èéêâàôîïüû', 'eeeaaoiiuu')]), ville, 0,
        num_ligne
    from official
)
select portee, saisie, first(ville order by priority desc, num_ligne desc) as ville from spellings group by all
