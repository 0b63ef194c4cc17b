-- DuckDB counts edits in bytes, so letters beyond ASCII are first replaced by unused capitals.
with unmapped as (select * from city_harmonisation where ville = 'Non renseignée' and saisie <> ''),
cities as (select num_ligne, trim(nom_ville_standard, $white_space) as nom from src_cities),
measured as (
    select portee, saisie, num_ligne, nom, regexp_replace(saisie || lower(nom), '[[:ascii:]]', '', 'g') as letters,
        levenshtein(
            translate(saisie, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(lower(nom), letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ) as edits
    from unmapped join cities on abs(length(saisie) - length(nom)) <= 2
)
select portee, saisie, nb_lignes, first(nom order by edits, num_ligne) as ville_proposee, min(edits)::int as distance
from unmapped left join (select * from measured where edits <= 2) using (portee, saisie)
group by all
