-- DuckDB counts edits in bytes, so letters beyond ASCII are first replaced by unused capitals.
with people as (
    select num_ligne, id_client, date_naissance, lower(trim(nom, $white_space)) as famille,
        lower(trim(prenom, $white_space)) as usuel
    from clean_customers
    where famille <> '' and usuel <> ''
),
pairs as (
    select a.num_ligne as num_ligne_a, b.num_ligne as num_ligne_b,
        a.id_client as id_client_a, b.id_client as id_client_b,
        a.famille as nom_a, b.famille as nom_b,
        concat(array_to_string(list_distinct(regexp_extract_all(nom_a || nom_b, '[^[:ascii:]]')), '')) as letters
    from people a join people b using (date_naissance, usuel)
    where a.num_ligne < b.num_ligne
)
select * exclude (nom_a, nom_b, letters), levenshtein(
    translate(nom_a, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), translate(nom_b, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)::int as distance
from pairs
where distance <= 2
