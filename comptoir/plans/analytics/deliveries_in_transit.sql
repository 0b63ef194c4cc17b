with trips as materialized (
    select ville, jour as depart, montant_ttc, least(delai_livraison_jours, date '2026-01-01' - jour) as duree
    from labelled_sales
    where id_statut in (1, 3) and delai_livraison_jours > 0 and jour is not null and id_ville is not null
),
days as (select ville, depart, montant_ttc, unnest(range(duree))::int as elapsed from trips)
select ville, depart + elapsed as jour, count(*) as nb_en_route, count(*) filter (elapsed >= 3) as nb_en_retard,
    coalesce(sum(montant_ttc), 0)::decimal(28, 2) as valeur_ttc
from days
group by all
