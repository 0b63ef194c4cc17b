with ranked as (
    select zone_geo, type_transport, delai_livraison_jours as delai,
        count(*) over (partition by zone_geo, type_transport order by delai_livraison_jours) as at_most,
        count(*) over (partition by zone_geo, type_transport) as nb
    from labelled_sales
    where id_statut in (1, 3) and delai is not null and id_livreur_sk is not null and id_ville is not null
)
select zone_geo, type_transport, count(*) as nb_livraisons, min(delai) filter (at_most >= 0.50 * nb) as p50,
    min(delai) filter (at_most >= 0.90 * nb) as p90, min(delai) filter (at_most >= 0.99 * nb) as p99,
    max(delai) as delai_max, avg((delai > 3)::int) as part_retard
from ranked
group by all
