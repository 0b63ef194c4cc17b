with recursive sales as (
    select id_livreur, id_region, delai_livraison_jours as delai, avg(delai_livraison_jours) over () as moyenne
    from labelled_sales
    where id_statut in (1, 3) and delai is not null and id_region is not null and id_livreur_sk is not null
),
sweeps as (
    select 0 as sweep, *, 0::double as effet from sales
    union all
    select sweep + 1, id_livreur, id_region, delai, moyenne,
        avg(delai - moyenne - effet_ville) over (partition by id_livreur)
    from (
        select *, avg(delai - moyenne - effet) over (partition by id_region) as effet_ville from sweeps where sweep < 10
    )
)
select id_livreur, count(*) as nb_livraisons, avg(delai) as delai_moyen, any_value(moyenne + effet) as delai_ajuste
from sweeps
where sweep = 10
group by all
