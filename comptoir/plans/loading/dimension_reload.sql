select 1 as chargement, count(*) = 0 as est_ignore, count(*) as nb_lignes, count(*) filter (est_actif) as nb_actifs,
    sum(prix_standard)::decimal(28, 2) as total_prix
from dwh_products
union all
select 2, count(*) = 0, count(*), count(*) filter (est_actif), sum(prix_standard)::decimal(28, 2) from dim_product
union all
select 3, true, count(*), count(*) filter (est_actif), sum(prix_standard)::decimal(28, 2) from dim_product
