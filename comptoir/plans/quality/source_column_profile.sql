with cells as (
    select 'src_orders' as table_name, colonne, valeur
    from src_orders unpivot include nulls (valeur for colonne in (columns(* exclude (arrivee, emis_le))))
    union all
    select 'src_customers', colonne, valeur
    from src_customers unpivot include nulls (valeur for colonne in (columns(* exclude (num_ligne))))
    union all
    select 'src_products', colonne, valeur
    from src_products unpivot include nulls (valeur for colonne in (columns(* exclude (num_ligne, prix_catalogue))))
)
select table_name, colonne, count(*) as nb_lignes, count(*) filter (valeur is null) as nb_nuls,
    count(*) filter (trim(valeur, $white_space) = '') as nb_blancs, count(distinct valeur) as nb_distincts,
    count(distinct lower(trim(valeur, $white_space))) as nb_distincts_normalises,
    max(length(valeur))::int as longueur_max
from cells
group by all
