with priced as (
    select id_commande, id_produit, prix_unitaire, (prix_unitaire * 10000)::bigint as units,
        median(units) over (partition by id_produit) as middle, count(*) over (partition by id_produit) as nb
    from valid_orders
    where id_produit <> ''
)
select id_commande, id_produit, prix_unitaire, middle / 10000 as prix_median, units / middle as rapport
from priced
where nb >= 5 and (units > 5 * middle or 5 * units < middle)
