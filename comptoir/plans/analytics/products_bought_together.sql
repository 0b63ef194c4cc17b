with items as (
    select distinct [id_client, id_date, id_region, id_livreur] as basket, id_produit_nk as produit
    from labelled_sales
    where id_statut = 1 and id_produit_nk is not null and list_count(basket) = 4
),
counted as (select *, count(*) over (partition by produit) as nb from items)
select a.produit as produit_a, b.produit as produit_b, count(*) as nb_paniers, a.nb as nb_a, b.nb as nb_b,
    count(*) * (select count(distinct basket) from items) / (a.nb * b.nb) as lift
from counted a join counted b on a.basket = b.basket and a.produit < b.produit
group by a.produit, b.produit, a.nb, b.nb
having count(*) >= 2
