with latest as (
    select id_produit_nk, first(categorie order by date_debut desc nulls last, id_produit_sk desc) as categorie_actuelle
    from dwh_products
    group by all
)
select annee, categorie as categorie_vente, categorie_actuelle, count(distinct id_produit_nk) as nb_produits,
    count(*) as nb_ventes, sum(montant_ttc)::decimal(28, 2) as ca_ttc
from sales_in_their_category join latest using (id_produit_nk)
where categorie is distinct from categorie_actuelle
group by all
