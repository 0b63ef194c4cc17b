with latest as (
    select id_produit, first(categorie order by num_ligne desc) as categorie from standard_products group by all
)
select date_commande as jour, ville_livraison as ville, categorie, count(*) as nb_commandes,
    sum(montant_ttc)::decimal(28, 2) as ca_ttc
from clean_orders join latest using (id_produit)
where statut = 'livré'
group by all
