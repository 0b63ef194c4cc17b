with latest as (
    select * from standard_products qualify num_ligne = max(num_ligne) over (partition by id_produit)
)
select id_produit, nom, categorie, count(*) as nb_commandes, count(*) filter (statut = 'en_cours') as nb_en_cours,
    sum(if(statut = 'livré', montant_ttc, 0))::decimal(28, 2) as ca_livre, max(date_commande) as derniere_commande
from latest join valid_orders using (id_produit)
where not actif
group by all
