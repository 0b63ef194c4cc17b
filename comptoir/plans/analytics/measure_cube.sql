select grouping(annee, region_admin, categorie)::int as niveau, annee, region_admin, categorie, count(*) as nb_ventes,
    sum(montant_ttc)::decimal(28, 2) as ca_ttc, sum(montant_ht)::decimal(28, 2) as ca_ht,
    sum(quantite_vendue)::bigint as quantite, sum(cout_livraison)::decimal(28, 2) as cout_livraison,
    avg(delai_livraison_jours) as delai_moyen, avg(remise_pct) as remise_moyenne
from labelled_sales
where id_statut = 1 and jour is not null and id_ville is not null and id_produit_sk is not null
group by cube (annee, region_admin, categorie)
having count(*) > 0
