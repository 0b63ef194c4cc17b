select annee, mois, libelle_mois, periode_ramadan, region_admin, zone_geo, categorie,
    sum(montant_ttc)::decimal(28, 2) as ca_ttc, sum(montant_ht)::decimal(28, 2) as ca_ht,
    count(distinct id_client) as nb_clients_actifs, sum(quantite_vendue)::bigint as volume_vendu,
    avg(montant_ttc) as panier_moyen, count(distinct id_vente) as nb_commandes
from labelled_sales
where id_statut = 1 and jour is not null and id_produit_sk is not null and id_ville is not null
group by all
