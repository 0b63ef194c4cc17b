select annee, mois, libelle_mois, periode_ramadan, region_admin, zone_geo, categorie,
    sum(montant_ttc)::decimal(28, 2) as ca_ttc, sum(montant_ht)::decimal(28, 2) as ca_ht,
    count(distinct id_client) as nb_clients_actifs, sum(quantite_vendue)::bigint as volume_vendu,
    avg(montant_ttc) as panier_moyen, count(*) as nb_commandes
from fact_sales_load
join calendar_days using (id_date)
join dim_region using (id_region)
join dim_product on id_produit_sk = id_produit
where id_statut = 1
group by all
