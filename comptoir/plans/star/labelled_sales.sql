-- Every stored fact row with its day and its dimension rows, each null where the key is unknown.
select f.*, d.* exclude (id_date), p.* exclude (date_debut, date_fin, est_actif),
    c.id_client_sk, c.id_client_nk, c.segment_client, c.tranche_age, c.sexe,
    r.num_ligne as id_ville, r.nom_ville_standard as ville, r.region_admin, r.zone_geo,
    l.id_livreur as id_livreur_sk, l.nom_livreur, l.type_transport, l.zone_couverture
from dwh_facts f
left join calendar_days d on d.id_date = f.id_date
left join dwh_products p on p.id_produit_sk = f.id_produit
left join dwh_customers c on c.id_client_sk = f.id_client
left join src_cities r on r.num_ligne = f.id_region
left join dwh_drivers l on l.id_livreur = f.id_livreur
