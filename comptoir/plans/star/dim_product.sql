select row_number() over (order by num_ligne) as id_produit_sk, id_produit as id_produit_nk, nom as nom_produit,
    categorie, sous_categorie, marque, fournisseur, prix_catalogue as prix_standard, origine_pays,
    date '2026-01-01' as date_debut, date '2099-12-31' as date_fin, actif as est_actif
from clean_products
