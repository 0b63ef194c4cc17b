select distinct id_vente, jour, annee, periode_ramadan,
    ['livré', 'annulé', 'retourné', 'en_cours', 'inconnu'][greatest(id_statut, 0)] as code_statut,
    nom_produit, categorie, segment_client, tranche_age, nom_livreur, ville, region_admin,
    quantite_vendue, montant_ht, montant_ttc, delai_livraison_jours
from labelled_sales
