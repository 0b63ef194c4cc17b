-- The last copies that pass all rules, with the city as typed.
select arrivee, id_commande, id_client, id_produit, jour_commande as date_commande, unites as quantite,
    prix as prix_unitaire, etat as statut, ville_livraison, mode_paiement,
    if(id_livreur = '', '-1', id_livreur) as id_livreur, jour_livraison as date_livraison,
    round(unites::decimal(24, 4) * prix, 2)::decimal(18, 2) as montant_ht,
    round(montant_ht::decimal(24, 2) * 1.20, 2)::decimal(18, 2) as montant_ttc
from typed_order_rows
where arrivee = derniere_arrivee and faute is null
