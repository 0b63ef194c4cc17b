with copies as (
    select arrivee, id_commande, faute, [
        id_client, id_produit, date_commande, quantite, prix_unitaire, statut, ville_livraison, mode_paiement,
        id_livreur, date_livraison
    ] as cells
    from typed_order_rows
),
repeated as (
    select id_commande, count(*) as nb_copies, count(distinct cells) as nb_variantes, min(arrivee) as premiere_arrivee,
        max(arrivee) as derniere_arrivee, arg_min(cells, arrivee) as debut, arg_max(cells, arrivee) as fin,
        bool_or(faute is null) and arg_max(faute is not null, arrivee) as est_perdue
    from copies
    group by id_commande
    having count(*) > 1
)
select * exclude (debut, fin, est_perdue),
    coalesce(list_aggregate(list_filter([
        'id_client', 'id_produit', 'date_commande', 'quantite', 'prix_unitaire', 'statut', 'ville_livraison',
        'mode_paiement', 'id_livreur', 'date_livraison'
    ], lambda colonne, place: debut[place] <> fin[place]), 'string_agg', ','), '') as colonnes_modifiees,
    est_perdue
from repeated
