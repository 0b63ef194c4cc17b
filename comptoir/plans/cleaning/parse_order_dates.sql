select arrivee, jour_commande as date_commande, jour_livraison as date_livraison,
    (jour_commande is null and trim(r.date_commande, $white_space) <> '')::int
    + (jour_livraison is null and trim(r.date_livraison, $white_space) <> '')::int as nb_invalides
from typed_order_rows r
