select id_fichier, count(*) as nb_lignes, max(rang) as dernier_rang,
    count(distinct id_commande) filter (id_commande <> '') as nb_commandes,
    count(*) filter (id_livreur = '') as nb_sans_livreur
from extract_orders_csv
group by all
