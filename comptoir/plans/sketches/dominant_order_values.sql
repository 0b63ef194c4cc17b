select colonne, valeur, count(*) as nb_estime
from (unpivot order_rows on id_client, id_produit, id_livreur, ville_livraison into name colonne value valeur)
group by all
having 100 * count(*) >= (select count(*) from src_orders)
