select date_trunc('hour', emis_le) as heure, count(*) as nb_lignes,
    count(*) filter (jour_commande is null) as nb_sans_date,
    count(*) filter (coalesce(unites, 0) <= 0) as nb_quantite,
    count(*) filter (coalesce(prix, 0) <= 0) as nb_prix,
    count(*) filter (etat = 'inconnu') as nb_statut,
    count(*) filter (trim(id_livreur, $white_space) = '') as nb_sans_livreur
from typed_order_rows
where emis_le is not null
group by all
