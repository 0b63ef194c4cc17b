select categorie, count(*) as nb_ventes, count(*) filter (id_statut = 3) as nb_retours,
    ((20000 * nb_retours + nb_ventes) // (2 * nb_ventes) * 0.01)::decimal(5, 2) as taux_retour_pct,
    coalesce(sum(montant_ttc) filter (id_statut = 3), 0)::decimal(28, 2) as montant_retourne
from labelled_sales
where id_produit_sk is not null
group by categorie
