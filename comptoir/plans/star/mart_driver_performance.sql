select nom_livreur, zone_couverture, annee, mois, count(*) as nb_livraisons,
    avg(delai_livraison_jours) as delai_moyen_jours,
    count(*) filter (delai_livraison_jours > 3) as nb_livraisons_retard,
    ((20000 * nb_livraisons_retard + nb_livraisons) // (2 * nb_livraisons) * 0.01)::decimal(5, 2) as taux_retard_pct
from labelled_sales
where id_statut in (1, 3) and delai_livraison_jours is not null and jour is not null and id_livreur_sk is not null
group by nom_livreur, zone_couverture, annee, mois
