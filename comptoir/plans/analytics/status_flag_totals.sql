select annee, mois, id_statut in (1, 2, 3) as est_terminal, id_statut in (1, 4) as est_positif, count(*) as nb_ventes,
    sum(quantite_vendue)::bigint as quantite, sum(montant_ht)::decimal(28, 2) as total_ht,
    sum(montant_ttc)::decimal(28, 2) as total_ttc
from labelled_sales
where jour is not null and id_statut between 1 and 5
group by all
