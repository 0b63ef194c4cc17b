with counts as (
    select year(date_commande)::int as annee, lower(trim(o.mode_paiement, $white_space)) as mode_paiement,
        count(*) as nb_commandes, sum(if(statut = 'livré', montant_ttc, 0))::decimal(28, 2) as ca_livre,
        count(*) filter (statut = 'annulé') as annulees, count(*) filter (statut = 'retourné') as retournees
    from valid_orders o
    group by all
)
select * exclude (annulees, retournees),
    ((20000 * annulees + nb_commandes) // (2 * nb_commandes) * 0.01)::decimal(5, 2) as taux_annulation_pct,
    ((20000 * retournees + nb_commandes) // (2 * nb_commandes) * 0.01)::decimal(5, 2) as taux_retour_pct
from counts
