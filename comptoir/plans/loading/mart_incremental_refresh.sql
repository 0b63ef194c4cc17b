select *, annee * 100 + mois in (
    select annee * 100 + mois from labelled_sales
    where date_chargement >= '2023-10-01'
        and id_statut = 1 and jour is not null and id_produit_sk is not null and id_ville is not null
) as est_rafraichi
from mart_monthly_revenue
