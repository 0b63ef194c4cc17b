with sales as (
    select id_client_nk, jour, min(jour) over (partition by id_client_nk) as premier
    from labelled_sales
    where id_statut = 1 and jour is not null and id_client_nk <> 'UNKNOWN'
),
channels as (
    select id_client_nk, first(canal_acquisition order by id_client_sk) as canal_acquisition
    from dwh_customers
    group by all
),
active as (
    select canal_acquisition, strftime(premier, '%Y%m')::int as cohorte,
        date_diff('month', premier, jour)::int as mois_ecoules, count(distinct id_client_nk) as nb_actifs
    from sales join channels using (id_client_nk)
    group by all
)
select *, max(if(mois_ecoules = 0, nb_actifs, 0)) over (partition by canal_acquisition, cohorte) as taille_cohorte,
    nb_actifs / taille_cohorte as taux
from active
