select segment_client, count(*) as nb_ventes, count(distinct id_client_nk) as nb_clients,
    sum(montant_ttc)::decimal(28, 2) as ca_ttc, avg(montant_ttc) as panier_moyen,
    (rank() over (order by avg(montant_ttc) desc))::int as rang
from labelled_sales
where id_statut = 1 and montant_ttc is not null and id_client_sk is not null
group by segment_client
