with revenue as (
    select id_client, sum(montant_ttc) as ca
    from valid_orders
    where statut = 'livré' and date_commande >= (select max(date_commande) - interval 12 months from valid_orders)
    group by all
)
select num_ligne, id_client, coalesce(ca, 0)::decimal(28, 2) as ca_12m,
    case when ca >= 15000 then 'Gold' when ca >= 5000 then 'Silver' else 'Bronze' end as segment_client
from clean_customers left join revenue using (id_client)
