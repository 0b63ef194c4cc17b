with revenue as (
    select id_client_nk, sum(montant_ttc) as ca
    from labelled_sales
    where id_statut = 1 and id_client_nk <> 'UNKNOWN'
        and jour >= (select max(jour) - interval 12 months from labelled_sales)
    group by all
),
judged as (
    select *, case when ca >= 15000 then 'Gold' when ca >= 5000 then 'Silver' else 'Bronze' end as earned
    from dwh_customers left join revenue using (id_client_nk)
)
select id_client_sk, id_client_nk, coalesce(ca, 0)::decimal(28, 2) as ca_12m, earned as segment_client,
    earned is distinct from judged.segment_client as a_change
from judged
