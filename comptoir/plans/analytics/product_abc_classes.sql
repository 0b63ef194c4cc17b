with revenue as (
    select id_produit_nk, sum(montant_ttc)::decimal(28, 2) as ca_ttc
    from labelled_sales
    where id_statut = 1 and id_produit_nk is not null
    group by all
    having ca_ttc > 0
)
select *, row_number() over by_revenue as rang, (sum(ca_ttc) over by_revenue)::decimal(28, 2) as ca_cumule,
    case
        when ca_cumule - ca_ttc < 0.80 * sum(ca_ttc) over () then 'A'
        when ca_cumule - ca_ttc < 0.95 * sum(ca_ttc) over () then 'B'
        else 'C'
    end as classe
from revenue
window by_revenue as (order by ca_ttc desc, id_produit_nk)
