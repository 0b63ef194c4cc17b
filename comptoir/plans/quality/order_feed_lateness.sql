with sent as (
    select ceil(epoch(max(emis_le) over (order by arrivee) - emis_le) / 3600)::bigint as retard_heures
    from src_orders
    where emis_le is not null
)
select retard_heures, count(*) as nb_lignes,
    sum(count(*)) over (order by retard_heures) / sum(count(*)) over () as part_cumulee
from sent
group by retard_heures
