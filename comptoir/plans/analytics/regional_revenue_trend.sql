with daily as (
    select region_admin, jour, sum(montant_ttc) as ca
    from labelled_sales
    where id_statut = 1 and montant_ttc is not null and jour is not null and id_ville is not null
    group by all
),
span as (
    select list(jour) as jours from calendar_days
    where jour between (select min(jour) from daily) and (select max(jour) from daily)
),
grid as (select region_admin, unnest((select jours from span)) as jour from (select distinct region_admin from daily))
select grid.*, coalesce(ca, 0)::decimal(28, 2) as ca_jour,
    (sum(ca_jour) over (partition by grid.region_admin order by grid.jour range interval 27 days preceding))
        ::decimal(28, 2) as ca_28j,
    (sum(ca_jour) over (partition by grid.region_admin, year(grid.jour) order by grid.jour))::decimal(28, 2) as ca_annee
from grid left join daily on daily.jour = grid.jour and daily.region_admin is not distinct from grid.region_admin
