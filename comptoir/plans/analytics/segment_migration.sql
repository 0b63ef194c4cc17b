with quarterly as (
    select id_client_nk, annee * 4 + trimestre - 1 as numero, sum(montant_ttc) as ca
    from labelled_sales
    where id_statut = 1 and montant_ttc is not null and jour is not null and id_client_nk <> 'UNKNOWN'
    group by all
),
grid as (
    select id_client_nk, unnest(generate_series(min(numero), (select max(numero) from quarterly))) as numero
    from quarterly
    group by id_client_nk
),
segments as (
    select id_client_nk, numero, sum(ca) over (partition by id_client_nk order by numero rows 3 preceding) as ca_an,
        case when ca_an >= 15000 then 'Gold' when ca_an >= 5000 then 'Silver' else 'Bronze' end as segment_apres
    from grid left join quarterly using (id_client_nk, numero)
),
moves as (
    select *, lag(segment_apres, 1, 'Nouveau') over (partition by id_client_nk order by numero) as segment_avant
    from segments
)
select (numero // 4)::int as annee, (numero % 4 + 1)::int as trimestre, segment_avant, segment_apres,
    count(*) as nb_clients
from moves
group by all
