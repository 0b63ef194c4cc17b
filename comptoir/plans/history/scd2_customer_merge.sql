with incoming as (
    select * from dim_customer where id_client_nk not in ('', 'UNKNOWN')
    qualify id_client_sk = max(id_client_sk) over (partition by id_client_nk)
),
current_versions as (
    select * from dwh_customers where date_fin = '2099-12-31'
    qualify id_client_sk = max(id_client_sk) over (partition by id_client_nk)
),
moved as (
    select id_client_nk, ville, region_admin from incoming
    except
    select id_client_nk, ville, region_admin from current_versions
),
marked as (
    select c.* replace (coalesce(incoming.segment_client, c.segment_client) as segment_client),
        c.date_fin = '2099-12-31' and c.id_client_nk in (select id_client_nk from moved) as closes
    from dwh_customers c left join incoming on incoming.id_client_nk = c.id_client_nk
)
select * exclude (closes)
    replace (if(closes, date '2025-12-31', date_fin) as date_fin, if(closes, false, est_actif) as est_actif)
from marked
union all
select (select coalesce(max(id_client_sk), 0) from dwh_customers) + row_number() over (order by id_client_sk),
    * exclude (id_client_sk)
from incoming semi join moved using (id_client_nk)
