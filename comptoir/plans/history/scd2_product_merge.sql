with incoming as (
    select * from dim_product where id_produit_nk is not null
    qualify id_produit_sk = max(id_produit_sk) over (partition by id_produit_nk)
),
current_versions as (
    select * from dwh_products where date_fin = '2099-12-31'
    qualify id_produit_sk = max(id_produit_sk) over (partition by id_produit_nk)
),
changed as (
    select * exclude (id_produit_sk, date_debut) from incoming
    except
    select * exclude (id_produit_sk, date_debut) from current_versions
),
marked as (
    select *, date_fin = '2099-12-31' and id_produit_nk in (select id_produit_nk from changed) as closes
    from dwh_products
)
select * exclude (closes)
    replace (if(closes, date '2025-12-31', date_fin) as date_fin, if(closes, false, est_actif) as est_actif)
from marked
union all
select (select coalesce(max(id_produit_sk), 0) from dwh_products) + row_number() over (order by id_produit_sk),
    * exclude (id_produit_sk)
from incoming semi join changed using (id_produit_nk)
