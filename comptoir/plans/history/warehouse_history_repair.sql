with versions as (
    select 'dwh_products' as table_name, id_produit_sk as id_sk, id_produit_nk as id_nk, date_debut, date_fin, est_actif
    from dwh_products
    union all select 'dwh_customers', id_client_sk, id_client_nk, date_debut, date_fin, est_actif from dwh_customers
),
judged as (
    select *, id_nk is null or date_debut is null
        or id_sk < max(id_sk) over (partition by table_name, id_nk, date_debut) as douteuse
    from versions
),
mended as (
    select *, lead(date_debut) over (partition by table_name, id_nk, douteuse order by date_debut) as suivante,
        case when douteuse then date_fin when suivante is not null then suivante - 1
            when date_fin >= date_debut then date_fin else date '2099-12-31' end as fin,
        if(not douteuse and suivante is not null, false, est_actif) as actif
    from judged
),
pointers as (
    select 'dwh_products' as table_name, id_produit as id_sk, id_date from dwh_facts
    union all select 'dwh_customers', id_client, id_date from dwh_facts
),
moved as (
    select p.table_name, p.id_sk as avant, coalesce(valid.id_sk, p.id_sk) as apres
    from pointers p
    left join calendar_days d using (id_date)
    left join mended own on own.table_name = p.table_name and own.id_sk = p.id_sk and not own.douteuse
    left join mended valid on valid.table_name = p.table_name and valid.id_nk = own.id_nk and not valid.douteuse
        and d.jour between valid.date_debut and valid.fin
)
select table_name, id_sk, id_nk, date_debut, fin as date_fin, actif as est_actif,
    case when douteuse then 'douteuse'
        when fin is distinct from m.date_fin or actif is distinct from m.est_actif then 'corrigee'
        else 'inchangee' end as effet,
    (select count(*) from moved where moved.table_name = m.table_name and avant = m.id_sk) as nb_ventes_avant,
    (select count(*) from moved where moved.table_name = m.table_name and apres = m.id_sk) as nb_ventes_apres
from mended m
