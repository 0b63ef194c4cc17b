with versions(table_name, id_sk, id_nk, date_debut, date_fin) as (
    select 'dwh_products', id_produit_sk, id_produit_nk, date_debut, date_fin from dwh_products
    union all
    select 'dwh_customers', id_client_sk, id_client_nk, date_debut, date_fin from dwh_customers
),
sound as (
    select *, max(date_fin) over (
        partition by table_name, id_nk order by date_debut, id_sk rows between unbounded preceding and 1 preceding
    ) as covered
    from versions
    where date_debut <= date_fin
),
problems as (
    select table_name, id_sk, id_nk, 'chevauchement' as probleme, least(date_fin, covered) - date_debut + 1 as nb_jours
    from sound where date_debut <= covered
    union all
    select table_name, id_sk, id_nk, 'trou', date_debut - covered - 1 from sound where date_debut > covered + 1
    union all select table_name, id_sk, id_nk, 'inverse', null from versions where date_fin < date_debut
    union all select table_name, id_sk, id_nk, 'date_nulle', null from versions where date_fin - date_debut is null
)
select * replace (nb_jours::int as nb_jours) from problems where id_nk is not null
