-- The rows that earlier loads left in each table.
select 'fait_ventes' as table_name, count(*) as nb_lignes from dwh_facts
union all select 'dim_produit', count(*) from dwh_products
union all select 'dim_client', count(*) from dwh_customers
union all select 'dim_livreur', count(*) from dwh_drivers
