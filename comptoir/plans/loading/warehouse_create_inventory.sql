select 'TABLE' as type_objet, 'dwh' as table_schema, * from stored_row_counts
union all select 'TABLE', 'dwh', 'dim_region', count(*) from src_cities
union all select 'TABLE', 'dwh', 'dim_temps', count(*) from calendar_days
union all select 'TABLE', 'dwh', 'dim_statut_commande', 5
union all select 'MATVIEW', 'reporting', unnest(['mv_ca_mensuel', 'mv_top_produits', 'mv_performance_livreurs']), 0
