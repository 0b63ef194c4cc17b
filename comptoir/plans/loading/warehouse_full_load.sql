with sales as (
    select * from fact_sales_load
    join calendar_days using (id_date)
    join dim_product on id_produit_sk = id_produit
    join dim_driver using (id_livreur)
),
counts(table_name, nb_lignes, total_ttc) as (
    select 'fait_ventes', count(*), sum(montant_ttc) from fact_sales_load
    union all select 'dim_temps', count(*), null from calendar_days
    union all select 'dim_statut_commande', 5, null
    union all select 'dim_produit', count(*), null from dim_product
    union all select 'dim_region', count(*), null from dim_region
    union all select 'dim_livreur', count(*), null from dim_driver
    union all select 'dim_client', count(*), null from dim_customer
    union all select 'mv_ca_mensuel', count(*), sum(ca_ttc) from sources_to_monthly_revenue
    union all
    select 'mv_top_produits', count(distinct (annee, trimestre, nom_produit, categorie, marque)), sum(montant_ttc)
    from sales where id_statut = 1
    union all
    select 'mv_performance_livreurs', count(distinct (nom_livreur, zone_couverture, annee, mois)), null
    from sales where id_statut in (1, 3) and delai_livraison_jours is not null
)
select table_name, nb_lignes, total_ttc::decimal(28, 2) as total_ttc from counts
