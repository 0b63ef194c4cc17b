select 'mv_ca_mensuel' as table_name, count(*) as nb_lignes, sum(ca_ttc)::decimal(28, 2) as total_ttc,
    sum(volume_vendu)::bigint as total_unites
from mart_monthly_revenue
union all
select 'mv_top_produits', count(*), sum(ca_total)::decimal(28, 2), sum(qte_totale)::bigint from mart_top_products
union all
select 'mv_performance_livreurs', count(*), null, sum(nb_livraisons)::bigint from mart_driver_performance
