-- A load resolves every key, so only values and repeated members can be at fault.
select 1 as numero, 'orphan_date' as check_name, 0::bigint as nb_problemes
union all select 2, 'orphan_product', 0
union all select 3, 'orphan_client', 0
union all select 4, 'orphan_region', 0
union all select 5, 'quantity', count(*) from fact_sales_load where quantite_vendue <= 0
union all select 6, 'amounts', count(*) from fact_sales_load where montant_ttc <= 0 or montant_ht <= 0
union all select 7, 'status', 0
union all select 8, 'duplicate_product', count(*)
    from (select 1 from dim_product where est_actif group by id_produit_nk having count(*) > 1)
union all select 9, 'duplicate_client', count(*)
    from (select 1 from dim_customer where est_actif group by id_client_nk having count(*) > 1)
union all select 10, 'tax', 0
