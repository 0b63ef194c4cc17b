select 1 as numero, 'orphan_date' as check_name, count(*) as nb_problemes from labelled_sales where jour is null
union all select 2, 'orphan_product', count(*) from labelled_sales where id_produit_sk is null
union all select 3, 'orphan_client', count(*) from labelled_sales where id_client_sk is null
union all select 4, 'orphan_region', count(*) from labelled_sales where id_ville is null
union all select 5, 'quantity', count(*) from dwh_facts where quantite_vendue <= 0
union all select 6, 'amounts', count(*) from dwh_facts where montant_ttc <= 0 or montant_ht <= 0
union all select 7, 'status', count(*) from dwh_facts where id_statut not between 1 and 5
union all select 8, 'duplicate_product', count(*)
    from (select 1 from dwh_products where est_actif group by id_produit_nk having count(*) > 1)
union all select 9, 'duplicate_client', count(*)
    from (select 1 from dwh_customers where est_actif group by id_client_nk having count(*) > 1)
union all select 10, 'tax', count(*) from dwh_facts where abs(montant_ttc - montant_ht * 1.20) > 0.02
