select * from clean_orders
join (select id_commande, count(*) as nb_copies from order_rows group by all) using (id_commande)
